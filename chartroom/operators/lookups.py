"""Batch lookups of charts, their files and their packages.

Requests are skewed toward a few popular charts, so the catalog is first reduced to one row per lookup
key and then joined to the requests with :func:`~chartroom.scaling.keyed.skew_safe_join`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    explode_outer,
    get,
    inline,
    inline_outer,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    zip_with,
)

from chartroom.functions.charts import (
    chart_id,
    deduplicate_versions,
    latest,
    mirror_key,
)
from chartroom.functions.text import is_blank, null_if_empty, or_empty, trim_whitespace
from chartroom.functions.urls import index_url, resolve_url
from chartroom.functions.versions import is_stable
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, REPO_KEY
from chartroom.operators.listings import deduplicate_mirrors
from chartroom.operators.ranking import sort_by_version_desc
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize
from chartroom.sources.indexes import latest_listings

# Maps each request action to the ``chart_files`` column that holds its content.
FILE_ACTIONS = {"readme": "readme", "values": "values_yaml", "schema": "schema_json"}
ASSET_ACTIONS = (*FILE_ACTIONS, "icon")

# Identifies a chart version without its repository, which releases do not record.
VERSION_LOOKUP_KEY = ["chart_name", "version", "app_version"]


def get_charts(charts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's chart at the requested version, defaulting to the latest."""
    detail_columns = ["app_version", "digest", "created"]
    chart_metadata = charts.select(
        *CHART_KEY, "description", chart_id().alias("chart_id")
    )
    version_lookup = charts.select(
        *CHART_KEY, inline(deduplicate_versions("versions", *detail_columns))
    ).withColumn(
        "asked",
        explode(_version_match_keys(col("version"), is_default=col("place") == 0)),
    )

    keyed_requests = requests.select(
        "request_id", *CHART_KEY, or_empty("version").alias("asked")
    )
    is_found = col("version").isNotNull()
    outcome = (
        when(is_found, "found")
        .when(col("chart_id").isNull(), "chart_not_found")
        .otherwise("version_not_found")
    )
    return skew_safe_join(
        skew_safe_join(keyed_requests, chart_metadata, CHART_KEY),
        version_lookup,
        [*CHART_KEY, "asked"],
    ).select(
        "request_id",
        outcome.alias("outcome"),
        when(is_found, col("chart_id")).alias("chart_id"),
        when(is_found, col("description")).alias("description"),
        "version",
        *detail_columns,
    )


def get_assets(
    charts: DataFrame, chart_files: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ``content``, size and checksum of each requested README, values file, schema or icon.

    An empty README counts as not found, but empty values or an empty schema are valid results.
    Sizes and checksums are computed before the join, so dropping ``content`` keeps the bytes out of
    the shuffle.
    """
    files = chart_files.withColumn("readme", null_if_empty("readme")).unpivot(
        CHART_VERSION_KEY,
        [
            col(column).cast("binary").alias(action)
            for action, column in FILE_ACTIONS.items()
        ],
        "action",
        "content",
    )
    icons = charts.select(
        *CHART_KEY,
        lit("").alias("version"),
        lit("icon").alias("action"),
        col("raw_icon").alias("content"),
        col("icon_content_type").alias("content_type"),
    )
    assets = (
        files.unionByName(icons, allowMissingColumns=True)
        .where(col("content").isNotNull())
        .withColumn("size_bytes", octet_length("content").cast("bigint"))
        .withColumn("sha256", sha2("content", 256))
    )
    version = when(col("action") == "icon", "").otherwise(col("version"))
    keyed_requests = requests.select(
        "request_id", "action", *CHART_KEY, version.alias("version")
    )
    return skew_safe_join(
        keyed_requests, assets, [*CHART_VERSION_KEY, "action"]
    ).select(
        "request_id",
        "action",
        col("size_bytes").isNotNull().alias("found"),
        "size_bytes",
        "sha256",
        "content_type",
        "content",
    )


def get_available_versions(charts: DataFrame) -> DataFrame:
    """Return each chart with its latest version and all its (version, app_version) pairs in ``held``."""
    version_pairs = zip_with(
        "versions.version",
        "versions.app_version",
        lambda version, app_version: struct(
            or_empty(version).alias("version"),
            or_empty(app_version).alias("app_version"),
        ),
    )
    return charts.select(
        *CHART_KEY,
        mirror_key().alias("latest_digest"),
        or_empty(latest("version")).alias("latest_version"),
        or_empty(latest("app_version")).alias("latest_app_version"),
        version_pairs.alias("held"),
    )


def find_charts(
    charts: DataFrame, lookups: DataFrame, show_duplicates: bool = False
) -> DataFrame:
    """Return the charts that provide each distinct (chart_name, version, app_version) in ``lookups``."""
    lookup_keys = lookups.select(
        *(or_empty(name).alias(name) for name in VERSION_LOOKUP_KEY)
    ).distinct()
    available_versions = (
        get_available_versions(charts).select("*", inline_outer("held")).drop("held")
    )
    matches = skew_safe_join(
        available_versions, lookup_keys, VERSION_LOOKUP_KEY, "left_semi"
    )
    deduplicated = (
        matches.distinct()
        if show_duplicates
        else deduplicate_mirrors(matches, within=VERSION_LOOKUP_KEY)
    )
    return deduplicated.select(
        *VERSION_LOOKUP_KEY, *REPO_KEY, "latest_version", "latest_app_version"
    )


def resolve_downloads(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``resolved_version``, ``url`` and ``error`` to requests for a chart and ``version``.

    Uses the repository's latest index rather than the catalog, so deprecated charts also resolve. A missing
    version defaults to the latest stable one. Only the indexes of requested repositories are parsed.
    """
    indexes = latest_listings(fetches, requests.select(*REPO_KEY).distinct())
    package_lookup = materialize(
        _build_package_lookup(indexes.where(col("problem").isNull()))
    )
    index_urls = package_lookup.select(*REPO_KEY, "index_url").distinct()

    requests_with_index = skew_safe_join(
        requests.withColumn("asked", or_empty("version")), index_urls, REPO_KEY
    )
    return skew_safe_join(
        requests_with_index, package_lookup.drop("index_url"), [*CHART_KEY, "asked"]
    ).select(*requests.columns, *download_result_columns())


def download_result_columns() -> list[Column]:
    """Return ``resolved_version``, ``url`` and ``error`` for requests joined with their index and index entry."""
    error = (
        when(is_blank("repo_name"), "no_repository")
        .when(col("index_url").isNull(), "no_index")
        .when(col("resolved_version").isNull(), "not_found")
        .when(col("listed_url").isNull(), "no_urls")
    )
    url = when(error.isNull(), resolve_url(col("index_url"), col("listed_url")))
    return [col("resolved_version"), url.alias("url"), error.alias("error")]


def _build_package_lookup(indexes: DataFrame) -> DataFrame:
    """Build a lookup of entries by chart and requested version (``asked``), with at least one row per index."""
    stable_versions = F.filter(
        sort_by_version_desc(col("entries"))["version"], is_stable
    )
    version = col("version")
    return (
        indexes.withColumn("index_url", index_url("repo_url"))
        .select(*REPO_KEY, "index_url", inline_outer("listings"))
        .withColumn("default_version", get(stable_versions, 0))
        .select(
            *CHART_KEY,
            "index_url",
            "default_version",
            inline_outer(deduplicate_versions("entries", "urls")),
        )
        .select(
            *CHART_KEY,
            "index_url",
            explode_outer(
                _version_match_keys(
                    version, is_default=version == col("default_version")
                )
            ).alias("asked"),
            version.alias("resolved_version"),
            trim_whitespace(get("urls", 0)).alias("listed_url"),
        )
    )


def _version_match_keys(version: Column, is_default: Column) -> Column:
    """Return an entry's version join keys; '' matches requests that do not specify a version."""
    return array_compact(array(null_if_empty(version), when(is_default, "")))
