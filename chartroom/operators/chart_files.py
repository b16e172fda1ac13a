"""Import each chart version's README, default values and schema from its package."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from chartroom.functions.charts import deduplicate_versions
from chartroom.functions.text import or_empty
from chartroom.functions.urls import package_url
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, RELEASE_KEY
from chartroom.scaling.keyed import skew_safe_join
from chartroom.sources.indexes import fetch_succeeded
from chartroom.sources.packages import MAX_FILE_BYTES_PER_ROW, extract_member_texts

# Maps each ``chart_files`` column to its source file, relative to the chart directory.
IMPORTED_FILES = {
    "readme": "README.md",
    "values_yaml": "values.yaml",
    "schema_json": "values.schema.json",
}


def get_listed_packages(charts: DataFrame) -> DataFrame:
    """Return one row per distinct chart version with its ``digest``, ``is_latest`` flag and package ``url``."""
    entries = deduplicate_versions("versions", "digest", "urls")
    return charts.select(*CHART_KEY, "repo_url", inline(entries)).select(
        *CHART_VERSION_KEY,
        "digest",
        (col("place") == 0).alias("is_latest"),
        package_url(col("repo_url"), get("urls", 0)).alias("url"),
    )


def find_pending_files(charts: DataFrame, chart_files: DataFrame) -> DataFrame:
    """Return the chart versions that have no stored files for their current digest, with their package URLs."""
    stored = chart_files.select(
        *CHART_VERSION_KEY, or_empty("digest").alias("stored_digest")
    )
    reason = when(col("stored_digest").isNull(), "missing").otherwise("stale")
    return (
        get_listed_packages(charts)
        .join(stored, CHART_VERSION_KEY, "left")
        .where(~or_empty("digest").eqNullSafe(col("stored_digest")))
        .select(
            *CHART_VERSION_KEY, "digest", "is_latest", reason.alias("reason"), "url"
        )
    )


def import_files(
    pending: DataFrame, downloads: DataFrame, max_bytes: int = MAX_FILE_BYTES_PER_ROW
) -> DataFrame:
    """Return each pending version with the files extracted from its package, or the error in ``problem``.

    Only packages referenced by a pending version are extracted, and a package shared by mirrors is extracted once.
    The three files are stored in one row, so ``max_bytes`` limits their combined size.
    """
    package_key = ["url", "chart_name"]
    required = pending.select(*package_key).distinct()
    packages = skew_safe_join(
        required,
        downloads.where(fetch_succeeded()).select("url", "content"),
        ["url"],
        "inner",
    )
    paths = {
        column: concat("chart_name", lit(f"/{file_name}"))
        for column, file_name in IMPORTED_FILES.items()
    }
    files = extract_member_texts(packages, package_key, paths, max_bytes)
    problem = (
        when(col("url").isNull(), "no package URL")
        .when(col("readme").isNull(), "download failed")
        .otherwise(col("problem"))
    )
    return skew_safe_join(pending, files, package_key).withColumn("problem", problem)


def get_imported_files(imports: DataFrame) -> DataFrame:
    """Return the successful imports as ``chart_files`` rows. A failed import leaves any stale row in place."""
    return imports.where(col("problem").isNull()).select(
        *CHART_VERSION_KEY, "digest", *IMPORTED_FILES
    )


def get_failed_imports(imports: DataFrame) -> DataFrame:
    """Return the pending versions whose package was missing, corrupt or too large. The next sync retries them."""
    return imports.where(col("problem").isNotNull()).select(
        *CHART_VERSION_KEY, "url", "problem"
    )


def with_change_type(chart_files: DataFrame, imports: DataFrame) -> DataFrame:
    """Label the rows of an upserted ``chart_files`` as 'inserted', 'replaced' or 'kept'."""
    changes = imports.where(col("problem").isNull()).select(
        *CHART_VERSION_KEY,
        when(col("reason") == "stale", "replaced")
        .otherwise("inserted")
        .alias("change"),
    )
    return chart_files.join(changes, CHART_VERSION_KEY, "left").fillna(
        {"change": "kept"}
    )


def with_file_coverage(charts: DataFrame, chart_files: DataFrame) -> DataFrame:
    """Add ``versions_with_files``: the number of a chart's distinct versions that have stored files."""
    coverage = (
        charts.select(
            *CHART_KEY, explode(array_distinct("versions.version")).alias("version")
        )
        .join(chart_files, CHART_VERSION_KEY, "left_semi")
        .groupBy(*CHART_KEY)
        .agg(count("*").alias("versions_with_files"))
    )
    return charts.join(coverage, CHART_KEY, "left").fillna({"versions_with_files": 0})


def evaluate_file_retention(
    chart_files: DataFrame, charts: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return each stored chart version's ``size_bytes`` and retention ``outcome``: 'listed', 'in_use' or 'removed'.

    Files are retained while the catalog lists their version or any release revision uses it, because an upgrade
    needs the old defaults. ``n_releases`` counts those releases. Releases do not record a repository, so a version
    that is in use is retained in every repository.
    """
    size = sum(zeroifnull(octet_length(name)).cast("bigint") for name in IMPORTED_FILES)
    versions = explode(array_distinct("versions.version")).alias("version")
    listed = charts.select(*CHART_KEY, versions, lit(True).alias("is_listed"))
    release_counts = releases.groupBy(
        "chart_name", col("chart_version").alias("version")
    ).agg(count_distinct(*RELEASE_KEY).alias("n_releases"))
    outcome = (
        when(col("is_listed"), "listed")
        .when(col("n_releases") > 0, "in_use")
        .otherwise("removed")
    )
    file_sizes = chart_files.select(*CHART_VERSION_KEY, size.alias("size_bytes")).join(
        listed, CHART_VERSION_KEY, "left"
    )
    return skew_safe_join(file_sizes, release_counts, ["chart_name", "version"]).select(
        *CHART_VERSION_KEY,
        outcome.alias("outcome"),
        zeroifnull("n_releases").alias("n_releases"),
        "size_bytes",
    )
