"""Catalog views: summaries, version lists, and sorted, paginated listings with mirrors deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    date_format,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    struct,
    substring,
    transform,
    when,
)

from chartroom.functions.charts import (
    api_link,
    chart_id,
    icon_link,
    latest,
    mirror_key,
    version_id,
)
from chartroom.functions.text import is_blank, is_true, null_if_empty, or_empty
from chartroom.functions.times import utc_date
from chartroom.keys import CHART_KEY, REPO_KEY
from chartroom.scaling.keyed import first_per_key, skew_safe_join
from chartroom.scaling.ordering import add_row_numbers

# Sort order for all listings. Mirror deduplication keeps the first chart in this order.
LISTING_ORDER = ("chart_name", "repo_name", "repo_namespace")

MAX_DESCRIPTION_LENGTH = 90


def deduplicate_mirrors(
    charts: DataFrame,
    within: Sequence[str] = (),
    order_by: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Keep the first chart per ``latest_digest`` in each group defined by the ``within`` columns."""
    return first_per_key(charts, [*within, "latest_digest"], *order_by)


def count_mirrors(charts: DataFrame) -> DataFrame:
    """Return the chart shown for each latest digest and its number of ``copies`` in the catalog."""
    listing_entry = struct(*LISTING_ORDER, latest("version").alias("latest_version"))
    return (
        charts.groupBy(mirror_key().alias("latest_digest"))
        .agg(F.min(listing_entry).alias("shown"), count("*").alias("copies"))
        .select(
            "latest_digest",
            *(f"shown.{name}" for name in [*CHART_KEY, "latest_version"]),
            "copies",
        )
    )


def paginate_charts(
    charts: DataFrame,
    page_size: int,
    page: int | None = None,
    show_duplicates: bool = False,
) -> DataFrame:
    """Return the charts in listing order with their ``position``, ``page`` and ``total_pages``.

    A ``page_size`` below 1 puts everything on one page. If ``page`` is given, it is clamped to the
    valid range and only that page is returned.
    """
    entries = charts.select(
        *CHART_KEY,
        mirror_key().alias("latest_digest"),
        latest("version").alias("latest_version"),
        "description",
    )
    if not show_duplicates:
        entries = deduplicate_mirrors(entries)
    entries, total = add_row_numbers(entries.drop("latest_digest"), *LISTING_ORDER)
    size = _effective_page_size(lit(page_size), lit(total))
    listing = entries.select(
        *CHART_KEY,
        chart_id().alias("chart_id"),
        "position",
        _page_number(col("position"), size).alias("page"),
        _page_number(lit(total), size).alias("total_pages"),
        "latest_version",
        "description",
    )
    if page is None:
        return listing
    return listing.where(col("page") == _clamp_page(lit(page), col("total_pages")))


def resolve_list_requests(charts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the listing size and the bounds of the page served for each listing request.

    To avoid joining a request with every chart on its page, each requested listing is numbered once
    and requests are joined only on the first and last positions of their page.
    """
    is_whole_catalog = is_blank("repo_name")
    keyed_requests = requests.select(
        "request_id",
        "page",
        "page_size",
        _listing_key(is_whole_catalog, is_true("show_duplicates")),
    )
    entries = _with_listing_positions(
        charts, keyed_requests.select("listing").distinct()
    )
    listing_ranges = entries.groupBy("listing").agg(
        (F.min("position") - 1).alias("offset"), count("*").alias("total_charts")
    )

    total = col("total_charts")
    size = _effective_page_size(col("page_size"), total)
    page_offset = (col("page_served") - 1) * size
    pages = (
        skew_safe_join(keyed_requests, listing_ranges, ["listing"])
        .fillna({"total_charts": 0})
        .withColumn("total_pages", _page_number(total, size))
        .withColumn("page_served", _clamp_page(col("page"), col("total_pages")))
        .withColumn("n_charts", least(size, total - page_offset))
        .withColumn("first", col("offset") + page_offset + 1)
        .withColumn("last", col("offset") + page_offset + col("n_charts"))
    )
    for boundary in ("first", "last"):
        chart_ids = entries.select(
            col("position").alias(boundary), chart_id().alias(f"{boundary}_chart_id")
        )
        pages = skew_safe_join(pages, chart_ids, [boundary])
    return pages.select(
        "request_id",
        "total_charts",
        "total_pages",
        "page_served",
        "n_charts",
        "first_chart_id",
        "last_chart_id",
    )


def summarize_charts(charts: DataFrame) -> DataFrame:
    """Return each chart's attributes, latest version and API links, omitting large columns."""
    version = latest("version")
    return charts.select(
        *CHART_KEY,
        chart_id().alias("chart_id"),
        "description",
        "home",
        "keywords",
        version.alias("latest_version"),
        latest("app_version").alias("latest_app_version"),
        latest("digest").alias("latest_digest"),
        latest("created").alias("latest_created"),
        icon_link().alias("icon"),
        api_link("charts").alias("self_link"),
        api_link("assets", "versions", version, "README.md").alias("readme_link"),
        api_link("assets", "versions", version, "values.yaml").alias("values_link"),
    )


def list_chart_versions(charts: DataFrame) -> DataFrame:
    """Return one row per chart version, newest first, with the chart-level attributes."""
    entries = charts.withColumn("icon", icon_link()).select(
        *CHART_KEY,
        "description",
        "icon",
        posexplode("versions").alias("place", "entry"),
    )
    version = col("entry.version")
    return entries.select(
        *CHART_KEY,
        (col("place") + 1).alias("position"),
        version_id(version).alias("version_id"),
        api_link("charts", "versions", version).alias("self_link"),
        "entry.*",
        "description",
        "icon",
    )


def get_recent_versions(charts: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` versions of each chart with their dates and a ``has_more`` flag."""
    recent_versions = F.slice(
        arrays_zip("versions.version", "versions.created"), 1, limit
    )
    return (
        charts.withColumn("has_more", F.size("versions.version") > limit)
        .select(
            *CHART_KEY, "has_more", posexplode(recent_versions).alias("place", "entry")
        )
        .select(
            *CHART_KEY,
            (col("place") + 1).alias("position"),
            "entry.version",
            date_format(utc_date("entry.created"), "MMM d, yyyy").alias(
                "created_label"
            ),
            "has_more",
        )
    )


def build_catalog_report(
    charts: DataFrame, github_repos: Sequence[str] = ()
) -> DataFrame:
    """Build the fields shown on catalog cards: short description, app version and maintainer links.

    For repositories in ``github_repos``, maintainer names are treated as GitHub usernames.
    """

    def build_maintainer_link(maintainer: Column) -> Column:
        profile_url = concat(
            lit("https://github.com/"), null_if_empty(maintainer["name"])
        )
        return coalesce(
            (
                when(col("repo_name").isin(*github_repos), profile_url)
                if github_repos
                else lit(None)
            ),
            concat(lit("mailto:"), null_if_empty(maintainer["email"])),
            or_empty(maintainer["name"]),
        )

    return charts.select(
        *CHART_KEY,
        concat(lit("/charts/"), chart_id()).alias("link"),
        _truncate_description(or_empty("description")).alias("short_description"),
        coalesce(null_if_empty(latest("app_version")), lit("-")).alias("app_version"),
        coalesce(transform("maintainers", build_maintainer_link), array()).alias(
            "maintainer_links"
        ),
    )


def _listing_key(is_whole_catalog: Column, include_mirrors: Column) -> Column:
    """Build the key that identifies a listing: one repository or all, with or without mirrors."""
    return struct(
        is_whole_catalog.alias("whole_catalog"),
        *(when(~is_whole_catalog, col(name)).alias(name) for name in REPO_KEY),
        include_mirrors.alias("with_mirrors"),
    ).alias("listing")


def _with_listing_positions(charts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the charts in the given listings with global row numbers, contiguous within each listing."""

    def get_listing_entries(include_mirrors: bool) -> DataFrame:
        listing_keys = array(
            *(
                _listing_key(lit(is_whole_catalog), lit(include_mirrors))
                for is_whole_catalog in (True, False)
            )
        )
        candidates = charts_with_digest.select(
            *CHART_KEY, "latest_digest", explode(listing_keys).alias("listing")
        )
        return skew_safe_join(candidates, listings, ["listing"], "left_semi")

    charts_with_digest = charts.withColumn("latest_digest", mirror_key())
    entries = get_listing_entries(include_mirrors=True).unionByName(
        deduplicate_mirrors(
            get_listing_entries(include_mirrors=False), within=["listing"]
        )
    )
    return add_row_numbers(
        entries.select("listing", *CHART_KEY), "listing", *LISTING_ORDER
    )[0]


def _effective_page_size(page_size: Column, total: Column) -> Column:
    return (
        when(page_size >= 1, page_size)
        .otherwise(greatest(total, lit(1)))
        .cast("bigint")
    )


def _page_number(position: Column, page_size: Column) -> Column:
    return greatest(ceil(position / page_size), lit(1))


def _clamp_page(page: Column, total_pages: Column) -> Column:
    return least(greatest(page, lit(1)), total_pages)


def _truncate_description(text: Column) -> Column:
    whole_words = regexp_extract(
        substring(text, 1, MAX_DESCRIPTION_LENGTH + 1), "(?s)^(.*) ", 1
    )
    is_too_long = length(text) > MAX_DESCRIPTION_LENGTH
    return when(is_too_long, concat(whole_words, lit("..."))).otherwise(text)
