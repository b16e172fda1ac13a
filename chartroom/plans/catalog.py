"""Jobs that list, search and query the stored catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartroom.functions.charts import chart_id
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, RELEASE_KEY
from chartroom.operators import (
    activity,
    chart_graphs,
    listings,
    lookups,
    package_audit,
    search,
    version_ranges,
)
from chartroom.operators.chart_files import get_listed_packages
from chartroom.sources.cluster_lists import cluster_objects
from chartroom.sources.logs import DEPLOY_ACTIONS, logged_requests, pending_ops
from chartroom.sources.packages import downloaded_packages
from chartroom.sources.tables import read_table, read_tables
from chartroom.sources.workspace import Workspace

# Used when no filters are given. They demonstrate that matching is case-insensitive, '.' is literal and '' matches all.
DEFAULT_NAME_FILTERS = ("CACHE", "main/F", "a.e", "Ba", "")


def list_charts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    repo_namespace: str | None = None,
    repo_name: str | None = None,
    page: int | None = None,
    page_size: int = 100,
    show_duplicates: bool = False,
) -> DataFrame:
    """Return a sorted, paginated listing of the catalog or one repository, deduplicating mirrors by default.

    Writes all pages, or only ``page``, to ``chart_listing``.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        charts = workspace.read_input("charts")
        if repo_namespace:
            charts = charts.where(col("repo_namespace") == repo_namespace)
        if repo_name:
            charts = charts.where(col("repo_name") == repo_name)
        workspace.write(
            chart_listing=listings.paginate_charts(
                charts, page_size, page, show_duplicates
            )
        )
    return workspace.read("chart_listing")


def dedup_charts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate charts by the digest of their latest version and count the copies of each."""
    return listings.count_mirrors(read_table(spark, input_dir, "charts"))


def answer_list_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the totals and page bounds for each logged list request."""
    charts, requests = read_tables(spark, input_dir, "charts", "catalog_requests")
    return listings.resolve_list_requests(charts, logged_requests(requests, "list"))


def search_charts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    show_duplicates: bool = False,
) -> DataFrame:
    """Run each distinct logged regex search against the catalog.

    Writes the results to ``search_charts``. Invalid patterns and patterns aborted due to catastrophic backtracking
    are written to ``failed_searches``. Each aborted pattern also has one row with no chart in the results.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        requests = workspace.read_input("catalog_requests").where(
            col("action") == "search"
        )
        results = search.search_charts(
            workspace.read_input("charts"), requests, show_duplicates
        )
        workspace.write(search_charts=results.answers, failed_searches=results.failed)
    return workspace.read("search_charts")


def find_charts(
    spark: SparkSession, input_dir: str, *, show_duplicates: bool = False
) -> DataFrame:
    """Find the charts matching each logged name, version and app version, along with their latest version."""
    charts, requests = read_tables(spark, input_dir, "charts", "catalog_requests")
    return lookups.find_charts(
        charts, requests.where(col("action") == "find"), show_duplicates
    )


def filter_by_name(
    spark: SparkSession, input_dir: str, *, texts: Sequence[str] = DEFAULT_NAME_FILTERS
) -> DataFrame:
    """Filter charts, releases and service instances by a case-insensitive substring match on their name."""
    charts, releases, pages = read_tables(
        spark, input_dir, "charts", "releases", "cluster_lists"
    )
    names = (
        charts.select(lit("chart"), "repo_namespace", chart_id())
        .union(releases.select(lit("release"), *RELEASE_KEY))
        .union(
            cluster_objects(pages, "ServiceInstance").select(
                lit("instance"), "namespace", "name"
            )
        )
        .toDF("entity", "namespace", "name")
    )
    return search.filter_by_name(names.distinct(), texts)


def get_charts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each logged chart lookup by repository, name and optional version."""
    charts, requests = read_tables(spark, input_dir, "charts", "catalog_requests")
    return lookups.get_charts(charts, logged_requests(requests, "chart"))


def get_assets(
    spark: SparkSession, input_dir: str, *, with_content: bool = False
) -> DataFrame:
    """Resolve each logged request for a README, default values, schema or icon."""
    charts, chart_files, requests = read_tables(
        spark, input_dir, "charts", "chart_files", "catalog_requests"
    )
    assets = lookups.get_assets(
        charts, chart_files, logged_requests(requests, *lookups.ASSET_ACTIONS)
    )
    return assets if with_content else assets.drop("content")


def resolve_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the chart version of every pending install or upgrade to its package URL."""
    release_ops, fetches = read_tables(spark, input_dir, "release_ops", "index_fetches")
    requests = pending_ops(release_ops, *DEPLOY_ACTIONS).select(
        "op_id", *CHART_VERSION_KEY
    )
    return lookups.resolve_downloads(requests, fetches).drop(*CHART_VERSION_KEY)


def resolve_version_ranges(
    spark: SparkSession, input_dir: str, *, requests_dir: str | None = None
) -> DataFrame:
    """Resolve version ranges such as ``^1.2, <1.9`` to the latest matching chart version and its package URL.

    By default, ranges come from the versions of pending installs and upgrades. If ``requests_dir`` is set, they come
    from that Parquet table, which has repo_namespace, repo_name, chart_name, version_range and any passthrough columns.
    """
    fetches = read_table(spark, input_dir, "index_fetches")
    if requests_dir:
        return version_ranges.resolve_version_ranges(
            spark.read.parquet(requests_dir), fetches
        )
    pending = pending_ops(read_table(spark, input_dir, "release_ops"), *DEPLOY_ACTIONS)
    requests = pending.select(
        "op_id", *CHART_KEY, col("version").alias("version_range")
    )
    return version_ranges.resolve_version_ranges(requests, fetches).drop(*CHART_KEY)


def chart_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each chart's attributes, latest version and asset links."""
    return listings.summarize_charts(read_table(spark, input_dir, "charts"))


def chart_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every version of every chart, newest first."""
    return listings.list_chart_versions(read_table(spark, input_dir, "charts"))


def recent_versions(
    spark: SparkSession, input_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` versions of each chart with their dates."""
    return listings.get_recent_versions(read_table(spark, input_dir, "charts"), count)


def catalog_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    github_repos: Sequence[str] = (),
) -> DataFrame:
    """Export the catalog with short descriptions, app versions and maintainer links.

    Writes the result to ``catalog_report``. Maintainers in ``github_repos`` link to their GitHub account.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        workspace.write(
            catalog_report=listings.build_catalog_report(
                workspace.read_input("charts"), github_repos
            )
        )
    return workspace.read("catalog_report")


def audit_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each chart version's package loads and matches the listed name, version and digest."""
    charts, downloads = read_tables(spark, input_dir, "charts", "downloads")
    return package_audit.audit_packages(
        get_listed_packages(charts), downloaded_packages(downloads)
    )


def mirror_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group repositories that mirror each other, directly or transitively."""
    return chart_graphs.find_mirror_groups(read_table(spark, input_dir, "charts"))


def dependency_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each chart's direct and transitive dependencies from its package requirements."""
    packages = downloaded_packages(read_table(spark, input_dir, "downloads"))
    return chart_graphs.compute_dependency_closure(
        chart_graphs.extract_direct_dependencies(packages)
    )


def approx_chart_audience(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct users who view each chart."""
    return activity.aggregate_chart_usage(
        read_table(spark, input_dir, "catalog_requests")
    )
