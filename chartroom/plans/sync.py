"""Jobs that sync the stored catalog (``repos``, ``charts``, ``chart_files``) with its sources.

The jobs read from the output tables once those exist, so rerunning with the same directories is an
incremental sync: it reads only new fetch log files, parses only changed indexes, and rewrites only
the partitions of the affected repositories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, when, zeroifnull

from chartroom.functions.charts import chart_id, latest
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, REPO_KEY
from chartroom.operators import catalog_history as history
from chartroom.operators import chart_files as files
from chartroom.operators import icons, sync
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize
from chartroom.sources.fetch_summary import update_fetch_summary
from chartroom.sources.packages import MAX_FILE_BYTES_PER_ROW
from chartroom.sources.schemas import TABLE_SCHEMAS
from chartroom.sources.tables import empty_table, read_tables
from chartroom.sources.workspace import Workspace


def sync_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_file_bytes: int = MAX_FILE_BYTES_PER_ROW
) -> DataFrame:
    """Sync all repositories: merge changed indexes, then import icons and missing chart files.

    Publishes ``charts``, ``chart_files`` and ``repos`` in one commit, so a checksum is never stored
    without its charts. The commit also includes ``failed_repos``, ``failed_packages`` and the fetch log summary.
    For ``max_file_bytes``, see :func:`sync_chart_files`.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        repos = read_merged_repos(workspace)
        inspected = materialize(_inspect_new_fetches(workspace, repos))
        _merge_charts(workspace, inspected)
        _import_files(workspace, max_file_bytes)
        _record_outcomes(workspace, repos, inspected)

    coverage = files.with_file_coverage(
        workspace.read("charts"), workspace.read("chart_files")
    )
    return skew_safe_join(
        coverage,
        sync.get_synced_fetches(inspected).select(*REPO_KEY, "outcome"),
        REPO_KEY,
    ).select(
        *CHART_KEY,
        "description",
        col("versions.version").alias("versions"),
        latest("digest").alias("latest_digest"),
        col("raw_icon").isNotNull().alias("has_icon"),
        "versions_with_files",
        col("outcome").isNotNull().alias("synced"),
    )


def sync_repo_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect changed repositories and publish ``repos`` with their new checksums and update times.

    Runs only the state-tracking step of :func:`sync_catalog`. No charts are merged, so changed repositories
    are recorded in ``unmerged_repos`` to keep the next :func:`sync_catalog` from skipping them as unchanged.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        repos = workspace.read("repos")
        outcomes = materialize(
            sync.get_fetch_outcomes(_inspect_new_fetches(workspace, repos))
        )
        states = sync.compute_sync_states(repos, outcomes)
        failed = outcomes.where(col("outcome").isin(*sync.FAILED_OUTCOMES))
        unmerged = states.where(col("outcome") == "synced").select(*REPO_KEY)
        if workspace.knows("unmerged_repos"):
            unmerged = unmerged.union(workspace.read("unmerged_repos")).distinct()
        workspace.write(
            repos=sync.recorded_repos(states),
            unmerged_repos=unmerged,
            failed_repos=failed,
        )
    return states.select(*REPO_KEY, "outcome", "checksum", "last_update", "is_new")


def sync_chart_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_file_bytes: int = MAX_FILE_BYTES_PER_ROW
) -> DataFrame:
    """Import the README, values and schema for chart versions whose files are missing or stale.

    Publishes ``chart_files`` and ``failed_packages``. A package fails if the total size of the three files exceeds
    ``max_file_bytes``. The default is the per-row size limit; lower it for small executors.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        imports = _import_files(workspace, max_file_bytes)
    return files.with_change_type(workspace.read("chart_files"), imports)


def sync_chart_icons(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each chart's downloaded icon and publish ``charts`` with the valid icons attached."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        charts = workspace.read("charts")
        checked_icons = materialize(
            icons.check_icons(charts, workspace.read("downloads"))
        )
        updated = icons.attach_icons(charts, checked_icons)
        workspace.write(charts=updated.select(charts.columns))
    return updated.select(
        *CHART_KEY,
        "outcome",
        "width",
        "height",
        "fit_width",
        "fit_height",
        "icon_content_type",
        sha2("raw_icon", 256).alias("icon_sha256"),
    )


def rebuild_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the catalog from the latest index of each registered repository.

    Publishes ``charts``, an empty ``chart_files`` for the next sync to populate, and ``repos`` with a
    checksum only where the rebuild succeeded.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        initial_state = {
            "checksum": lit(None).cast("string"),
            "last_update": lit(None).cast("timestamp"),
        }
        repos = workspace.read("repos").withColumns(initial_state)
        inspected = materialize(
            sync.inspect_latest_fetches(workspace.read("index_fetches"), only=repos)
        )
        workspace.write(
            charts=sync.extract_incoming_charts(inspected),
            chart_files=empty_table(spark, TABLE_SCHEMAS["chart_files"]),
        )
        _record_outcomes(workspace, repos, inspected)
    return workspace.read("charts").select(
        *CHART_KEY,
        chart_id().alias("chart_id"),
        "repo_url",
        "description",
        "home",
        "icon",
        "keywords",
        "sources",
        col("maintainers.name").alias("maintainer_names"),
        latest("app_version").alias("latest_app_version"),
        latest("digest").alias("latest_digest"),
        latest("created").alias("latest_created"),
        col("versions.version").alias("versions"),
    )


def catalog_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run a sync and return the chart versions it would add, remove or republish."""
    workspace = Workspace(spark, input_dir)
    inspected = materialize(
        sync.inspect_latest_fetches(
            workspace.read("index_fetches"), read_merged_repos(workspace)
        )
    )
    return sync.catalog_changes(workspace.read("charts"), inspected)


def catalog_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each chart version's publication intervals and digests from all index fetches.

    Publishes the report as ``catalog_history``. Failed fetches and invalid indexes are skipped.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        workspace.write(
            catalog_history=history.catalog_history(
                workspace.read_input("index_fetches")
            )
        )
    return workspace.read("catalog_history")


def vacuum_chart_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the files of chart versions that are no longer in the catalog and not referenced by any release.

    Publishes the remaining ``chart_files``, and ``vacuum_totals`` with the number of rows and bytes freed.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        stored = workspace.read("chart_files")
        retention = materialize(
            files.evaluate_file_retention(
                stored, workspace.read("charts"), workspace.read("releases")
            )
        )
        removed = retention.where(col("outcome") == "removed")
        agg_exprs = count("*").alias("rows_freed"), zeroifnull(
            F.sum("size_bytes")
        ).alias("bytes_freed")
        workspace.write(vacuum_totals=removed.agg(*agg_exprs))
        if workspace.has("chart_files"):
            workspace.upsert(
                "chart_files", stored.limit(0), CHART_VERSION_KEY, removed, by=REPO_KEY
            )
        else:
            workspace.write(
                chart_files=stored.join(removed, CHART_VERSION_KEY, "left_anti")
            )
    return retention


def pending_chart_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the chart versions whose files must be downloaded, with their package URLs."""
    return files.find_pending_files(
        *read_tables(spark, input_dir, "charts", "chart_files")
    )


def read_merged_repos(workspace: Workspace) -> DataFrame:
    """Read ``repos``, setting the checksum to null where that index's charts have not been merged."""
    repos = workspace.read("repos")
    if not workspace.knows("unmerged_repos"):
        return repos
    flagged = repos.join(
        workspace.read("unmerged_repos").withColumn("unmerged", lit(True)),
        REPO_KEY,
        "left",
    )
    return flagged.withColumn(
        "checksum", when(col("unmerged").isNull(), col("checksum"))
    ).select(repos.columns)


def _inspect_new_fetches(workspace: Workspace, repos: DataFrame) -> DataFrame:
    failed_repos = (
        workspace.read("failed_repos") if workspace.has("failed_repos") else None
    )
    return sync.inspect_fetches(*update_fetch_summary(workspace), repos, failed_repos)


def _merge_charts(workspace: Workspace, inspected: DataFrame) -> None:
    stored = workspace.read("charts")
    incoming = sync.extract_incoming_charts(inspected)
    synced = sync.get_synced_fetches(inspected)
    checked_icons = icons.check_icons(incoming, workspace.read("downloads"))
    with_icons = icons.attach_icons(incoming, checked_icons).select(incoming.columns)
    if workspace.has("charts"):
        workspace.upsert("charts", with_icons, REPO_KEY, removed=synced)
    else:
        workspace.write(charts=sync.merge_charts(stored, with_icons, synced))


def _import_files(workspace: Workspace, max_bytes: int) -> DataFrame:
    stored = workspace.read("chart_files")
    pending = materialize(files.find_pending_files(workspace.read("charts"), stored))
    imports = materialize(
        files.import_files(pending, workspace.read("downloads"), max_bytes)
    )
    imported = files.get_imported_files(imports)
    failed = files.get_failed_imports(imports)
    if workspace.has("chart_files"):
        workspace.upsert("chart_files", imported, CHART_VERSION_KEY, by=REPO_KEY)
        workspace.write(failed_packages=failed)
    else:
        workspace.write(
            chart_files=sync.upsert_rows(stored, imported, CHART_VERSION_KEY),
            failed_packages=failed,
        )
    return imports


def _record_outcomes(
    workspace: Workspace, repos: DataFrame, inspected: DataFrame
) -> None:
    states = sync.compute_sync_states(repos, sync.get_fetch_outcomes(inspected))
    workspace.write(
        repos=sync.recorded_repos(states),
        failed_repos=sync.get_failed_fetches(inspected),
    )
    if workspace.knows("unmerged_repos"):
        workspace.write(unmerged_repos=repos.select(*REPO_KEY).limit(0))
