"""Jobs that download the indexes, icons and packages required by the sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartroom.filesystem import Folder
from chartroom.keys import REPO_KEY
from chartroom.operators import sync
from chartroom.operators.chart_files import find_pending_files
from chartroom.plans.sync import read_merged_repos
from chartroom.scaling.scratch import materialize
from chartroom.sources import remote
from chartroom.sources.cluster_lists import cluster_objects
from chartroom.sources.indexes import fetch_succeeded
from chartroom.sources.workspace import Workspace


def fetch_indexes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetcher: remote.Fetcher = remote.http_get,
) -> DataFrame:
    """Download each registered repository's index and append the responses to the ``index_fetches`` log.

    If a repository's credentials are missing, it is logged with no response rather than fetched anonymously.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    responses = materialize(
        remote.fetch_indexes(_repos_with_credentials(workspace), fetcher)
    )
    workspace.append("index_fetches", responses)
    return responses.drop("content")


def fetch_downloads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetcher: remote.Fetcher = remote.http_get,
) -> DataFrame:
    """Download the icons and packages required by the next sync and upsert them into ``downloads``.

    Existing downloads are retained, and a failed download never overwrites a successful one.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        inspected = materialize(
            sync.inspect_latest_fetches(
                workspace.read("index_fetches"), read_merged_repos(workspace)
            )
        )
        incoming = sync.extract_incoming_charts(inspected)
        charts = sync.merge_charts(
            workspace.read("charts"), incoming, sync.get_synced_fetches(inspected)
        )
        packages = find_pending_files(charts, workspace.read("chart_files")).select(
            *REPO_KEY, "url"
        )
        urls = packages.unionByName(
            incoming.select(*REPO_KEY, col("icon").alias("url"))
        )
        responses = materialize(
            remote.fetch_downloads(urls, _repos_with_credentials(workspace), fetcher)
        )
        has_existing = workspace.knows("downloads") or Folder(spark, input_dir).has(
            "downloads.parquet"
        )
        existing = workspace.read("downloads") if has_existing else responses.limit(0)
        failures = responses.where(~fetch_succeeded()).join(
            existing.where(fetch_succeeded()), "url", "left_anti"
        )
        updates = responses.where(fetch_succeeded()).unionByName(failures)
        workspace.upsert(
            "downloads",
            (
                updates
                if workspace.has("downloads")
                else sync.upsert_rows(existing, updates, ["url"])
            ),
            ["url"],
        )
    return responses.drop("content")


def _repos_with_credentials(workspace: Workspace) -> DataFrame:
    return remote.with_credentials(
        workspace.read("repos"),
        cluster_objects(workspace.read("cluster_lists"), "Secret"),
    )
