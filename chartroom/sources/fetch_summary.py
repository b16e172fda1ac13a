"""Maintain a persisted summary of the fetch log so that each sync reads the log incrementally.

``latest_fetches`` holds each repository's latest fetch with its checksum and row location in the log, and
``summarised_files`` lists the log files already processed. Progress is tracked by file rather than by ``fetch_id``,
so late-arriving fetches are never missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartroom.keys import REPO_KEY
from chartroom.scaling.keyed import latest_per_key, skew_safe_join
from chartroom.sources.indexes import (
    file_id,
    filter_by_file_ids,
    latest_fetches,
    with_row_location,
    summarise_fetches,
)
from chartroom.sources.workspace import Workspace


def update_fetch_summary(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Update the summary as part of the run's commit. Return the latest fetches and the log with row locations.

    Old log files can safely be expired. If a file containing a repository's latest fetch was deleted or replaced,
    the summary is rebuilt from the full log.
    """
    source = workspace.holder_of("index_fetches")
    # List before reading, so a file that arrives in between is at worst reprocessed, never wrongly marked as processed.
    files = source.list_files("index_fetches").select(file_id().alias("file"))
    log = with_row_location(source.read("index_fetches"))
    if workspace.has("latest_fetches") and _all_fetches_in_files(
        workspace.read("latest_fetches"), files
    ):
        new_fetches = filter_by_file_ids(
            log, files.join(workspace.read("summarised_files"), "file", "left_anti")
        )
        latest = latest_per_key(
            workspace.read("latest_fetches").unionByName(
                summarise_fetches(new_fetches)
            ),
            REPO_KEY,
            "fetch_id",
        )
    else:
        latest = latest_fetches(log)
    workspace.write(latest_fetches=latest, summarised_files=files)
    return workspace.read("latest_fetches"), log


def _all_fetches_in_files(fetches: DataFrame, files: DataFrame) -> bool:
    return skew_safe_join(
        fetches.select(col("place.file")), files, ["file"], "left_anti"
    ).isEmpty()
