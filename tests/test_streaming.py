"""Streaming jobs match the batch result regardless of arrival order, batch boundaries and failures."""

import random
import shutil
from concurrent.futures import wait
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartroom.jobs import JOBS
from chartroom.sources.tables import CommitLog
from chartroom.sources.workspace import Workspace
from tests import awkward
from tests.bruteforce.tables import Tables
from tests.expected import expected_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_column,
    append_log_file,
)

STREAMED_LOGS = {
    "stream_catalog_sync": "index_fetches",
    "stream_repo_actions": "watch_events",
    "stream_resource_state": "watch_events",
    "stream_release_health": "watch_events",
    "stream_release_state": "release_ops",
    "stream_failure_counts": "release_ops",
}


@pytest.fixture(scope="module")
def rough_runs(spark, data_dir, tmp_path_factory, in_background):
    """Run each streaming job on three shuffled batches, injecting a failure right after the second one commits."""
    failing_output_dirs = set()
    base_dir = tmp_path_factory.mktemp("streams")

    def commit_then_crash(workspace, *exc_info, commit=Workspace.__exit__):
        commit(workspace, *exc_info)
        if workspace.output_dir in failing_output_dirs:
            raise ConnectionError

    def run_with_injected_failure(job: str):
        job_dir = base_dir / job
        log_name = STREAMED_LOGS[job]
        job_dir.mkdir()
        shutil.copy(f"{data_dir}/releases.parquet", job_dir)
        log_table = pq.read_table(f"{data_dir}/{log_name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(log_table)), len(log_table)
        )

        def append_batch_and_run(batch_index: int):
            append_log_file(
                job_dir, log_name, log_table.take(shuffled_indices[batch_index::3])
            )
            return JOBS[job](
                spark, str(job_dir), str(job_dir / "out"), files_per_batch=1
            )

        append_batch_and_run(0)
        failing_output_dirs.add(str(job_dir / "out"))
        with pytest.raises(StreamingQueryException, match="ConnectionError"):
            append_batch_and_run(1)
        failing_output_dirs.remove(str(job_dir / "out"))
        return append_batch_and_run(2)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Workspace, "__exit__", commit_then_crash)
        futures = in_background(run_with_injected_failure)
        wait(futures.values())
    return futures


@pytest.mark.parametrize("job", STREAMED_LOGS)
def test_matches_batch_result_after_shuffled_input_and_post_commit_crash(
    rough_runs, data_dir, job
):
    assert_same_rows(rough_runs[job].result(), expected_rows(data_dir, job))


@pytest.mark.parametrize(("job", "log"), STREAMED_LOGS.items())
def test_creates_output_table_without_input_files(
    spark, awkward_dir, tmp_path, job, log
):
    shutil.copy(f"{awkward_dir}/releases.parquet", tmp_path)
    (tmp_path / f"{log}.parquet").mkdir()
    starts_from_releases = job in ("stream_release_health", "stream_release_state")
    assert JOBS[job](spark, str(tmp_path)).count() == starts_from_releases * len(
        Tables(awkward_dir).current()
    )


def test_skips_merge_for_unchanged_index(spark, tmp_path):
    output_dir, versions = str(tmp_path / "out"), []
    for fetch_id in (1, 2):
        fetch = {
            "fetch_id": fetch_id,
            **awkward.make_fetch("a/main", awkward.SMALL_INDEX),
        }
        append_log_file(
            tmp_path, "index_fetches", make_arrow_table("index_fetches", [fetch])
        )
        assert collect_column(
            JOBS["stream_catalog_sync"](spark, str(tmp_path), output_dir), "fetch_id"
        ) == [fetch_id]
        versions.append(CommitLog(spark, output_dir).tables["charts"])
    assert versions[0] == versions[1]


def test_ingests_index_snapshots_from_files(spark, tmp_path):
    mirror_dir = tmp_path / "mirror"
    (mirror_dir / "a/main").mkdir(parents=True)
    for filename, chart in (("index-1.yaml", "db"), ("index-2.yaml", "web")):
        (mirror_dir / "a/main" / filename).write_text(
            awkward.SMALL_INDEX.replace("db", chart)
        )
        charts_df = JOBS["stream_catalog_sync"](
            spark, str(tmp_path), str(tmp_path / "out"), index_dir=str(mirror_dir)
        )
        assert collect_column(charts_df, "chart_name") == [chart]


def test_raises_when_source_log_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="watch_events"):
        JOBS["stream_resource_state"](spark, str(tmp_path))


def test_failure_counts_include_late_events(spark, tmp_path):
    for op_id, day in enumerate([10, 11, 0]):
        failure = awkward.make_operation(
            "install",
            "a/new",
            False,
            op_id=op_id,
            requested_at=awkward.START + timedelta(day),
        )
        append_log_file(
            tmp_path, "release_ops", make_arrow_table("release_ops", [failure])
        )
        counts_df = JOBS["stream_failure_counts"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_column(counts_df, "n_failures") == [1, 1, 1]
