"""Test the physical plan properties that jobs need in order to scale on a large cluster."""

import inspect
import re
from collections import defaultdict
from concurrent.futures import wait

import pytest
from pyspark.sql import DataFrameWriter

from chartroom.jobs import JOBS
from chartroom.sources.schemas import TABLE_SCHEMAS
from tests.support import explain_plan, write_tables

JOBS_WITHOUT_REQUIRED_OPTIONS = [
    name
    for name, job in JOBS.items()
    if all(
        option.default is not option.empty
        for option in list(inspect.signature(job).parameters.values())[2:]
    )
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="module")
def empty_runs(spark, empty_dir, in_background):
    """Run each job on empty tables, capturing the plans of its written and returned DataFrames and its row count."""
    plans_by_job = defaultdict(list)
    sc = spark.sparkContext

    def write_and_record(writer, path, original_write=DataFrameWriter.parquet):
        plans_by_job[sc.getLocalProperty("tested_job")].append(explain_plan(writer._df))
        original_write(writer, path)

    def run_job(job: str) -> tuple[list[str], int]:
        sc.setLocalProperty("tested_job", job)
        report_df = JOBS[job](spark, empty_dir)
        assert None not in plans_by_job
        return [*plans_by_job[job], explain_plan(report_df)], report_df.count()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        futures = in_background(run_job)
        wait(futures.values())
    return futures


@pytest.mark.parametrize("job", JOBS_WITHOUT_REQUIRED_OPTIONS)
def test_job_handles_empty_input_and_avoids_cross_joins_and_single_partition_shuffles(
    empty_runs, job
):
    plans, n_rows = empty_runs[job].result()
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        # Only partial aggregates may be shuffled to a single partition.
        assert not re.search(
            r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\], functions=\[partial_)",
            plan,
        )
    assert n_rows == 0


@pytest.mark.parametrize(
    ("job", "unread_columns"),
    [
        ("release_updates", "manifest|config|description|urls|digest"),
        ("dedup_charts", "raw_icon|description|urls|created"),
        ("check_release_requests", "manifest|values_yaml|edits"),
        ("rollback_origins", "manifest|config|values_yaml"),
        ("release_health", "config|chart_values|event_time"),
        ("get_charts", "raw_icon|pattern"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, job, unread_columns):
    read_schemas = re.findall(
        "ReadSchema: .*", explain_plan(JOBS[job](spark, sample_dir), "formatted")
    )
    assert read_schemas and not re.search(unread_columns, "\n".join(read_schemas))


@pytest.mark.parametrize(
    ("job", "pushed_filter"),
    [
        ("release_updates", "In(status, [DEPLOYED,FAILED])"),
        ("service_summaries", "EqualTo(kind,Service)"),
        ("get_releases", "IsNull(succeeded)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, job, pushed_filter):
    assert pushed_filter in explain_plan(JOBS[job](spark, sample_dir), "formatted")
