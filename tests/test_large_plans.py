"""Test jobs under large-data query plans: no broadcast joins, skewed partitions split, join output rebalanced."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from chartroom.jobs import JOBS
from chartroom.scaling import parallelism
from tests.expected import expected_rows
from tests.support import assert_same_rows, explain_plan, collect_records, settings

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
# Maps each job to a regex for the shuffle expected between the join and the parser.
JOBS_THAT_PARSE_AFTER_A_JOIN = {
    **dict.fromkeys(
        ["diff_values", "rebase_values"],
        r"summarise_nodes.*\n.*\n.*Exchange hashpartitioning\(text_id",
    ),
    **dict.fromkeys(["form_params", "forbidden_actions"], "REBALANCE"),
}


@pytest.fixture(scope="module")
def runs(spark, sample_dir, in_background):
    """Run each job, capturing its rows and the plans of every DataFrame it writes or returns."""
    plans_by_job = defaultdict(list)
    sc = spark.sparkContext

    def write_and_record(writer, path, original_write=DataFrameWriter.parquet):
        plans_by_job[sc.getLocalProperty("tested_job")].append(explain_plan(writer._df))
        original_write(writer, path)

    def run_job(job: str) -> tuple[list[dict], str]:
        sc.setLocalProperty("tested_job", job)
        report_df = JOBS[job](spark, sample_dir)
        return collect_records(report_df), "\n".join(
            [*plans_by_job[job], explain_plan(report_df)]
        )

    with settings(spark, LARGE_DATA_SETTINGS), pytest.MonkeyPatch.context() as patch:
        patch.setattr(parallelism, "AMPLE_BYTES_PER_CORE", 0)
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield in_background(run_job)


@pytest.mark.parametrize("job", [*JOBS_THAT_PARSE_AFTER_A_JOIN])
def test_results_do_not_depend_on_broadcasting(runs, sample_dir, job):
    rows, plan = runs[job].result()
    assert "Broadcast" not in plan
    assert_same_rows(rows, expected_rows(sample_dir, job))


@pytest.mark.parametrize("job", JOBS_THAT_PARSE_AFTER_A_JOIN)
def test_join_output_is_repartitioned_before_parsing(runs, job):
    assert re.search(JOBS_THAT_PARSE_AFTER_A_JOIN[job], runs[job].result()[1])
