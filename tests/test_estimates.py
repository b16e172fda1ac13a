"""Check approximate aggregates and predictions against exact results and held-out labels on the largest sample."""

import os
from bisect import bisect_left, bisect_right
from pathlib import Path
from statistics import mean

import pytest

from chartroom.plans import catalog, resources, upgrades
from chartroom.sources.tables import read_table
from tests.bruteforce.tables import Tables, group_by_key
from tests.support import assert_same_rows, collect_column, collect_records


@pytest.fixture(scope="module")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_audience_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    subjects_by_chart = group_by_key(
        (row.chart_name, row.subject)
        for row in Tables(data_dir).catalog_requests
        if row.chart_name is not None
        and row.action in ("chart", "readme", "values", "schema", "icon", "find")
    )
    rows = collect_records(catalog.approx_chart_audience(spark, data_dir))
    assert {row["chart_name"]: row["n_requests"] for row in rows} == {
        name: len(subjects) for name, subjects in subjects_by_chart.items()
    }
    for row in rows:
        assert row["approx_subjects"] == pytest.approx(
            len(set(subjects_by_chart[row["chart_name"]]) - {None}), rel=0.03
        )


def test_recovery_quantiles_are_within_rank_error_bound(spark, large_dir):
    outages = [
        row
        for row in Tables(large_dir).result_of("workload_outages")
        if row.ending == "recovered"
    ]
    durations_by_kind = group_by_key(
        sorted((kind, row.duration_us) for row in outages for kind in (row.kind, "all"))
    )
    rows = collect_records(resources.approx_recovery_times(spark, large_dir))
    assert {row["kind"] for row in rows} == set(durations_by_kind)
    for row in rows:
        durations = durations_by_kind[row["kind"]]
        assert (row["n_outages"], row["max_us"]) == (len(durations), durations[-1])
        for name, quantile in (("p50_us", 0.5), ("p90_us", 0.9), ("p99_us", 0.99)):
            ranks = range(
                bisect_left(durations, row[name]) + 1,
                bisect_right(durations, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(durations)) for rank in ranks)
                <= 0.002 * len(durations) + 1
            )


def test_upgrade_risk_model_generalizes_to_holdout_and_can_be_reloaded(
    spark, large_dir, tmp_path
):
    rows = collect_records(
        upgrades.upgrade_failure_risk(spark, large_dir, str(tmp_path))
    )
    failed, succeeded = (
        sorted(row["risk"] for row in rows if row["failed"] is label)
        for label in (True, False)
    )
    auc = mean(
        (bisect_left(succeeded, risk) + bisect_right(succeeded, risk)) / 2
        for risk in failed
    ) / len(succeeded)
    assert auc >= 0.72
    assert mean(failed + succeeded) == pytest.approx(
        len(failed) / len(failed + succeeded), abs=0.03
    )

    (metrics,) = collect_records(
        read_table(spark, str(tmp_path), "upgrade_risk_quality")
    )
    assert metrics["n_tested"] == len(failed + succeeded)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    rescored = collect_records(
        upgrades.score_pending_upgrades(spark, large_dir, model_dir=str(tmp_path))
    )
    pending = [row for row in rows if row["cohort"] == "pending"]
    assert_same_rows(
        *(
            [(row["op_id"], round(row["risk"], 9)) for row in scores]
            for scores in (rescored, pending)
        )
    )


@pytest.mark.parametrize(
    "training_end", ["2000-01-01T00:00:00Z", "2030-01-01T00:00:00Z"]
)
def test_upgrades_are_scored_with_little_or_no_training_data(
    spark, awkward_dir, training_end
):
    risks = collect_column(
        upgrades.upgrade_failure_risk(spark, awkward_dir, training_end=training_end),
        "risk",
    )
    assert risks and all(0 < risk < 1 for risk in risks)
