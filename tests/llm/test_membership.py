"""Tests for filtering rows by ID with sparse and saturated bitmaps."""

import pytest

from chartroom.llm import membership
from tests.support import assert_same_rows, make_df, explain_plan, settings


@pytest.mark.parametrize(
    ("n_ids", "max_bits"), [(0, 1 << 20), (300, 1 << 20), (300, 64)]
)
def test_id_filters_split_rows_exactly(spark, monkeypatch, n_ids, max_bits):
    monkeypatch.setattr(membership, "MAX_BITS", max_bits)
    rows = [("mine", doc_id) for doc_id in [*range(-5, 1000), 3, 4, None]]
    selected_ids = range(0, 3 * n_ids, 3)
    docs_df = make_df(spark, "id string, doc_id long", rows)
    ids_df = make_df(
        spark,
        "doc_id int",
        [(doc_id,) for doc_id in selected_ids] * 2 + [(None,)] * bool(selected_ids),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            membership.with_ids(docs_df, ids_df),
            [row for row in rows if row[1] in selected_ids],
        )
        assert_same_rows(
            membership.without_ids(docs_df, ids_df),
            [row for row in rows if row[1] not in selected_ids],
        )


@pytest.mark.parametrize("choose", [membership.with_ids, membership.without_ids])
def test_bitmap_prefilter_runs_in_jvm_before_exact_join(spark, choose):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(
            choose(spark.range(100).toDF("doc_id"), spark.range(9).toDF("doc_id"))
        )
    assert "Python" not in plan and plan.index("SortMergeJoin") < plan.rindex(
        "BroadcastHashJoin"
    )
