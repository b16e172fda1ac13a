"""Replay the log of completed operations to determine which revision each one added or deleted.

Whether an operation can be applied depends on all earlier ones, but only through a small state: the
last purge, the number of revisions added since, and whether the latest one is deleted. Only revision
numbering is therefore replayed sequentially, using a few integers per operation;
:mod:`chartroom.operators.history` does the rest with joins.

No task replays more than one *slice* (a bounded batch of operations) of a release. If a release spans
several slices, they are replayed in parallel from estimated start states. The results are propagated
to refine the estimates until they converge. Each iteration makes at least one more slice exact, and
because the initial estimate assumes that every operation applies, a few iterations usually suffice.
"""

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chartroom.functions.text import is_true
from chartroom.keys import RELEASE_KEY
from chartroom.scaling.graphs import follow_chains
from chartroom.scaling.keyed import skew_safe_join, split_hot_keys
from chartroom.scaling.ordering import add_row_numbers
from chartroom.scaling.parallelism import repartition_small_input
from chartroom.scaling.scratch import materialize

SLICE_SIZE = 1 << 16

REVISION_CREATING_STEPS = ("install", "upgrade", "failed_upgrade", "rollback")
_REPLAY_RESULT_TYPE = """struct<
    progress struct<purged_by bigint, added bigint, deleted boolean>,
    effects array<struct<
        op_id bigint, step string, target_revision bigint,
        fits boolean, revision bigint, origin_revision bigint, hops int
    >>
>"""


def classify_history_step() -> Column:
    """Classify a ``release_ops`` row by its effect on the release history, or return null if it has none."""
    action = col("action")
    succeeded = col("succeeded")
    return (
        when(~succeeded & (action == "upgrade"), "failed_upgrade")
        .when(succeeded & (action == "delete") & col("purge"), "purge")
        .when(
            succeeded & action.isin("install", "upgrade", "rollback", "delete"), action
        )
    )


def replay_operations(
    releases: DataFrame, release_ops: DataFrame, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return the effect of each operation as a materialized DataFrame with one row per operation.

    ``fits`` is true if it could be applied, ``revision`` is the revision it added or deleted, and
    ``survives`` is true if no purge followed it. A rollback's ``origin_revision`` is the revision whose
    content it restores through a chain of ``hops`` rollbacks; other added revisions are their own origin.
    """
    steps = release_ops.select(
        *RELEASE_KEY, "op_id", classify_history_step().alias("step"), "target_revision"
    ).where(col("step").isNotNull())
    cold_steps, hot_steps = split_hot_keys(steps, RELEASE_KEY, slice_size)
    effects = materialize(_replay_unsliced(releases, cold_steps))
    return (
        effects
        if hot_steps is None
        else effects.unionByName(_replay_in_slices(releases, hot_steps, slice_size))
    )


def _replay_unsliced(releases: DataFrame, steps: DataFrame) -> DataFrame:
    start = _state_struct(lit(None), lit(0), col("stored_deleted"))
    replayed = _apply_slice_steps(
        _group_steps_into_slices(releases, steps, RELEASE_KEY).withColumn(
            "start", start
        )
    )
    return _explode_effects(
        replayed.withColumn("last_purge", col("progress.purged_by"))
    )


def _replay_in_slices(
    releases: DataFrame, steps: DataFrame, slice_size: int
) -> DataFrame:
    ordered, _ = add_row_numbers(steps.distinct(), *RELEASE_KEY, "op_id")
    slice_key = [*RELEASE_KEY, "slice"]
    slices = materialize(
        _group_steps_into_slices(
            releases,
            ordered.withColumn("slice", floor(col("position") / slice_size)),
            slice_key,
        )
    )
    replayed = materialize(
        _apply_slice_steps(
            repartition_small_input(
                slices.join(_converge_start_states(slices, slice_key), slice_key)
            )
        )
    )
    last_purges = replayed.groupBy(*RELEASE_KEY).agg(
        F.max("progress.purged_by").alias("last_purge")
    )
    effects = materialize(
        _explode_effects(skew_safe_join(replayed, last_purges, RELEASE_KEY))
    )
    # Each slice resolves rollbacks only back to its own start, so resolve chains that cross slices here.
    is_rollback = col("fits") & (col("step") == "rollback") & col("survives")
    resolved_rollbacks = follow_chains(
        effects.where(is_rollback), RELEASE_KEY, "revision", "origin_revision"
    )
    return effects.where(~is_rollback).unionByName(resolved_rollbacks)


def _converge_start_states(slices: DataFrame, slice_key: list[str]) -> DataFrame:
    """Compute each slice's exact start state by fixed-point iteration.

    Each iteration replays only the slices whose start state changed and keeps one small row per slice.
    """

    def compute_outcomes(start_states: DataFrame) -> DataFrame:
        replayed = _apply_slice_steps(
            repartition_small_input(slices.join(start_states, slice_key))
        )
        return replayed.select(*slice_key, "stored_deleted", "start", "progress")

    outcomes = materialize(
        compute_outcomes(
            _propagate_start_states(
                slices.withColumn("progress", _estimate_initial_progress())
            )
        )
    )
    while True:
        estimated_states = outcomes.select(*slice_key, "start")
        changed = materialize(
            _propagate_start_states(outcomes).exceptAll(estimated_states)
        )
        if changed.isEmpty():
            return estimated_states
        outcomes = materialize(
            outcomes.join(changed, slice_key, "left_anti").unionByName(
                compute_outcomes(changed)
            )
        )


def _group_steps_into_slices(
    releases: DataFrame, steps: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return one row per key with its deduplicated, sorted ``steps`` and the latest stored revision's state."""
    targets = releases.select(
        *RELEASE_KEY,
        col("revision").alias("target_revision"),
        lit(True).alias("target_stored")
    )
    stored_state = releases.groupBy(*RELEASE_KEY).agg(
        F.max("revision").alias("stored_last"),
        max_by(col("status") == "DELETED", "revision").alias("stored_deleted"),
    )
    step = struct("op_id", "step", "target_revision", "target_stored")
    return (
        skew_safe_join(steps, targets, [*RELEASE_KEY, "target_revision"])
        .groupBy(*key_columns)
        .agg(sort_array(collect_set(step)).alias("steps"))
        .join(stored_state, RELEASE_KEY, "left")
    )


def _state_struct(purged_by: Column, n_added: Column, is_deleted: Column) -> Column:
    return struct(
        purged_by.cast("bigint").alias("purged_by"),
        n_added.cast("bigint").alias("added"),
        is_true(is_deleted).alias("deleted"),
    )


def _estimate_initial_progress() -> Column:
    """Return the initial estimate of a slice's state change."""
    purged_by = array_max(
        transform("steps", lambda op: when(op["step"] == "purge", op["op_id"]))
    )
    n_added = aggregate(
        "steps",
        lit(0),
        lambda count, op: when(op["step"] == "purge", 0).otherwise(
            count + op["step"].isin(*REVISION_CREATING_STEPS).cast("int")
        ),
    )
    return _state_struct(purged_by, n_added, lit(False))


def _propagate_start_states(slices: DataFrame) -> DataFrame:
    """Derive each slice's start state from the ``progress`` of the preceding slices."""
    release_window = Window.partitionBy(*RELEASE_KEY).orderBy("slice")
    preceding_window = release_window.rowsBetween(Window.unboundedPreceding, -1)
    since_purge_window = Window.partitionBy(*RELEASE_KEY, "purged_by").orderBy("slice")
    start = _state_struct(
        lag("purged_by").over(release_window),
        lag("added", default=0).over(release_window),
        coalesce(
            last("progress.deleted", ignorenulls=True).over(preceding_window),
            "stored_deleted",
        ),
    )
    return (
        slices.withColumn("purged_by", F.max("progress.purged_by").over(release_window))
        .withColumn("added", F.sum("progress.added").over(since_purge_window))
        .select(*RELEASE_KEY, "slice", start.alias("start"))
    )


def _apply_slice_steps(slices: DataFrame) -> DataFrame:
    """Replay each slice, replacing its ``steps`` with their ``effects`` and state change (``progress``)."""
    spark_type = DataType.fromDDL(_REPLAY_RESULT_TYPE)
    arrow_type = to_arrow_type(spark_type)

    def replay_batch(
        last_revisions: pa.Array, starts: pa.Array, steps: pa.Array
    ) -> pa.Array:
        all_steps = zip(*(field.to_pylist() for field in steps.flatten().flatten()))
        slice_steps = (
            islice(all_steps, length) for length in steps.value_lengths().to_pylist()
        )
        return pa.array(
            list(
                map(
                    _replay_slice,
                    last_revisions.to_pylist(),
                    starts.to_pylist(),
                    slice_steps,
                )
            ),
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    result = arrow_udf(replay_batch, spark_type).asNondeterministic()(
        "stored_last", "start", "steps"
    )
    return (
        slices.withColumn("replay", result)
        .select("*", "replay.*")
        .drop("replay", "steps")
    )


def _explode_effects(replayed: DataFrame) -> DataFrame:
    return (
        replayed.select(*RELEASE_KEY, "last_purge", inline("effects"))
        .withColumn("survives", ~is_true(col("op_id") < col("last_purge")))
        .drop("last_purge")
    )


def _replay_slice(stored_last: int | None, start: dict, steps: Iterable[tuple]) -> dict:
    """Replay one slice and assign revision numbers. In ``progress``, None means unchanged from the start state."""
    if start["purged_by"] is not None:
        stored_last = None
    n_added = start["added"]
    is_deleted = start["deleted"]
    progress = {"purged_by": None, "added": 0, "deleted": None}
    origins, effects = {}, []
    for op_id, step, target, target_stored in steps:
        release_exists = stored_last is not None or n_added > 0
        last_revision = (stored_last or 0) + n_added
        if step == "install":
            is_applicable = not release_exists
        elif step == "rollback":
            target_was_added = (
                target is not None and last_revision - n_added < target <= last_revision
            )
            is_applicable = target_was_added or (
                stored_last is not None and target_stored is True
            )
        else:
            is_applicable = release_exists and (
                step in ("delete", "purge") or not is_deleted
            )
        effect = {
            "op_id": op_id,
            "step": step,
            "target_revision": target,
            "fits": is_applicable,
        }
        effects.append(effect)

        if step == "purge":
            stored_last = None
            n_added = 0
            is_deleted = False
            origins = {}
            progress = {"purged_by": op_id, "added": 0, "deleted": False}
        elif is_applicable and step == "delete":
            effect["revision"] = last_revision
            is_deleted = progress["deleted"] = True
        elif is_applicable:
            n_added += 1
            progress["added"] += 1
            if step == "rollback":
                origin, hops = origins.get(target, (target, 0))
                origins[last_revision + 1] = origin, hops + 1
                is_deleted = progress["deleted"] = False
            origin, hops = origins.get(last_revision + 1, (last_revision + 1, 0))
            effect.update(revision=last_revision + 1, origin_revision=origin, hops=hops)
    return {"progress": progress, "effects": effects}
