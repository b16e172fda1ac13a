"""Release history snapshots, which keep the replay cost of a late operation proportional to how late it is.

A *snapshot* is the tail of the history after an operation (:func:`~chartroom.operators.history.get_history_tails`).
Each batch snapshots the releases it affects. A late operation invalidates later snapshots, and replay resumes from
the latest valid one. Old snapshots are pruned, so a release retains about 2 * log2(n) of its n snapshots,
and a replay starts at most about twice as many snapshots back as it would without pruning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from chartroom.functions.text import is_true
from chartroom.keys import RELEASE_KEY
from chartroom.operators import history, replay
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import map_concurrently
from chartroom.scaling.scratch import materialize

# Sorted oldest first. A snapshot covers the operations up to last_op_id; next_op_id is the next known operation.
SNAPSHOTS_SCHEMA = """
    namespace string, release_name string, first_op_id bigint,
    snapshots array<struct<
        number: bigint, last_op_id: bigint, next_op_id: bigint,
        revisions: array<struct<revision: bigint, status: string, chart_name: string, chart_version: string>>,
        n_hidden: bigint, horizon: bigint
    >>
"""


def rewind_snapshots(stored_snapshots: DataFrame, new_ops: DataFrame) -> DataFrame:
    """Return each release in ``new_ops`` with its stored snapshots that are still valid.

    ``start`` is the latest valid snapshot, or null if replay must begin from the release's stored revisions. ``since``
    is the id of the first previously seen operation that must be replayed, or null if there is none.
    """
    first_new_id = col("first_new")
    batch_bounds = new_ops.groupBy(*RELEASE_KEY).agg(
        F.min("op_id").alias("first_new"), _oldest_rollback_target()
    )
    valid = F.filter(
        "snapshots",
        lambda snapshot: (snapshot["last_op_id"] < first_new_id)
        & ~_may_omit_rollback_target(snapshot),
    )

    def update_next_op_id(snapshot: Column) -> Column:
        return snapshot.withField(
            "next_op_id", least(snapshot["next_op_id"], first_new_id)
        )

    return (
        batch_bounds.join(stored_snapshots, RELEASE_KEY, "left")
        .withColumn("snapshots", coalesce(valid, array()))
        .withColumn("start", try_element_at("snapshots", lit(-1)))
        .select(
            *RELEASE_KEY,
            first_new_id,
            "start",
            when(isnull("start"), col("first_op_id"))
            .otherwise(col("start.next_op_id"))
            .alias("since"),
            least("first_op_id", first_new_id).alias("first_op_id"),
            transform("snapshots", update_next_op_id).alias("snapshots"),
        )
    )


def advance_snapshots(
    affected: DataFrame, releases: DataFrame, steps: DataFrame
) -> DataFrame:
    """Replay ``steps`` (all operations after ``start``) on the result of :func:`rewind_snapshots` to update its snapshots.

    A release that replays operations older than its first new one gets an intermediate snapshot after them. Otherwise,
    a release that receives a late operation in every batch would always replay from the same start.
    """
    spark = affected.sparkSession
    tail_revisions = affected.select(*RELEASE_KEY, inline("start.revisions"))
    revisions = skew_safe_join(
        releases, affected.where(isnull("start")), RELEASE_KEY, "left_semi"
    ).unionByName(tail_revisions)
    revisions, steps = map_concurrently(spark, materialize, [revisions, steps])
    if affected.where(col("since") < col("first_new")).isEmpty():
        new_snapshots = _snapshots_after(steps, revisions, affected)
    else:
        joined = skew_safe_join(
            steps, affected.select(*RELEASE_KEY, "first_new"), RELEASE_KEY
        )
        is_prior = col("op_id") < col("first_new")
        intermediate, final = map_concurrently(
            spark,
            lambda replay_steps: _snapshots_after(replay_steps, revisions, affected),
            [joined.where(is_prior), steps],
        )
        bounds = (
            joined.where(~is_prior)
            .groupBy(*RELEASE_KEY)
            .agg(F.min("op_id").alias("next_op_id"), _oldest_rollback_target())
        )
        valid = intermediate.join(bounds, RELEASE_KEY).where(
            ~_may_omit_rollback_target(col("snapshot"))
        )
        new_snapshots = final.union(
            valid.select(
                *RELEASE_KEY, col("snapshot").withField("next_op_id", col("next_op_id"))
            )
        )

    def assign_sequence_number(snapshot: Column, index: Column) -> Column:
        return snapshot.withField("number", zeroifnull("start.number") + index + 1)

    new_by_release = new_snapshots.groupBy(*RELEASE_KEY).agg(
        sort_array(collect_list("snapshot")).alias("taken")
    )
    snapshots = prune_snapshots(
        concat("snapshots", transform("taken", assign_sequence_number))
    )
    return affected.join(new_by_release, RELEASE_KEY).select(
        *RELEASE_KEY, "first_op_id", snapshots.alias("snapshots")
    )


def prune_snapshots(snapshots: Column) -> Column:
    """Retain the latest four snapshots, every second of the previous four, every fourth of the eight before, and so on."""
    latest_number = element_at(snapshots, -1)["number"]

    def should_retain(snapshot: Column) -> Column:
        number = snapshot["number"]
        return latest_number - number < 4 * number.bitwiseAND(-number)

    return F.filter(snapshots, should_retain)


def latest_snapshots(release_snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each release, flattened into columns."""
    return release_snapshots.select(
        *RELEASE_KEY, element_at("snapshots", -1).alias("tail")
    ).select(*RELEASE_KEY, "tail.*")


def _snapshots_after(
    steps: DataFrame, revisions: DataFrame, affected: DataFrame
) -> DataFrame:
    """Replay ``steps`` and return one unnumbered ``snapshot`` for each release that has any."""
    # Release state does not depend on chart values, so they are neither journaled nor read.
    null_values = lit(None).cast("string")
    revisions = revisions.withColumn("config", null_values)
    steps = steps.withColumn("values_yaml", null_values)
    effects = replay.replay_operations(revisions, steps)
    merged = materialize(
        history.merge_history(revisions, steps, effects).select(
            *RELEASE_KEY, *history.TAIL_FIELDS
        )
    )
    replay_summary = effects.groupBy(*RELEASE_KEY).agg(
        F.max("op_id").alias("last_op_id"),
        bool_or(col("step") == "purge").alias("was_purged"),
    )
    prior_hidden_count = when(~col("was_purged"), col("hidden_before"))
    snapshot = struct(
        lit(0).cast("bigint").alias("number"),
        "last_op_id",
        lit(None).cast("bigint").alias("next_op_id"),
        coalesce("revisions", array()).alias("revisions"),
        (zeroifnull("n_hidden") + zeroifnull(prior_hidden_count)).alias("n_hidden"),
        "horizon",
    )
    return (
        replay_summary.join(
            affected.select(*RELEASE_KEY, col("start.n_hidden").alias("hidden_before")),
            RELEASE_KEY,
        )
        .join(history.get_history_tails(merged), RELEASE_KEY, "left")
        .select(*RELEASE_KEY, snapshot.alias("snapshot"))
    )


def _oldest_rollback_target() -> Column:
    return F.min(when(col("action") == "rollback", col("target_revision"))).alias(
        "oldest_target"
    )


def _may_omit_rollback_target(snapshot: Column) -> Column:
    """Return whether a rollback may target a revision that the snapshot counts in ``n_hidden`` but does not store."""
    return is_true(
        (snapshot["n_hidden"] > 0) & (col("oldest_target") <= snapshot["horizon"])
    )
