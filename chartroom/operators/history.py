"""Build revision histories by merging stored revisions with the effects of replayed operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    col,
    collect_list,
    count,
    lit,
    max_by,
    size,
    struct,
    when,
)

from chartroom.keys import RELEASE_KEY, REVISION_KEY
from chartroom.operators.replay import REVISION_CREATING_STEPS
from chartroom.scaling.keyed import skew_safe_join
from chartroom.sources.logs import DEPLOY_ACTIONS, finished_ops

# The fields a history tail stores per revision, and the number of recent revisions it retains.
TAIL_FIELDS = ["revision", "status", "chart_name", "chart_version"]
TAIL_REVISIONS = 32


def merge_history(
    releases: DataFrame, release_ops: DataFrame, effects: DataFrame
) -> DataFrame:
    """Return every revision that remains after the operations, with its final status, chart and config.

    ``op_id`` is null for stored revisions. ``target_revision`` is only set for rollbacks.
    """
    step = col("step")
    purged = effects.where(step == "purge").select(*RELEASE_KEY).distinct()
    stored_revisions = skew_safe_join(releases, purged, RELEASE_KEY, "left_anti")
    retained_effects = effects.where(col("fits") & col("survives"))
    new_revisions = retained_effects.where(step.isin(*REVISION_CREATING_STEPS)).select(
        *REVISION_KEY,
        when(step == "failed_upgrade", "FAILED").otherwise("DEPLOYED").alias("status"),
        "origin_revision",
        "op_id",
        when(step == "rollback", col("target_revision")).alias("target_revision"),
        "hops",
    )
    revisions = stored_revisions.select(
        *REVISION_KEY, "status", col("revision").alias("origin_revision")
    ).unionByName(new_revisions, allowMissingColumns=True)

    is_deployed = col("status") == "DEPLOYED"
    last_deployed = (
        new_revisions.where(is_deployed)
        .groupBy(*RELEASE_KEY)
        .agg(F.max("revision").alias("last_deployed"))
    )
    deleted = (
        retained_effects.where(step == "delete")
        .select(*REVISION_KEY, lit(True).alias("deleted"))
        .distinct()
    )
    status = (
        when(col("deleted"), "DELETED")
        .when(is_deployed & (col("revision") < col("last_deployed")), "SUPERSEDED")
        .otherwise(col("status"))
    )
    revisions = skew_safe_join(revisions, last_deployed, RELEASE_KEY).join(
        deleted, REVISION_KEY, "left"
    )

    content_columns = ["chart_name", "chart_version", "config"]
    deployments = finished_ops(release_ops, *DEPLOY_ACTIONS).select(
        "op_id", "chart_name", "version", "values_yaml"
    )
    origin_revisions = (
        new_revisions.join(deployments.toDF("op_id", *content_columns), "op_id")
        .select(*REVISION_KEY, *content_columns)
        .unionByName(stored_revisions.select(*REVISION_KEY, *content_columns))
        .withColumnRenamed("revision", "origin_revision")
    )
    return skew_safe_join(
        revisions, origin_revisions, [*RELEASE_KEY, "origin_revision"]
    ).select(
        *REVISION_KEY,
        status.alias("status"),
        *content_columns,
        "op_id",
        "target_revision",
        "origin_revision",
        "hops",
    )


def find_inapplicable_operations(effects: DataFrame) -> DataFrame:
    """Return successful operations that cannot be applied to the history, indicating gaps in the log."""
    inapplicable = effects.where(~col("fits") & (col("step") != "failed_upgrade"))
    return inapplicable.select("op_id", *RELEASE_KEY, "step", "target_revision")


def rollback_origins(history: DataFrame) -> DataFrame:
    """Return the rollback revisions in a merged history, with the original revision each one restored."""
    return history.where(col("target_revision").isNotNull()).select(
        *REVISION_KEY,
        "op_id",
        "target_revision",
        "origin_revision",
        "hops",
        "chart_version",
    )


def release_states(history: DataFrame) -> DataFrame:
    """Return each release's latest revision, revision count and latest deployed revision."""
    return history.groupBy(*RELEASE_KEY).agg(
        F.max("revision").alias("revision"),
        *(
            max_by(name, "revision").alias(name)
            for name in ("status", "chart_name", "chart_version")
        ),
        count("*").alias("n_revisions"),
        F.max(when(col("status") == "DEPLOYED", col("revision"))).alias(
            "deployed_revision"
        ),
    )


def get_history_tails(history: DataFrame) -> DataFrame:
    """Return a bounded tail of each release's history, used instead of the full history for incremental updates.

    ``revisions`` holds the revisions above the ``horizon`` cutoff, plus the latest deployed one at or below it,
    which becomes the deployed revision if the later ones are deleted. ``n_hidden`` counts the omitted revisions.
    """
    cutoffs = history.groupBy(*RELEASE_KEY).agg(
        (F.max("revision") - TAIL_REVISIONS).alias("horizon")
    )
    entry = struct(*TAIL_FIELDS)
    is_recent = col("revision") > col("horizon")
    older_deployed = F.max(when(~is_recent & (col("status") == "DEPLOYED"), entry))
    tail_revisions = array_compact(
        array_append(collect_list(when(is_recent, entry)), older_deployed)
    )
    return (
        skew_safe_join(history, cutoffs, RELEASE_KEY)
        .groupBy(*RELEASE_KEY, "horizon")
        .agg(
            tail_revisions.alias("revisions"),
            (count("*") - size(tail_revisions)).alias("n_hidden"),
        )
    )


def get_states_from_tails(tails: DataFrame) -> DataFrame:
    """Compute the same result as :func:`release_states` from the output of :func:`get_history_tails`."""
    latest_revision = array_max("revisions")
    deployed_revisions = F.filter(
        "revisions", lambda entry: entry["status"] == "DEPLOYED"
    )
    return tails.select(
        *RELEASE_KEY,
        *(latest_revision[name].alias(name) for name in TAIL_FIELDS),
        (size("revisions") + col("n_hidden")).alias("n_revisions"),
        array_max(deployed_revisions["revision"]).alias("deployed_revision"),
    )
