"""Streaming jobs for cluster objects."""

from pyspark.sql import DataFrame, SparkSession

from chartroom.keys import DECLARED_OBJECT_KEY, OBJECT_KEY, RELEASE_KEY
from chartroom.operators import live_state, resources
from chartroom.scaling.scratch import materialize
from chartroom.sources.tables import stream_table
from chartroom.sources.workspace import Workspace
from chartroom.streaming.runner import run_streaming_merge


def stream_resource_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest state or error of every cluster object in ``resource_states``.

    A deleted object is kept as a tombstone, so that a late event cannot recreate it.
    """

    def upsert_states(space: Workspace, changed: DataFrame) -> None:
        space.upsert("resource_states", changed, OBJECT_KEY)

    states = live_state.get_resource_states(
        stream_table(spark, input_dir, "watch_events", files_per_batch)
    )
    return run_streaming_merge(
        "resource_states", states, upsert_states, input_dir, output_dir, interval
    ).read("resource_states")


def stream_release_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each release's health in ``live_health`` as its workloads change.

    Releases are read from the input only once, when the stream first starts.
    """
    readiness = live_state.get_workload_readiness(
        stream_table(spark, input_dir, "watch_events", files_per_batch)
    )
    space = run_streaming_merge(
        "live_health", readiness, merge_readiness, input_dir, output_dir, interval
    )
    return space.read("live_health").drop("revision")


def merge_readiness(space: Workspace, changed: DataFrame) -> None:
    """Upsert the changed workloads and recompute the health of the releases that own them.

    Only the first batch parses the manifests and evaluates every release. It stores the declared workloads twice,
    partitioned by workload and by release, so that each lookup in a later batch can prune partitions by its key.
    """
    changed = materialize(changed, space.spark)
    is_first_batch = not space.has("declared_workloads")
    space.upsert("workload_readiness", changed, OBJECT_KEY)
    if is_first_batch:
        space.write(
            declared_workloads=resources.declared_workloads(
                space.read_input("releases")
            )
        )
        declared = space.read("declared_workloads")
        readiness = changed
        space.write(
            workload_owners=declared.select(*DECLARED_OBJECT_KEY, *RELEASE_KEY).dropna(
                subset="kind"
            )
        )
        space.partition("declared_workloads", RELEASE_KEY)
        space.partition("workload_owners", DECLARED_OBJECT_KEY)
    else:
        declared, readiness = _get_affected_workloads(space, changed)
    space.upsert(
        "live_health", resources.release_health(declared, readiness), RELEASE_KEY
    )


def _get_affected_workloads(
    space: Workspace, changed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the declared workloads and their latest readiness for every release that owns a changed workload."""
    candidates = space.read_near(
        "workload_owners", changed.select(*OBJECT_KEY).toDF(*DECLARED_OBJECT_KEY)
    )
    owners = materialize(
        resources.with_observations(candidates, changed, "left_semi")
        .select(*RELEASE_KEY)
        .distinct()
    )
    declared = materialize(
        space.read_near("declared_workloads", owners).join(
            owners, RELEASE_KEY, "left_semi"
        )
    )
    return declared, space.read_near(
        "workload_readiness", declared.select(*DECLARED_OBJECT_KEY).toDF(*OBJECT_KEY)
    )
