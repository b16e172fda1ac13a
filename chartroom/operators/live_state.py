"""Derive the current and historical state of cluster objects from the watch log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    percentile_approx,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from chartroom.functions.resources import (
    WORKLOAD_KINDS,
    external_address,
    is_ready,
    observed_state,
    format_ports,
    replica_counts,
    parse_service,
    parse_workload,
)
from chartroom.keys import OBJECT_KEY
from chartroom.scaling.keyed import latest_per_key
from chartroom.scaling.ordering import SLICE_BITS, with_following

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def get_resource_states(watch_events: DataFrame, *kinds: str) -> DataFrame:
    """Return each object's latest event, optionally filtered by ``kinds``. Supports streaming input.

    ``state`` is 'live', 'deleted' or 'error', and only live objects have a ``body``.
    """
    return (
        latest_per_key(_filter_by_kind(watch_events, *kinds), OBJECT_KEY, "seq")
        .withColumn("state", observed_state(col("event_type"), col("body")))
        .withColumn("body", when(col("state") == "live", col("body")))
        .select(*OBJECT_KEY, "seq", "event_time", "state", "body", "error")
    )


def get_workload_readiness(watch_events: DataFrame) -> DataFrame:
    """Return whether each workload is ``ready`` as of its latest event, ``seq``. Supports streaming input."""
    latest_events = latest_per_key(
        _filter_by_kind(watch_events, *WORKLOAD_KINDS), OBJECT_KEY, "seq"
    )
    return _with_condition(latest_events).select(
        *OBJECT_KEY, "seq", (col("condition") == "ready").alias("ready")
    )


def summarize_workloads(watch_events: DataFrame) -> DataFrame:
    """Return the desired, up-to-date and available replica counts of every live workload."""
    kind = col("kind")
    status = col("workload.status")
    desired, available = replica_counts(kind, status)
    counts = {
        "desired": zeroifnull(desired),
        "up_to_date": when(kind != "DaemonSet", zeroifnull(status["updatedReplicas"])),
        "available": zeroifnull(available),
    }
    return (
        _get_live_objects(watch_events, *WORKLOAD_KINDS)
        .withColumn("workload", parse_workload("body"))
        .select(
            *OBJECT_KEY,
            *(count.try_cast("int").alias(name) for name, count in counts.items()),
        )
    )


def service_summaries(watch_events: DataFrame) -> DataFrame:
    """Return the type, addresses and ports of every live Service."""
    service = col("service")
    return (
        _get_live_objects(watch_events, "Service")
        .withColumn("service", parse_service("body"))
        .select(
            "api_version",
            "namespace",
            "name",
            service["spec"]["type"].alias("service_type"),
            service["spec"]["clusterIP"].alias("cluster_ip"),
            external_address(service).alias("external_ip"),
            format_ports(service).alias("ports"),
        )
    )


def workload_outages(
    watch_events: DataFrame, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Return each period in which a workload was not ready, with its outcome and duration.

    Unready events are grouped into outages by the next recovery or deletion event.
    """
    condition = col("condition")
    workload_events = _filter_by_kind(watch_events, *WORKLOAD_KINDS)
    events = _with_condition(workload_events).select(
        *OBJECT_KEY, "seq", "event_time", condition
    )
    end_reason = when(condition == "ready", "recovered").when(
        condition == "deleted", "deleted"
    )
    end_event = when(
        end_reason.isNotNull(), struct("seq", "event_time", end_reason.alias("ending"))
    )
    return (
        with_following(events, OBJECT_KEY, col("seq"), end_event, "end", slice_bits)
        .where(condition == "unready")
        .groupBy(*OBJECT_KEY, "end")
        .agg(
            F.min("seq").alias("start_seq"),
            min_by("event_time", "seq").alias("started_at"),
            F.count("*").alias("n_events"),
        )
        .select(
            "start_seq",
            *OBJECT_KEY,
            "started_at",
            "n_events",
            coalesce("end.ending", lit("open")).alias("ending"),
            (unix_micros("end.event_time") - unix_micros("started_at")).alias(
                "duration_us"
            ),
        )
    )


def summarize_recovery_times(outages: DataFrame) -> DataFrame:
    """Return the count, maximum and approximate quantiles of recovery times, per kind and overall ('all')."""
    quantiles = percentile_approx("duration_us", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        outages.where(col("ending") == "recovered")
        .rollup("kind")
        .agg(
            F.count("*").alias("n_outages"),
            F.max("duration_us").alias("max_us"),
            quantiles.alias("at"),
        )
        .select(
            coalesce("kind", lit("all")).alias("kind"),
            "n_outages",
            "max_us",
            *(
                col("at")[index].alias(name)
                for index, name in enumerate(("p50_us", "p90_us", "p99_us"))
            ),
        )
    )


def _filter_by_kind(watch_events: DataFrame, *kinds: str) -> DataFrame:
    return watch_events.where(col("kind").isin(*kinds)) if kinds else watch_events


def _get_live_objects(watch_events: DataFrame, *kinds: str) -> DataFrame:
    latest_events = latest_per_key(
        _filter_by_kind(watch_events, *kinds), OBJECT_KEY, "seq"
    )
    return latest_events.where(observed_state(col("event_type"), col("body")) == "live")


def _with_condition(workload_events: DataFrame) -> DataFrame:
    """Add the workload's ``condition`` at each event: 'deleted', 'error', 'ready' or 'unready'."""
    event_type = col("event_type")
    workload = col("workload")
    condition = (
        when(event_type == "DELETED", "deleted")
        .when((event_type == "ERROR") | workload.isNull(), "error")
        .when(is_ready(col("kind"), workload["status"]), "ready")
        .otherwise("unready")
    )
    return workload_events.withColumn("workload", parse_workload("body")).withColumn(
        "condition", condition
    )
