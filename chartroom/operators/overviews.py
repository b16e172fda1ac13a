"""Per-release and per-namespace summaries that combine the results of several operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from chartroom.functions.resources import (
    CATEGORY_KINDS,
    PENDING_ADDRESS,
    WORKLOAD_KINDS,
)
from chartroom.functions.text import is_blank
from chartroom.keys import REVISION_KEY
from chartroom.operators.access import get_secret_readers
from chartroom.operators.live_state import get_workload_readiness
from chartroom.operators.releases import get_current_revisions
from chartroom.operators.resources import (
    HEALTH_COLUMNS,
    declared_objects,
    health_label,
    link_order,
    object_urls,
    with_observations,
)
from chartroom.operators.updates import OUTDATED_STATES, with_update_state


def build_release_overview(
    releases: DataFrame, watch_events: DataFrame, charts: DataFrame
) -> DataFrame:
    """Build each release's application view, parsing its manifest once and joining to cluster state once."""
    release_columns = [*HEALTH_COLUMNS, "chart_name", "chart_version", "app_version"]
    declared = declared_objects(get_current_revisions(releases), release_columns)
    observed = get_workload_readiness(watch_events).unionByName(
        object_urls(watch_events), allowMissingColumns=True
    )

    kind = col("kind")
    count_conditions = {
        "n_workloads": kind.isin(*WORKLOAD_KINDS),
        "n_services": kind == "Service",
        "n_ingresses": kind == "Ingress",
        "n_secrets": kind == "Secret",
        "n_other": ~kind.isin(*CATEGORY_KINDS),
    }
    sortable_urls = when(col("urls").isNotNull(), struct(*link_order(), "urls"))
    release_totals = (
        with_observations(declared, observed)
        .groupBy(*release_columns)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            count_if(~col("ready")).alias("n_unready"),
            sort_array(collect_list(sortable_urls)).alias("exposed"),
        )
    )
    return with_update_state(release_totals, charts).select(
        *REVISION_KEY,
        "chart_name",
        "chart_version",
        health_label(col("n_unready") == 0).alias("health"),
        *count_conditions,
        array_remove(flatten("exposed.urls"), PENDING_ADDRESS).alias("links"),
        when(~is_blank("app_version"), col("state")).alias("update_state"),
        ((col("revision") > 1) & col("deleted_at").isNull()).alias("can_roll_back"),
    )


def summarize_namespaces(
    namespaces: DataFrame,
    health: DataFrame,
    updates: DataFrame,
    instances: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    """Count each namespace's releases by health and update state, its instances, and subjects with access.

    The inputs are unioned and counted in one aggregation. Subjects with cluster-wide access are counted
    once and the total is added to every exported namespace, which avoids a cross join.
    """

    def select_flags(df: DataFrame, **conditions: Column | bool) -> DataFrame:
        return df.select(
            "namespace",
            *(lit(condition).alias(name) for name, condition in conditions.items()),
        )

    cluster_readers, namespace_readers = get_secret_readers(grants)
    health_col = col("health")
    flags = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            select_flags(namespaces, exported=True),
            select_flags(
                health,
                n_releases=True,
                n_ready=health_col == "Ready",
                n_not_ready=health_col == "Not Ready",
            ),
            select_flags(updates, n_outdated=col("state").isin(*OUTDATED_STATES)),
            select_flags(
                instances,
                n_instances=True,
                n_failed_instances=col("status") == "Failed",
            ),
            select_flags(namespace_readers, n_subjects=True),
        ],
    )
    is_exported = col("exported") > 0
    n_cluster_readers = cluster_readers.agg(count("*")).scalar()
    return (
        flags.groupBy("namespace")
        .agg(*(count_if(name).alias(name) for name in flags.columns[1:]))
        .where(is_exported | (col("n_releases") + col("n_instances") > 0))
        .withColumns(
            {
                "exported": is_exported,
                "n_subjects": when(
                    is_exported, col("n_subjects") + n_cluster_readers
                ).otherwise(0),
            }
        )
    )
