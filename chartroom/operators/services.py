"""Service catalog queries. Brokers offer classes with plans, and their instances are accessed through bindings.

The inputs are typed tables from :func:`chartroom.sources.cluster_lists.cluster_objects`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collate,
    concat,
    count,
    get,
    inline,
    left,
    lit,
    lower,
    map_keys,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from chartroom.functions.secrets import deduplicate_map_entries, entry_details
from chartroom.functions.text import is_true, null_if_empty, or_empty
from chartroom.functions.times import parse_instant
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.ordering import add_row_numbers

# Maps each instance status to a regex for the condition's reason. The first match wins.
STATUS_PATTERNS = {
    "Provisioning": "Provisioning",
    "Provisioned": "Provisioned|Success",
    "Failed": "Failed|Error",
    "Deprovisioning": "Deprovisioning",
}


def list_service_brokers(
    brokers: DataFrame,
    classes: DataFrame,
    plans: DataFrame,
    instances: DataFrame,
    bindings: DataFrame,
) -> DataFrame:
    """List brokers with their URL, relist request count, last refresh time and dependent object counts.

    Counts are pre-aggregated at each level, so every join is one-to-one even for heavily used classes. Objects
    with dangling references are not counted.
    """
    count_cols = ["n_plans", "n_instances", "n_bindings"]
    sum_exprs = [F.sum(count_col).alias(count_col) for count_col in count_cols]
    instance_key = ["namespace", "instance_name"]
    binding_counts = (
        _select_binding_references(bindings)
        .groupBy(*instance_key)
        .agg(count("*").alias("n_bindings"))
    )
    instance_counts = (
        _select_instance_references(instances)
        .join(binding_counts, instance_key, "left")
        .withColumn("n_instances", lit(1))
    )
    plan_counts = plans.select(
        col("spec.clusterServiceClassRef.name").alias("class_name"),
        lit(1).alias("n_plans"),
    )
    per_class = (
        instance_counts.unionByName(plan_counts, allowMissingColumns=True)
        .groupBy("class_name")
        .agg(*sum_exprs)
    )
    per_broker = (
        classes.join(per_class, col("name") == col("class_name"), "left")
        .groupBy(col("spec.clusterServiceBrokerName").alias("name"))
        .agg(count("*").alias("n_classes"), *sum_exprs)
    )
    return brokers.join(per_broker, "name", "left").select(
        col("name").alias("broker_name"),
        "spec.url",
        zeroifnull("spec.relistRequests").alias("relist_requests"),
        parse_instant(col("status.lastCatalogRetrievalTime")).alias("refreshed_at"),
        *(
            zeroifnull(count_col).alias(count_col)
            for count_col in ["n_classes", *count_cols]
        ),
    )


def list_service_classes(classes: DataFrame, brokers: DataFrame) -> DataFrame:
    """List classes ranked by external name (Unicode collation), with their broker's last refresh time."""
    class_details = classes.select(
        col("name").alias("class_name"),
        col("spec.externalName").alias("external_name"),
        col("spec.clusterServiceBrokerName").alias("broker_name"),
        _display_text("displayName", "externalName").alias("display_name"),
        _display_text("longDescription", "description").alias("description"),
        col("spec.externalMetadata.imageUrl").alias("image_url"),
    )
    refresh_times = brokers.select(
        col("name").alias("broker_name"),
        parse_instant(col("status.lastCatalogRetrievalTime")).alias(
            "broker_refreshed_at"
        ),
    )
    ranked, _ = add_row_numbers(
        class_details, collate(or_empty("external_name"), "UNICODE"), "class_name"
    )
    return skew_safe_join(ranked, refresh_times, ["broker_name"]).select(
        "class_name", "position", *class_details.columns[1:], "broker_refreshed_at"
    )


def list_class_plans(classes: DataFrame, plans: DataFrame) -> DataFrame:
    """List the plans of each class. Missing ``bullets`` fall back to the plan's description."""
    plan_details = plans.select(
        col("name").alias("plan_name"),
        col("spec.clusterServiceClassRef.name").alias("class_name"),
        _display_text("displayName", "externalName").alias("display_name"),
        coalesce("spec.externalMetadata.bullets", array("spec.description")).alias(
            "bullets"
        ),
        is_true("spec.free").alias("free"),
    )
    class_names = classes.select(
        col("name").alias("class_name"),
        col("spec.externalName").alias("class_external_name"),
    )
    return skew_safe_join(plan_details, class_names, ["class_name"], "inner").select(
        "plan_name",
        "class_name",
        "class_external_name",
        "display_name",
        "bullets",
        "free",
    )


def get_instance_details(
    instances: DataFrame, classes: DataFrame, plans: DataFrame
) -> DataFrame:
    """Join each instance to its class and plan, either of which may be missing."""
    class_details = classes.select(
        col("name").alias("class_name"),
        null_if_empty("spec.externalName").alias("class_label"),
        col("spec.clusterServiceBrokerName").alias("broker_name"),
        col("spec.externalMetadata.imageUrl").alias("icon"),
    )
    plan_details = plans.select(
        col("name").alias("plan_name"),
        _display_text("displayName", "externalName").alias("plan_label"),
        is_true("spec.free").alias("free"),
    )
    with_class = skew_safe_join(
        _select_instance_references(instances), class_details, ["class_name"]
    )
    return skew_safe_join(with_class, plan_details, ["plan_name"]).select(
        "namespace",
        "instance_name",
        coalesce("class_label", lit("-")).alias("class_label"),
        "broker_name",
        "icon",
        "plan_external_name",
        "plan_label",
        "free",
    )


def get_instance_status(instances: DataFrame) -> DataFrame:
    """Derive each instance's status from its first condition, along with the coarser label used in lists."""
    reason = col("reason")
    reason_label = concat(lower(left(reason, lit(1))), substr(reason, lit(2)))
    return instances.withColumn("reason", get("status.conditions", 0)["reason"]).select(
        "namespace",
        col("name").alias("instance_name"),
        reason,
        coalesce(*_match_statuses(reason, STATUS_PATTERNS), lit("Unknown")).alias(
            "status"
        ),
        is_true(reason.rlike("(?i)provisioning")).alias("pending"),
        coalesce(
            *_match_statuses(reason_label, ("Provisioned", "Failed")), reason_label
        ).alias("list_label"),
    )


def list_instance_bindings(
    bindings: DataFrame, instances: DataFrame, classes: DataFrame, secrets: DataFrame
) -> DataFrame:
    """List bindings for instances of bindable classes, with the keys (not values) of their secret."""
    bindable_classes = classes.where("spec.bindable").select(
        col("name").alias("class_name")
    )
    bindable_instances = skew_safe_join(
        _select_instance_references(instances),
        bindable_classes,
        ["class_name"],
        "left_semi",
    )
    secret_keys = secrets.select(
        "namespace",
        col("name").alias("secret_name"),
        coalesce(sort_array(array_distinct(map_keys("data"))), array()).alias(
            "secret_keys"
        ),
    )
    instance_bindings = skew_safe_join(
        _select_binding_references(bindings),
        bindable_instances,
        ["namespace", "instance_name"],
        "inner",
    )
    return skew_safe_join(
        instance_bindings, secret_keys, ["namespace", "secret_name"]
    ).select(
        "namespace",
        "binding_name",
        "instance_name",
        "class_name",
        "secret_name",
        col("secret_keys").isNotNull().alias("secret_found"),
        "secret_keys",
    )


def get_binding_status(bindings: DataFrame) -> DataFrame:
    """Return each binding's latest condition, breaking ties by the highest array index."""
    sortable_conditions = transform(
        "status.conditions",
        lambda condition, index: struct(
            or_empty(condition["lastTransitionTime"]).alias("time"),
            index.alias("place"),
            condition.alias("condition"),
        ),
    )
    return bindings.withColumn("newest", array_max(sortable_conditions)).select(
        "namespace",
        col("name").alias("binding_name"),
        or_empty("newest.condition.reason").alias("reason"),
        or_empty("newest.condition.message").alias("message"),
        parse_instant(col("newest.time")).alias("changed_at"),
    )


def list_binding_secret_entries(
    bindings: DataFrame, secrets: DataFrame, reveal: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key in each binding's secret. Values are decoded only for the keys in ``reveal``."""
    details = entry_details(col("entry_key"), col("encoded"), reveal)
    entries = secrets.select(
        "namespace",
        col("name").alias("secret_name"),
        inline(deduplicate_map_entries("data")).alias("entry_key", "encoded"),
    ).withColumns(details)
    return skew_safe_join(
        _select_binding_references(bindings),
        entries,
        ["namespace", "secret_name"],
        "inner",
    ).select("namespace", "binding_name", "entry_key", "secret_name", *details)


def _display_text(metadata_field: str, spec_field: str) -> Column:
    """Return ``metadata_field`` if the broker supplies any external metadata, otherwise ``spec_field``."""
    metadata = col("spec.externalMetadata")
    return when(metadata.isNotNull(), metadata[metadata_field]).otherwise(
        col("spec")[spec_field]
    )


def _match_statuses(reason: Column, statuses: Sequence[str]) -> list[Column]:
    return [when(reason.rlike(STATUS_PATTERNS[status]), status) for status in statuses]


def _select_instance_references(instances: DataFrame) -> DataFrame:
    return instances.select(
        "namespace",
        col("name").alias("instance_name"),
        col("spec.clusterServiceClassRef.name").alias("class_name"),
        col("spec.clusterServicePlanRef.name").alias("plan_name"),
        col("spec.clusterServicePlanExternalName").alias("plan_external_name"),
    )


def _select_binding_references(bindings: DataFrame) -> DataFrame:
    return bindings.select(
        "namespace",
        col("name").alias("binding_name"),
        col("spec.instanceRef.name").alias("instance_name"),
        col("spec.secretName").alias("secret_name"),
    )
