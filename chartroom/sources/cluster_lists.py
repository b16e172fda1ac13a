"""Parse exported pages of cluster objects (JSON list documents) into typed, deduplicated tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_keys,
    posexplode_outer,
    struct,
    when,
)

from chartroom.functions.json_objects import parse_json_fields, parse_json_object
from chartroom.functions.text import or_empty
from chartroom.scaling.keyed import latest_per_key
from chartroom.scaling.parallelism import repartition_small_input
from chartroom.sources.schemas import METADATA_DDL, SECRET_REF_TYPE

_CONDITIONS_DDL = """conditions array<struct<
    type string, status string, lastTransitionTime string, reason string, message string
>>"""
_REFERENCE_TYPE = "struct<name string>"
_OBJECT_METADATA_DDL = """metadata struct<
    name string, namespace string, labels map<string, string>,
    ownerReferences array<struct<kind string, name string, controller boolean>>
>"""

# Schema of each kind, excluding its metadata. Free-form JSON fields are declared as string to
# preserve the raw text.
KIND_FIELDS = {
    "Namespace": "status struct<phase string>",
    "CronJob": "spec struct<schedule string>",
    "Secret": "type string, data map<string, string>",
    "AppRepository": f"""
        spec struct<
            type string, url string, resyncRequests bigint,
            auth struct<
                header struct<secretKeyRef {SECRET_REF_TYPE}>, customCA struct<secretKeyRef {SECRET_REF_TYPE}>
            >
        >
    """,
    "ClusterServiceBroker": f"""
        spec struct<url string, relistRequests bigint>,
        status struct<lastCatalogRetrievalTime string, {_CONDITIONS_DDL}>
    """,
    "ClusterServiceClass": """
        spec struct<
            clusterServiceBrokerName string, externalName string, description string,
            bindable boolean, tags array<string>,
            externalMetadata struct<displayName string, longDescription string, imageUrl string>
        >
    """,
    "ClusterServicePlan": f"""
        spec struct<
            clusterServiceClassRef {_REFERENCE_TYPE}, externalName string, description string,
            free boolean, externalMetadata struct<displayName string, bullets array<string>>,
            instanceCreateParameterSchema string, serviceBindingCreateParameterSchema string
        >
    """,
    "ServiceInstance": f"""
        spec struct<
            clusterServiceClassRef {_REFERENCE_TYPE}, clusterServicePlanRef {_REFERENCE_TYPE},
            clusterServicePlanExternalName string, parameters string
        >,
        status struct<{_CONDITIONS_DDL}>
    """,
    "ServiceBinding": f"""
        spec struct<instanceRef {_REFERENCE_TYPE}, secretName string, parameters string>,
        status struct<{_CONDITIONS_DDL}>
    """,
    "ReleaseRecord": f"""
        release struct<
            name string, namespace string, version bigint,
            info struct<status string, last_deployed string, deleted string, notes string>,
            chart struct<
                metadata struct<name string, version string, appVersion string, {METADATA_DDL}>,
                values string
            >,
            config string, manifest string
        >
    """,
}


def cluster_objects(pages: DataFrame, kind: str) -> DataFrame:
    """Return the latest record for each object of ``kind``: namespace, name, metadata and kind-specific fields."""
    items = (
        pages.where(col("kind") == kind)
        .withColumn("items", _page_items())
        .select("page_id", posexplode_outer("items").alias("item_pos", "item"))
    )
    records = _parse_items(items, KIND_FIELDS[kind]).where(col("name") != "")
    return latest_per_key(records, ["namespace", "name"], "page_id", "item_pos").drop(
        "page_id", "item_pos", "item"
    )


def namespace_names(pages: DataFrame) -> DataFrame:
    """Return the exported namespaces as a single ``namespace`` column."""
    return cluster_objects(pages, "Namespace").select(col("name").alias("namespace"))


def object_inventory(pages: DataFrame) -> DataFrame:
    """Return the latest JSON ``item`` for each object of any kind, with its source position and occurrence count.

    A page that is not JSON with an ``items`` array produces one ``unreadable`` row containing its ``body``.
    """
    unreadable = col("unreadable")
    items = (
        repartition_small_input(pages)
        .withColumn("items", _page_items())
        .withColumn("unreadable", col("items").isNull())
        .withColumn("body", when(unreadable, col("body")))
        .select(
            "kind",
            "page_id",
            unreadable,
            "body",
            posexplode_outer("items").alias("item_pos", "item"),
        )
    )
    record = struct(
        "page_id",
        "item_pos",
        _array_size_or_zero(map_keys("metadata.labels")).alias("n_labels"),
        _array_size_or_zero(col("status.conditions")).alias("n_conditions"),
        "item",
        "body",
    )
    return (
        _parse_items(items, "status struct<conditions array<string>>")
        .where(unreadable | (col("name") != ""))
        .groupBy(
            "kind", "namespace", "name", unreadable, when(unreadable, col("page_id"))
        )
        .agg(F.max(record).alias("winner"), count("*").alias("copies"))
        .select("kind", "namespace", "name", "copies", "winner.*", unreadable)
    )


def parse_inventory_objects(inventory: DataFrame, kind: str) -> DataFrame:
    """Parse the :func:`object_inventory` rows of ``kind`` into the :func:`cluster_objects` schema."""
    items = inventory.where(col("kind") == kind).select("item")
    return _parse_items(items, KIND_FIELDS[kind]).drop("item")


def _page_items() -> Column:
    """Extract a page's items as JSON strings, so one malformed item does not invalidate the others."""
    return parse_json_object("body", "items array<string>")["items"]


def _parse_items(items: DataFrame, fields_ddl: str) -> DataFrame:
    # Use a generator to parse each item once; a projection would be inlined into downstream filters.
    parsed = inline(
        F.array(parse_json_fields("item", f"{_OBJECT_METADATA_DDL}, {fields_ddl}"))
    )
    return items.select("*", parsed).select(
        or_empty("metadata.namespace").alias("namespace"), "metadata.name", "*"
    )


def _array_size_or_zero(array: Column) -> Column:
    return coalesce(array_size(array), lit(0))
