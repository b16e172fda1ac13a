"""Extract the container images that releases declare and aggregate their usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    flatten,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    sort_array,
    substr,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from chartroom.keys import DECLARED_OBJECT_KEY, RELEASE_KEY, REVISION_KEY
from chartroom.operators.resources import declared_objects
from chartroom.scaling.keyed import latest_per_key

# JSON path of the pod spec, by object kind.
_POD_SPEC_PATHS = {"Pod": "$.spec", "CronJob": "$.spec.jobTemplate.spec.template.spec"}
_USUAL_POD_SPEC_PATH = "$.spec.template.spec"
_CONTAINER_LISTS = ("containers", "initContainers")


def extract_image_references(revisions: DataFrame) -> DataFrame:
    """Return one row per revision, object and ``image``. An invalid manifest is reported in ``problem``.

    If a manifest declares the same object more than once, the last declaration is used.
    """
    revision_cols = [*REVISION_KEY, "chart_name"]
    path_overrides = (
        when(col("kind") == kind, path) for kind, path in _POD_SPEC_PATHS.items()
    )
    path = coalesce(*path_overrides, lit(_USUAL_POD_SPEC_PATH))
    pod_spec = try_variant_get(try_parse_json("body"), path, "variant")
    declarations = (
        declared_objects(revisions, revision_cols, with_bodies=True)
        .withColumn("pod_spec", pod_spec)
        .select(
            *revision_cols,
            *DECLARED_OBJECT_KEY,
            "problem",
            "ordinal",
            _extract_images(col("pod_spec")).alias("images"),
        )
    )
    return (
        latest_per_key(
            declarations, [*revision_cols, *DECLARED_OBJECT_KEY, "problem"], "ordinal"
        )
        .select(
            *revision_cols,
            *DECLARED_OBJECT_KEY,
            explode_outer("images").alias("image"),
            "problem",
        )
        .where(col("image").isNotNull() | col("problem").isNotNull())
    )


def build_image_inventory(image_references: DataFrame) -> DataFrame:
    """Return each image as written, with its parsed name, tag and digest, its usage counts and the charts using it."""
    image = col("image")
    name_and_tag = substring_index("image", "@", 1)
    # A colon with a slash anywhere after it marks the registry port, not a tag.
    image_name = regexp_replace(name_and_tag, r":[^:/]*+\z", "")
    usage = image_references.groupBy("image").agg(
        count("*").alias("n_workloads"),
        count_distinct(*RELEASE_KEY).alias("n_releases"),
        count_distinct("namespace").alias("n_namespaces"),
        sort_array(collect_set("chart_name")).alias("chart_names"),
    )
    return usage.select(
        image,
        image_name.alias("image_name"),
        when(image_name != name_and_tag, substring_index(name_and_tag, ":", -1)).alias(
            "tag"
        ),
        when(image.contains("@"), substr(image, length(name_and_tag) + 2)).alias(
            "digest"
        ),
        *usage.columns[1:],
    )


def _extract_images(pod_spec: Column) -> Column:
    """Return the distinct images of all containers. Variants preserve JSON types, so non-string values are skipped."""

    def get_image(container: Column) -> Column:
        image = try_variant_get(container, "$.image", "variant")
        return when(schema_of_variant(image) == "STRING", image.cast("string"))

    container_lists = (
        try_variant_get(pod_spec, f"$.{name}", "array<variant>")
        for name in _CONTAINER_LISTS
    )
    images = transform(flatten(array_compact(array(*container_lists))), get_image)
    return array_distinct(F.filter(images, lambda image: image != ""))
