"""Build the form defined by a chart's schema and populate it with a request's values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    first,
    get,
    inline,
    lit,
    nullifzero,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from chartroom.functions.json_objects import json_number, json_string
from chartroom.functions.nodes import (
    ARRAY_INDEX_PREFIX,
    dotted_to_pointer,
    extract_json_at_pointers,
    node_type,
)
from chartroom.functions.text import is_true
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import rebalance, repartition_small_input
from chartroom.scaling.scratch import materialize

_FORM_KEYWORDS = ["form", "type", "title", "default", "hidden", "render", "sliderMin"]


def extract_form_fields(rules: DataFrame) -> DataFrame:
    """Return each schema's properties that are marked ``form`` and whose ancestors are all objects."""
    properties = materialize(_pivot_properties(rules))
    fields = _with_display_attributes(properties.where("in_form"))
    object_properties = properties.where(col("type.argument") == '"object"').select(
        "schema_id", col("path").alias("ancestor"), "in_form"
    )
    return (
        fields.withColumn("ancestor", explode_outer(_ancestor_paths(col("path"))))
        .join(object_properties, ["schema_id", "ancestor"], "left")
        .groupBy(*fields.columns)
        .agg(
            (count("ancestor") == count("in_form")).alias("reached"),
            F.max(when(col("in_form"), col("ancestor"))).alias("parent_path"),
        )
        .where("reached")
        .drop("reached")
    )


def form_params(requests: DataFrame, fields: DataFrame) -> DataFrame:
    """Return each request's form fields with their current value, hidden flag and slider value.

    Only the values that the form displays or that control a field's visibility are serialized.
    """
    forms = fields.groupBy("schema_id").agg(
        collect_list(struct(fields.drop("schema_id").columns)).alias("form")
    )
    requests_with_values = requests.where(col("values_yaml") != "").select(
        "op_id", "schema_id", "values_yaml"
    )

    def populate_field(field: Column, index: Column) -> Column:
        current_value = get("values", index)
        toggle_value = get("values", size("form") + index)
        is_hidden = is_true(toggle_value == field["hidden_at"])
        return field.withField(
            "value_json", coalesce(current_value, field["default"])
        ).withField("hidden", is_hidden)

    numeric_value = nullifzero(
        regexp_replace("value_json", "[^0-9.]", "").try_cast("double")
    )
    return (
        repartition_small_input(
            rebalance(
                skew_safe_join(requests_with_values, forms, ["schema_id"], "inner")
            )
        )
        .withColumn(
            "values",
            extract_json_at_pointers(
                "values_yaml", concat("form.path", "form.hidden_by")
            ),
        )
        .where(col("values").isNotNull())
        .select("op_id", inline(transform("form", populate_field)))
        .select(
            "op_id",
            "path",
            "parent_path",
            "param_type",
            "title",
            "value_json",
            "hidden",
            when(
                col("slider_min").isNotNull(), coalesce(numeric_value, "slider_min")
            ).alias("slider_value"),
        )
    )


def _pivot_properties(rules: DataFrame) -> DataFrame:
    """Return one row per property outside arrays, with a column for each form keyword."""
    target = col("target")
    return (
        rules.where(
            col("keyword").isin(_FORM_KEYWORDS)
            & (target != "")
            & ~target.contains(ARRAY_INDEX_PREFIX)
        )
        .groupBy("schema_id", target.alias("path"))
        .pivot("keyword", _FORM_KEYWORDS)
        .agg(first(struct("argument", "members"), ignorenulls=True))
        .withColumn("in_form", is_true(col("form.argument") == "true"))
    )


def _with_display_attributes(properties: DataFrame) -> DataFrame:
    """Derive each property's display attributes. It is hidden when the value at ``hidden_by`` equals ``hidden_at``."""
    param_type = json_string(coalesce(col("type.members")["0"], "type.argument"))
    hidden_rule = col("hidden.members")
    toggle_path = json_string(col("hidden.argument"))
    is_scalar = node_type(hidden_rule["condition"]).isin("string", "number", "boolean")
    is_slider = (param_type == "string") & (col("render.argument") == '"slider"')
    slider_min = coalesce(nullifzero(json_number(col("sliderMin.argument"))), lit(1.0))
    return properties.select(
        "schema_id",
        "path",
        param_type.alias("param_type"),
        json_string(col("title.argument")).alias("title"),
        col("default.argument").alias("default"),
        dotted_to_pointer(
            coalesce(toggle_path, json_string(hidden_rule["value"]))
        ).alias("hidden_by"),
        when(toggle_path.isNotNull(), "true")
        .when(is_scalar, hidden_rule["condition"])
        .alias("hidden_at"),
        when(is_slider, slider_min).alias("slider_min"),
    )


def _ancestor_paths(path: Column) -> Column:
    """Return the JSON pointers of a property's ancestors, excluding the root."""
    segments = split(path, "/")
    prefixes = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    return array_remove(prefixes, "")
