"""Batch validation of values documents against the full JSON Schema draft 7 specification.

A *visit* pairs a document node with a subschema. The top-down traversal joins each visit with its
subschema's outgoing links, one pass per level, until no visits remain. Recursive references terminate
because documents are finite. A single join then matches all visits with their subschema's assertions.

Inside a *combinator* (anyOf, oneOf, not, if, contains), a failure only affects its own branch. Each visit
tracks its stack of enclosing branches in the ``trail`` column. The bottom-up pass then aggregates
branch results into combinator results, one aggregation per level.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    map_keys,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_url_decode,
    when,
)

from chartroom.functions.assertions import (
    FORMATS,
    violation_path,
    with_violation_message,
)
from chartroom.functions.json_objects import json_string, to_json_string
from chartroom.functions.nodes import ARRAY_INDEX_PREFIX, escape_key, address_to_pointer
from chartroom.functions.patterns import with_matches
from chartroom.functions.text import is_blank, is_true, or_empty
from chartroom.operators.validation import (
    demands_of,
    document_nodes,
    is_schema_root,
    values_to_check,
)
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import map_concurrently
from chartroom.scaling.scratch import materialize

# Keywords that take a single subschema and keywords that take several; ``items`` can be either.
_SINGLE_SUBSCHEMA_KEYWORDS = "items additionalItems additionalProperties contains propertyNames not if then else".split()
_MULTI_SUBSCHEMA_KEYWORDS = (
    "properties patternProperties dependencies allOf anyOf oneOf".split()
)

_CHILDREN_TYPE = "map<string, string>"
_COMBINATOR_STACK_TYPE = (
    "array<struct<address string, location string, gate string, branch string>>"
)
_ERROR_COLUMNS = ["path", "keyword", "message"]


def check_all_keywords(
    documents: DataFrame, key: Sequence[str], keywords: DataFrame
) -> DataFrame:
    """Validate like :func:`~chartroom.operators.validation.check_values`, using all ``schema_keywords``.

    References within a schema are resolved by pointer or ``$id``; external references are violations.
    A pattern timeout is a violation regardless of enclosing combinators, so ``not`` cannot turn it into a pass.
    """
    requirements = demands_of(keywords)
    parsed = [
        _with_sibling_keywords(keywords),
        document_nodes(values_to_check(documents, key), key, requirements),
    ]
    keywords, nodes = map_concurrently(documents.sparkSession, materialize, parsed)

    schema_roots = (
        keywords.where(is_schema_root()).select("schema_id", "location").distinct()
    )
    roots = skew_safe_join(
        nodes.where(is_blank("address")), schema_roots, ["schema_id"]
    )
    is_unreadable = col("address").isNull() | col("location").isNull()
    unchecked_reason = when(col("skipped"), "skipped").when(is_unreadable, "unreadable")

    has_costly_pattern = requirements.has_costly_pattern
    visits = _traverse_schema(
        roots.where(unchecked_reason.isNull()),
        key,
        materialize(_build_subschema_links(keywords)),
        nodes,
        has_costly_pattern,
    )
    violations = _propagate_failures(
        visits, _find_assertion_failures(visits, key, keywords, has_costly_pattern), key
    )
    return roots.select(*key, unchecked_reason.alias("unchecked")).unionByName(
        violations, allowMissingColumns=True
    )


def find_unchecked_formats(keywords: DataFrame) -> DataFrame:
    """Return the ``format`` values that are not validated, for each schema that uses any."""
    format_name = json_string(col("argument"))
    unsupported = keywords.where(
        (col("keyword") == "format") & ~format_name.isin(list(FORMATS))
    )
    return unsupported.groupBy("schema_id").agg(
        sort_array(collect_set(format_name)).alias("unchecked_formats")
    )


def _traverse_schema(
    roots: DataFrame,
    key: Sequence[str],
    links: DataFrame,
    nodes: DataFrame,
    has_costly_pattern: bool,
) -> DataFrame:
    """Traverse breadth-first from the roots and return all visits.

    ``seen`` lists the subschemas visited since the last move to another node. ``dead_end`` holds the
    keyword that led to an unsatisfiable subschema, or 'pattern' if matching the node's key timed out.
    """
    initial_state = {
        "trail": F.array().cast(_COMBINATOR_STACK_TYPE),
        "seen": F.array("location"),
        "dead_end": lit(None).cast("string"),
    }
    levels = [
        roots.select(
            *key, "schema_id", "address", "json", "children", "location"
        ).withColumns(initial_state)
    ]
    while not (
        next_level := materialize(
            _expand_visits(levels[-1], key, links, nodes, has_costly_pattern)
        )
    ).isEmpty():
        levels.append(next_level)
    return reduce(DataFrame.unionByName, levels)


def _propagate_failures(
    visits: DataFrame, failures: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Propagate failures up from the innermost combinators and return the document-level failures."""
    nesting_depth = size("trail")
    max_depth = visits.agg(F.max(nesting_depth)).first()[0] or 0
    propagated = failures.where(nesting_depth == max_depth)
    for depth in range(max_depth, 0, -1):
        combinator_failures = _find_combinator_failures(
            visits.where(nesting_depth == depth), propagated, key
        )
        propagated = materialize(
            failures.where(nesting_depth == depth - 1).unionByName(combinator_failures)
        )
    return propagated.drop("trail")


def _with_sibling_keywords(keywords: DataFrame) -> DataFrame:
    """Add the sibling keyword values that ``additionalProperties`` and ``additionalItems`` depend on."""
    keyword = col("keyword")
    argument = col("argument")
    member_names = map_keys("members")

    def get_sibling_value(condition: Column, value: Column) -> Column:
        return F.max(when(condition, value)).over(
            Window.partitionBy("schema_id", "location")
        )

    def get_additional_properties_sibling(
        sibling_keyword: str, array: Column
    ) -> Column:
        return when(
            keyword == "additionalProperties",
            coalesce(get_sibling_value(keyword == sibling_keyword, array), F.array()),
        )

    is_reference = (keyword == "$ref") & argument.startswith('"')
    # {"dependencies": {"a": ["b"]}} is equivalent to {"dependencies": {"a": {"required": ["b"]}}}.
    is_dependency = col("location").rlike(
        r"/dependencies/[^/]*\z"
    ) & keyword.startswith(ARRAY_INDEX_PREFIX)
    return keywords.withColumns(
        {
            "own_address": when(is_schema_root(), "").otherwise(
                concat_ws("/", "location", keyword)
            ),
            "keyword": when(is_dependency, "required").otherwise(keyword),
            # All sibling keywords of a $ref are ignored.
            "usable": col("usable")
            & (is_reference | get_sibling_value(is_reference, argument).isNull()),
            "declared": get_additional_properties_sibling("properties", member_names),
            "patterns": coalesce(
                get_additional_properties_sibling(
                    "patternProperties", array_compact("patterns")
                ),
                "patterns",
            ),
            "n_positional": get_sibling_value(
                (keyword == "items") & argument.startswith("["), size(member_names)
            ),
        }
    )


def _build_subschema_links(keywords: DataFrame) -> DataFrame:
    """Return every link from one subschema (``location``) to another (``target``), with its keyword (``via``)."""
    via = col("via")
    argument = col("argument")
    address = col("own_address")
    sources = keywords.where("usable").withColumnRenamed("keyword", "via")
    is_multi_subschema = via.isin(_MULTI_SUBSCHEMA_KEYWORDS) | (
        (via == "items") & argument.startswith("[")
    )
    single_links = sources.where(
        via.isin(_SINGLE_SUBSCHEMA_KEYWORDS) & ~is_multi_subschema
    ).withColumns({"name": via, "subschema": argument, "target": address})
    multi_links = (
        sources.where(is_multi_subschema)
        .withColumn("target", _child_address(address, argument, lit("")))
        .select("*", posexplode("members").alias("place", "name", "subschema"))
        .withColumn("patterns", array_compact(F.slice("patterns", col("place") + 1, 1)))
        .withColumn("target", concat("target", escape_key(col("name"))))
        .drop("place")
    )
    ref_targets = keywords.select(
        "schema_id",
        concat(lit("#"), address_to_pointer(address)).alias("name"),
        argument.alias("subschema"),
        address.alias("target"),
    )
    references = _resolve_ref_pointers(
        sources.where((via == "$ref") & argument.startswith('"')), keywords
    )
    ref_links = references.join(ref_targets, ["schema_id", "name"], "left")
    is_unsatisfiable = col("target").isNull() | (col("subschema") == "false")
    return (
        single_links.unionByName(multi_links)
        .unionByName(ref_links)
        .withColumn("dead_end", when(is_unsatisfiable, via))
        .select(
            "schema_id",
            "location",
            via,
            "name",
            "target",
            "dead_end",
            "declared",
            "patterns",
            "n_positional",
        )
        .withColumn(
            "probe",
            when(via == "properties", _property_join_key(col("name"))).otherwise(""),
        )
    )


def _resolve_ref_pointers(references: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add each reference's ``name``: '#' followed by its target's JSON pointer from the schema root.

    A reference is an ``$id`` in the schema, a pointer, or both. Relative references resolve against the root ``$id``.
    """
    raw_uri = regexp_replace(json_string(col("argument")), r"#\z", "")
    ids = keywords.where((col("keyword") == "$id") & raw_uri.isNotNull())
    base_uris = ids.where(col("location") == "").select(
        "schema_id", raw_uri.alias("base")
    )
    base_uri = or_empty("base")
    absolute_uri = concat(
        when(raw_uri.rlike(r"^(#|\z)"), base_uri)
        .when(raw_uri.startswith("/"), regexp_extract(base_uri, "^[^/]*//[^/]*", 0))
        .when(raw_uri.rlike("^[^/]*:"), "")
        .otherwise(regexp_replace(base_uri, r"[^/]*\z", "")),
        raw_uri,
    )
    id_pointers = (
        ids.join(base_uris, "schema_id", "left")
        .groupBy("schema_id", absolute_uri.alias("uri"))
        .agg(F.min(address_to_pointer(col("location"))).alias("start"))
    )
    base_pointer = when(col("uri") == base_uri, "").otherwise(col("start"))
    fragment = try_url_decode(
        replace(regexp_extract(raw_uri, "(?s)#(/.*)", 1), lit("+"), lit("%2B"))
    )
    return (
        references.join(base_uris, "schema_id", "left")
        .withColumn("uri", regexp_replace(absolute_uri, "(?s)#/.*", ""))
        .join(id_pointers, ["schema_id", "uri"], "left")
        .withColumn("name", concat(lit("#"), base_pointer, fragment))
        .drop("base", "uri", "start")
    )


def _expand_visits(
    visits: DataFrame,
    key: Sequence[str],
    links: DataFrame,
    nodes: DataFrame,
    has_costly_pattern: bool,
) -> DataFrame:
    """Follow each visit's outgoing links and return the next level of visits."""
    via, child = col("via"), col("child")
    is_same_node = child.isNull()
    combinator = when(via.isin("if", "then", "else"), "if").when(
        via.isin("anyOf", "oneOf", "not", "contains"), via
    )
    branch = struct(
        "address",
        "location",
        combinator.alias("gate"),
        coalesce(child, "name").alias("branch"),
    )
    linked_visits = skew_safe_join(
        _explode_join_keys(visits.drop("dead_end")),
        links,
        ["schema_id", "location", "probe"],
        "inner",
    )
    child_keys = map_keys("children")
    match_columns = {
        "matching_keys": F.filter(
            child_keys, lambda _, index: ~get("found", index).eqNullSafe(False)
        ),
        "undecided_keys": F.filter(
            child_keys,
            lambda _, index: isnotnull("found") & get("found", index).isNull(),
        ),
    }
    next_visits = (
        with_matches(
            linked_visits, "found", child_keys, col("patterns"), has_costly_pattern
        )
        .withColumns(match_columns)
        .withColumn("child", explode(_selected_child_keys()))
        # Break reference cycles that never descend to a child node.
        .where(~(is_same_node & is_true(array_contains("seen", col("target")))))
        .withColumns(
            {
                "address": coalesce(
                    _child_address(col("address"), col("json"), child), "address"
                ),
                "json": when(is_same_node, col("json")).when(
                    via == "propertyNames", to_json_string(child)
                ),
                "children": when(is_same_node, col("children")),
                "location": col("target"),
                "dead_end": when(
                    array_contains("undecided_keys", child), "pattern"
                ).otherwise(col("dead_end")),
                "trail": when(combinator.isNull(), col("trail")).otherwise(
                    array_append("trail", branch)
                ),
                "seen": array_append(
                    when(is_same_node, col("seen")).otherwise(F.array()), col("target")
                ),
            }
        )
        .select(visits.columns)
    )
    node_contents = nodes.select(
        *key, "address", struct("json", "children").alias("node")
    )
    target_node = when(col("json").isNull(), col("node")).otherwise(
        struct("json", "children")
    )
    return (
        next_visits.join(node_contents, [*key, "address"])
        .withColumns({"json": target_node["json"], "children": target_node["children"]})
        .select(visits.columns)
    )


def _explode_join_keys(visits: DataFrame) -> DataFrame:
    """Explode each visit into one full row for node-level links, plus one row without content per object key.

    Each key can then join directly to its ``properties`` entry, which avoids pairing an object with every entry.
    """

    def make_probe(join_key: Column, json: Column, children: Column) -> Column:
        return struct(
            join_key.alias("probe"), json.alias("json"), children.alias("children")
        )

    object_keys = coalesce(
        when(col("json").startswith("{"), map_keys("children")), F.array()
    )
    property_probes = transform(
        object_keys,
        lambda name: make_probe(
            _property_join_key(name), lit("{}"), lit(None).cast(_CHILDREN_TYPE)
        ),
    )
    node_probe = make_probe(lit(""), col("json"), col("children"))
    return visits.select(
        *visits.drop("json", "children").columns,
        inline(concat(F.array(node_probe), property_probes)),
    )


def _property_join_key(name: Column) -> Column:
    return concat(lit("/"), name)


def _selected_child_keys() -> Column:
    """Return the keys of the children a link applies to, or [null] if it applies to the node itself."""
    via = col("via")
    name = col("name")
    child_keys = map_keys("children")
    is_object = col("json").startswith("{")
    is_array = col("json").startswith("[")
    current_node = F.array(lit(None).cast("string"))
    is_present = array_contains(child_keys, name)
    additional_properties = array_except(
        child_keys, concat("declared", "matching_keys")
    )
    items = when(name == via, child_keys).when(is_present, F.array(name))
    additional_items = F.filter(
        child_keys, lambda _, index: index >= col("n_positional")
    )
    return (
        when(via == "properties", F.array(name))
        .when(via == "patternProperties", when(is_object, col("matching_keys")))
        .when(via == "additionalProperties", when(is_object, additional_properties))
        .when(via == "propertyNames", when(is_object, child_keys))
        .when(via == "dependencies", when(is_object & is_present, current_node))
        .when(via.isin("items", "contains"), when(is_array, items))
        .when(via == "additionalItems", when(is_array, additional_items))
        .otherwise(current_node)
    )


def _find_assertion_failures(
    visits: DataFrame, key: Sequence[str], keywords: DataFrame, has_costly_pattern: bool
) -> DataFrame:
    """Return assertion failures at every combinator depth. Timeouts are reported at the document level."""

    def clear_stack_on_timeout(is_timed_out: Column) -> Column:
        return when(is_timed_out, F.array()).otherwise(col("trail")).alias("trail")

    assertions = keywords.where("usable").select(
        "schema_id", "location", "keyword", "argument", "members", "patterns"
    )
    visit_assertions = skew_safe_join(
        visits, assertions, ["schema_id", "location"], "inner"
    )
    assertion_results = with_violation_message(
        visit_assertions, has_costly_pattern
    ).select(
        *key,
        clear_stack_on_timeout(col("is_undecided")),
        violation_path().alias("path"),
        "keyword",
        "message",
    )
    is_timed_out = col("dead_end") == "pattern"
    rejection_message = (
        when(is_timed_out, "has a name that could not be checked in time")
        .when(col("location").isNull(), "refers to an unavailable schema")
        .otherwise("is not allowed")
    )
    rejected_visits = visits.where(col("dead_end").isNotNull()).select(
        *key,
        clear_stack_on_timeout(is_timed_out),
        address_to_pointer(col("address")),
        "dead_end",
        rejection_message,
    )
    return materialize(
        assertion_results.where(col("message").isNotNull()).union(rejected_visits)
    )


def _find_combinator_failures(
    visits: DataFrame, failures: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Aggregate the visits and failures at one nesting depth into failures of their enclosing combinators."""
    error = when(col("message").isNotNull(), struct(*_ERROR_COLUMNS))
    branches = (
        visits.select(*key, "trail")
        .unionByName(failures, allowMissingColumns=True)
        .groupBy(*key, "trail")
        .agg(collect_set(error).alias("errors"))
        .withColumn("last", element_at("trail", -1))
        .select(
            *key,
            F.slice("trail", 1, size("trail") - 1).alias("trail"),
            "last.*",
            "errors",
        )
    )

    def get_branch_errors(branch: str) -> Column:
        return F.max(when(col("branch") == branch, col("errors")))

    combinator = col("gate")
    n_passed = count_if(size("errors") == 0)
    message = (
        when(
            (combinator == "anyOf") & (n_passed == 0),
            "must match at least one of the alternatives",
        )
        .when(
            (combinator == "oneOf") & (n_passed != 1),
            "must match exactly one of the alternatives",
        )
        .when(
            (combinator == "not") & (n_passed > 0), "must not match the excluded schema"
        )
        .when(
            (combinator == "contains") & (n_passed == 0), "must contain a matching item"
        )
    )
    combinator_error = struct(
        address_to_pointer(col("address")).alias("path"),
        combinator.alias("keyword"),
        message.alias("message"),
    )
    condition_holds = array_size(get_branch_errors("if")) == 0
    conditional_errors = when(condition_holds, get_branch_errors("then")).when(
        ~condition_holds, get_branch_errors("else")
    )
    return (
        branches.groupBy(*key, "trail", "address", "location", "gate")
        .agg(
            when(message.isNotNull(), F.array(combinator_error))
            .otherwise(conditional_errors)
            .alias("errors")
        )
        .select(*key, "trail", inline("errors"))
    )


def _child_address(address: Column, json: Column, child: Column) -> Column:
    return concat(
        address,
        when(json.startswith("["), f"/{ARRAY_INDEX_PREFIX}").otherwise("/"),
        escape_key(child),
    )
