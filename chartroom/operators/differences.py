"""Diff pairs of YAML documents by joining their node rows on the path.

Each distinct text is parsed once, however many pairs share it, and its nodes are streamed into a table. A pair's
container nodes are compared first, by subtree hash only. Children are joined only where the hashes differ, so equal
subtrees are skipped and no row or task holds a fully expanded document.

Node rows are small and numerous, so they reference their text by a numeric ID rather than by its hash.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from chartroom.formats.json_text import HASH_PREFIX
from chartroom.formats.trees import estimate_expanded_bytes, estimate_nested_bytes
from chartroom.formats.yaml_text import read_mapping
from chartroom.functions.cells import flat_map_rows, flat_map_groups
from chartroom.functions.nodes import (
    ARRAY_INDEX_PREFIX,
    get_json_at_pointer,
    address_to_pointer,
    stream_summaries,
)
from chartroom.functions.text import or_empty
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import repartition_small_input
from chartroom.scaling.scratch import materialize

SIDES = ("old", "new")

_PAIR_KEY = ["old_id", "new_id"]
# Sentinels for a root's parent (never a valid address) and an invalid text's root summary (never valid JSON).
_ABOVE_ROOT, _INVALID = "^", "!"
# If a document's subtrees total at most this many bytes of JSON, they are stored inline to avoid reparsing it.
_INLINE_BYTES = 4 << 20


def diff_documents(
    pairs: DataFrame, key: Sequence[str], sides: Sequence[str] = SIDES
) -> DataFrame:
    """Return the topmost nodes at which each ``new_text`` differs from its ``old_text``. Null is treated as empty.

    The result has ``key``, ``address``, ``op`` and the canonical JSON of the requested ``sides`` as ``old_json`` and
    ``new_json``, null where the node is absent. The op is 'add', 'remove' or 'replace'. If either text is invalid, the
    pair yields a single 'invalid' row instead. ``pairs`` is read several times, so it should be materialized.
    """
    pairs = pairs.select(
        *key, *(or_empty(f"{side}_text").alias(f"{side}_text") for side in SIDES)
    )
    pairs = pairs.withColumns({f"{side}_id": _hash(f"{side}_text") for side in SIDES})
    # The task that assigns a text's ID also writes its nodes, so a retry cannot assign the same ID to two texts.
    ids = monotonically_increasing_id().alias("text_id"), col("text_id").alias(
        "text_hash"
    )
    nodes = _parse_nodes(
        _deduplicate_texts(pairs).select(*ids, "is_old", "is_new", "text"), folds=True
    )
    pairs = _with_numeric_text_ids(pairs, nodes)
    changes = _compare_nodes(pairs, key, nodes, sides)
    is_folded = col("op") == "folded"
    is_hashed = exists(array(*(f"{side}_json" for side in sides)), _is_hash)
    has_folds, has_hashes = changes.agg(bool_or(is_folded), bool_or(is_hashed)).first()
    if has_folds:
        # A difference is inside a large subtree with multiple YAML aliases. Fully expand only the affected pairs.
        folded_keys = changes.where(is_folded).select(*_PAIR_KEY).distinct()
        folded_pairs = skew_safe_join(pairs, folded_keys, _PAIR_KEY, "left_semi")
        expanded_changes = _compare_nodes(
            folded_pairs,
            key,
            _parse_nodes(_deduplicate_texts(folded_pairs), folds=False),
            sides,
        )
        changes = skew_safe_join(
            changes, folded_keys, _PAIR_KEY, "left_anti"
        ).unionByName(expanded_changes)
    if has_folds or has_hashes:
        changes = _resolve_hashed_subtrees(changes, pairs, sides)
    return changes.select(*key, "address", "op", *(f"{side}_json" for side in sides))


def _compare_nodes(
    pairs: DataFrame, key: Sequence[str], nodes: DataFrame, sides: Sequence[str]
) -> DataFrame:
    """Return the node-level differences. A large subtree that was not inlined has its summary in place of its JSON."""

    def pivot_by_side(value: Column) -> list[Column]:
        return [F.max(when(col("side") == index, value)) for index in range(len(SIDES))]

    changed_containers = _find_changed_containers(pairs.select(*key, *_PAIR_KEY), nodes)
    both_sides = posexplode(array(*_PAIR_KEY)).alias("side", "text_id")
    children = skew_safe_join(
        changed_containers.select("*", both_sides),
        nodes,
        ["text_id", "parent"],
        "inner",
    )

    old, new = pivot_by_side(col("summary"))
    is_invalid = bool_or(col("summary") == _INVALID)
    op = (
        when(is_invalid, "invalid")
        .when(old.isNull(), "add")
        .when(new.isNull(), "remove")
        .when(old == new, None)
        .when(~concat(_first_char(old), _first_char(new)).isin("{{", "[["), "replace")
        .when(bool_or("is_folded"), "folded")
    )
    texts = zip(SIDES, pivot_by_side(coalesce("long_json", "summary")))
    json_cols = (
        when(~is_invalid, text).alias(f"{side}_json")
        for side, text in texts
        if side in sides
    )
    return materialize(
        children.groupBy(*key, *_PAIR_KEY, "address")
        .agg(op.alias("op"), *json_cols)
        .dropna(subset="op")
    )


def _texts(pairs: DataFrame) -> DataFrame:
    sides = (
        struct(col(f"{side}_id").alias("text_id"), col(f"{side}_text").alias("text"))
        for side in SIDES
    )
    return pairs.select(posexplode(array(*sides)).alias("side", "held")).select(
        "side", "held.*"
    )


def _deduplicate_texts(pairs: DataFrame) -> DataFrame:
    """Return each distinct text, with ``is_old`` and ``is_new`` flagging the sides it appears on in any pair."""
    side_flags = (
        bool_or(col("side") == index).alias(f"is_{side}")
        for index, side in enumerate(SIDES)
    )
    return repartition_small_input(
        _texts(pairs).groupBy("text_id", "text").agg(*side_flags)
    )


def _with_numeric_text_ids(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each pair's text hashes with the numeric text IDs used in ``nodes``."""
    roots = nodes.where(col("parent") == _ABOVE_ROOT)
    for side in SIDES:
        id_lookup = roots.where(f"is_{side}").select(
            "text_hash", col("text_id").alias(f"{side}_id")
        )
        hashed_pairs = pairs.withColumnRenamed(f"{side}_id", "text_hash")
        pairs = skew_safe_join(hashed_pairs, id_lookup, ["text_hash"], "inner").drop(
            "text_hash"
        )
    return pairs


def _parse_nodes(texts: DataFrame, folds: bool) -> DataFrame:
    def summarise_nodes(text: str) -> Iterator[tuple]:
        try:
            root, can_inline = read_mapping(text), None
            for parent, address, summary, is_folded in stream_summaries(root, folds):
                is_hashed = summary[-1] == HASH_PREFIX
                if is_hashed and can_inline is None:
                    can_inline = (
                        estimate_expanded_bytes(root) <= _INLINE_BYTES
                        and estimate_nested_bytes(root) <= _INLINE_BYTES
                    )
                long_json = (
                    get_json_at_pointer(root, address.replace(ARRAY_INDEX_PREFIX, ""))
                    if is_hashed and can_inline
                    else None
                )
                yield parent, address, summary, is_folded, long_json
        except ValueError:
            yield None, "", _INVALID, False, None

    node_schema = "parent string, address string, summary string, is_folded boolean, long_json string"
    nodes = flat_map_rows(
        texts, texts.drop("text").columns, ["text"], summarise_nodes, node_schema
    )
    subtree_hash = when(_first_char("summary").isin("{", "["), _hash("summary"))
    annotated = nodes.withColumns(
        {"opener": _first_char("summary"), "subtree_hash": subtree_hash}
    )
    # A root's JSON is never output, so keep only its first character, which marks it as an object or as invalid.
    is_root = isnull("parent")
    summary = when(is_root, col("opener")).otherwise(col("summary"))
    trimmed = annotated.withColumns(
        {"summary": summary, "long_json": when(~is_root, col("long_json"))}
    )
    # Use a sort-merge join: nodes grow with the input and compress too well to base a broadcast on their file size.
    return materialize(trimmed.fillna({"parent": _ABOVE_ROOT})).hint("merge")


def _find_changed_containers(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per pair and ``parent`` address where both sides have a container of one type but differ.

    Each pair also gets a row for the roots' sentinel parent, so that invalid texts are detected.
    """
    containers = nodes.where(isnotnull("subtree_hash") | (col("address") == ""))
    old, new = (
        containers.where(f"is_{side}")
        .select("text_id", "address", "opener", "subtree_hash")
        .toDF(f"{side}_id", "parent", "opener", f"{side}_hash")
        for side in SIDES
    )
    joined = skew_safe_join(
        skew_safe_join(pairs, new, ["new_id"], "inner"),
        old,
        ["old_id", "parent", "opener"],
    )
    parent = col("parent")
    addresses = array(
        when(col("old_hash") != col("new_hash"), parent),
        when(parent == "", _ABOVE_ROOT),
    )
    return joined.select(
        *pairs.columns, explode(array_compact(addresses)).alias("parent")
    )


def _resolve_hashed_subtrees(
    changes: DataFrame, pairs: DataFrame, sides: Sequence[str]
) -> DataFrame:
    """Replace hashed summaries with their JSON. Each subtree is serialized once, from one text that contains it."""

    def serialize_subtrees(text: str, subtree_refs: Iterator[dict]) -> Iterator[tuple]:
        root = read_mapping(text)
        return (
            (subtree["summary"], get_json_at_pointer(root, subtree["path"]))
            for subtree in subtree_refs
        )

    structs = (
        struct(col(f"{side}_json").alias("summary"), col(f"{side}_id").alias("text_id"))
        for side in sides
    )
    subtree_refs = (
        changes.select(
            inline(array(*structs)), address_to_pointer(col("address")).alias("path")
        )
        .where(_is_hash(col("summary")))
        .groupBy("summary")
        .agg(F.min(struct("text_id", "path")).alias("source"))
        .select("summary", "source.*")
    )
    sources = skew_safe_join(
        _texts(pairs).drop("side"), subtree_refs, ["text_id"], "left_semi"
    ).distinct()
    serialized = flat_map_groups(
        sources,
        subtree_refs,
        ["text_id"],
        serialize_subtrees,
        "summary string, json string",
    )
    # Use a sort-merge join: this JSON compresses too well to base a broadcast on its file size.
    subtrees = materialize(serialized.drop("text_id")).hint("merge")
    for column in (f"{side}_json" for side in sides):
        joined = skew_safe_join(
            changes, subtrees.withColumnRenamed("summary", column), [column]
        )
        changes = joined.withColumn(column, coalesce("json", column)).drop("json")
    return changes


def _hash(column: str) -> Column:
    return unhex(sha2(column, 256))


def _is_hash(summary: Column) -> Column:
    return summary.endswith(HASH_PREFIX)


def _first_char(summary: Column | str) -> Column:
    return substring(summary, 1, 1)
