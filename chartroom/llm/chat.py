"""Format conversations for fine-tuning and compute their loss mask spans."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from chartroom.llm.chat_templates import (
    Template,
    parse_tagged,
    render_incrementally,
    render_part,
    tagged_template,
    unescape,
)
from chartroom.scaling.keyed import skew_safe_join, split_hot_keys
from chartroom.scaling.ordering import add_row_numbers
from chartroom.scaling.scratch import materialize

_SAMPLE_TYPE = """struct<
    formatted: string,
    turns: array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>,
    rewrites_history: boolean,
    loss_spans: array<struct<start: long, end: long>>
>"""
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
    is_local: bool = False,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training samples using an arbitrary ``template`` function.

    Each sample has ``conv_id``, the ``formatted`` text, per-turn spans in ``turns``, ``loss_spans`` covering
    the text of ``loss_roles`` turns, and a ``rewrites_history`` flag. Span offsets are in code points.

    Set ``is_local`` if the template's output for a turn depends only on that turn and the previous one. Probing
    cannot prove this, so the caller must declare it; the default template is always treated as local. For local
    templates, conversations longer than ``max_turns`` are split into samples of up to that many turns, flagged
    ``is_split`` and numbered by ``part``. The parts are formatted in parallel and concatenate to the unsplit output.
    Other templates are given full conversation prefixes, so each conversation is formatted in a single task. The
    same fallback applies to a conversation whose parts show that the template is not actually local.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and text.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces no samples.
    """
    turn = struct(
        col("turn").isNull().alias("is_unplaced"),
        "turn",
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    short_df = turns.select("conv_id", turn.alias("turn"))
    long_df = None
    if is_local or template is tagged_template:
        short_df, long_df = split_hot_keys(short_df, ["conv_id"], max_turns)

    def build_samples(df: DataFrame, is_split: bool) -> DataFrame:
        format_udf = arrow_udf(_make_formatter(template, set(loss_roles)), _SAMPLE_TYPE)
        sample = format_udf(struct("turns", "part", "is_split"))
        return (
            df.groupBy("conv_id", "part")
            .agg(sort_array(collect_list("turn")).alias("turns"))
            .withColumn("is_split", lit(is_split))
            .select("conv_id", "part", "is_split", sample.alias("sample"))
            .select("conv_id", "part", "is_split", "sample.*")
        )

    def build_unsplit_samples(df: DataFrame) -> DataFrame:
        return build_samples(df.withColumn("part", lit(0).cast("long")), False)

    if long_df is None:
        return build_unsplit_samples(short_df)
    parts_df = materialize(build_samples(_partition_turns(long_df, max_turns), True))
    unsplittable_ids_df = parts_df.where(col("formatted").isNull()).select(
        col("conv_id").alias("indivisible_id")
    )
    if unsplittable_ids_df.isEmpty():
        return build_unsplit_samples(short_df).union(parts_df)
    join_condition = col("conv_id").eqNullSafe(col("indivisible_id"))
    unsplit_df = short_df.unionByName(
        long_df.join(unsplittable_ids_df, join_condition, "left_semi")
    )
    return build_unsplit_samples(unsplit_df).union(
        parts_df.join(unsplittable_ids_df, join_condition, "left_anti")
    )


def digest_conversations(samples: DataFrame) -> DataFrame:
    """Parse tagged-template samples and compute checksums for validating them against the source turns.

    Returns one row per conversation with ``n_turns``, the SHA-256 of all turns (each as role, newline, text,
    newline), the length and SHA-256 of the unescaped text under the loss mask, and ``formatted_chars``.
    Hashing is sequential, so the parts of a split conversation stream through one task in order.
    """
    schema = StructType(
        [samples.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for chunk in _chunk_rows(batch)
            for part in chunk.to_pylist()
        )
        digests = []
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            digests.append(
                dict(zip(arrow_schema.names, (conv_id, *_compute_digest(conv_parts))))
            )
            if len(digests) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(digests, arrow_schema)
                digests = []
        yield pa.RecordBatch.from_pylist(digests, arrow_schema)

    columns = ["conv_id", "part", "formatted", "loss_spans"]
    split_df = (
        samples.where("is_split")
        .select(columns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        samples.where(~col("is_split"))
        .select(columns)
        .union(split_df)
        .mapInArrow(digest_partition, schema)
    )


def _partition_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign turns to parts of up to ``max_turns`` turns using range-partitioned row numbers.

    Duplicate rows are interchangeable, so no tie-breaker is needed. The last turn of each part is also
    copied into the next part as context.
    """
    numbered_df, _ = add_row_numbers(turns, "conv_id", "turn")
    keyed_df = numbered_df.withColumn("conversation", struct("conv_id"))
    bounds_df = keyed_df.groupBy("conversation").agg(
        F.min("position").alias("opening"), F.max("position").alias("closing")
    )
    current_and_next = col("position"), least(col("position") + 1, "closing")
    parts = sequence(
        *(
            floor((position - col("opening")) / max_turns)
            for position in current_and_next
        )
    )
    return skew_safe_join(keyed_df, bounds_df, ["conversation"]).select(
        "conv_id", "turn", explode(parts).alias("part")
    )


def _make_formatter(template: Template, loss_roles: set[str]):
    arrow_type = to_arrow_type(DataType.fromDDL(_SAMPLE_TYPE))

    def build_sample(turns: list[dict], part: int, is_split: bool) -> tuple | None:
        pairs = [(turn["role"], turn["text"]) for turn in turns]
        rendered = (
            render_part(template, pairs, part > 0)
            if is_split
            else render_incrementally(template, pairs)
        )
        if rendered is None:
            return None
        return *rendered, [
            (span.text_start, span.text_end)
            for span in rendered.turns
            if span.role in loss_roles
        ]

    def format_turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _chunk_rows(batch):
                yield pa.array(
                    [build_sample(**row) for row in chunk.to_pylist()], arrow_type
                )

    return format_turns


def _compute_digest(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_digest = sha256()
    loss_digest = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        turns = parse_tagged(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _chunk_rows(batch: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        batch[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
