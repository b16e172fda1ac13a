"""Remove byte ranges from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    shiftleft,
    struct,
    when,
)

from chartroom.llm.arrays import list_array, sizes_to_offsets, struct_array
from chartroom.llm.rows import unused_name
from chartroom.llm.texts import iter_text_chunks

_RESULT_TYPE = "struct<kept: binary, spans: array<struct<start: long, end: long>>>"
_BYTES_PER_BATCH = 1 << 20


def collect_ranges(ranges: DataFrame) -> DataFrame:
    """Aggregate (doc_id, start, end) rows, which may overlap, into one row of packed ranges per document."""
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    return ranges.groupBy("doc_id").agg(collect_list(packed).alias("ranges"))


def remove_ranges(
    docs: DataFrame, ranges_by_doc: DataFrame, output_column: str
) -> DataFrame:
    """Add the bytes of ``text`` outside the collected ranges as ``output_column``, and the merged ``removed_spans``.

    A null text stays null. Only texts with ranges to remove are sent to the Python worker.
    """
    join_key = unused_name("id")
    ranges_column = unused_name("ranges")
    result_column = unused_name("cut")
    text_bytes = col("text").cast("binary")
    remove_udf = arrow_udf(
        _remove_ranges_from_batches, _RESULT_TYPE
    ).asNondeterministic()
    return (
        docs.join(
            ranges_by_doc.toDF(join_key, ranges_column),
            col("doc_id") == col(join_key),
            "left",
        )
        .withColumn(
            result_column,
            remove_udf(
                struct(when(col(ranges_column).isNotNull(), text_bytes), ranges_column)
            ),
        )
        .withColumns(
            {
                output_column: coalesce(col(result_column)["kept"], text_bytes),
                "removed_spans": col(result_column)["spans"],
            }
        )
        .drop(join_key, ranges_column, result_column)
    )


def count_removed_bytes(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_ranges_from_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        texts, ranges = batch.flatten()
        for chunk in iter_text_chunks(texts, _BYTES_PER_BATCH):
            cleaned_texts, spans = zip(
                *map(_remove_ranges_from_text, texts[chunk].to_pylist(), ranges[chunk])
            )
            starts, ends = np.concatenate(spans).T
            span_lists = list_array(
                sizes_to_offsets([len(text_spans) for text_spans in spans]),
                struct_array(start=starts, end=ends),
            )
            yield struct_array(
                kept=pa.array(cleaned_texts, pa.binary()), spans=span_lists
            )


def _remove_ranges_from_text(
    text: bytes | None, ranges: pa.ListScalar
) -> tuple[bytes | None, np.ndarray]:
    if text is None:
        return None, np.empty((0, 2), np.int64)
    packed = np.sort(ranges.values.to_numpy())
    starts = packed >> 32
    max_ends = np.maximum.accumulate(packed & 0xFFFFFFFF)
    has_gap = starts[1:] > max_ends[:-1]
    spans = np.column_stack(
        [starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]]
    )
    boundaries = [0, *spans.ravel().tolist(), len(text)]
    return (
        b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )
