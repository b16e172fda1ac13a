"""Pack tokenized pieces into training sequences by solving a cutting-stock problem on their lengths."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from chartroom.llm.arrays import sizes_to_offsets
from chartroom.llm.cutting_stock import plan_bins
from chartroom.llm.rows import unused_name
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.ordering import add_row_numbers
from chartroom.scaling.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 4096,
    length_classes: int = 512,
    number_copies: bool = False,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Lengths are rounded up into about ``length_classes`` buckets, and only their histogram is collected to the driver.
    The packing plan specifies how many sequences use each pattern. Pieces are then ranked within their bucket
    by ``doc_id`` and ``start``, and assigned to slots by rank. Pieces are never split.

    Each row is a separate piece, including duplicates. Other columns pass through, and existing columns with the
    output names are overwritten. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``.
    Empty input produces empty output.

    ``number_copies`` also adds ``copy``, a zero-based index among pieces with the same ``doc_id``, ``start`` and
    ``length``. For an upsampled document, the pieces that share an index form one complete copy.
    """
    row_id_col = unused_name("piece")
    bucket_width = max(1, capacity // length_classes)
    output_columns = (
        ["sequence_id", "offset", "copy"]
        if number_copies
        else ["sequence_id", "offset"]
    )
    keyed_df = materialize(
        pieces.drop(*output_columns).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    length_bucket = least(
        ceil(col("length") / bucket_width), lit(capacity // bucket_width)
    )
    is_valid_length = col("length").between(1, capacity)
    bucketed_df = keyed_df.select(
        row_id_col,
        "doc_id",
        "start",
        "length",
        when(is_valid_length, length_bucket).alias("size"),
    )
    histogram = dict(bucketed_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    sizes, demands = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    slot_lookup = _Places.of(plan_bins(sizes, demands, capacity // bucket_width))
    ranked_df, _ = add_row_numbers(
        bucketed_df, "size", "doc_id", "start", "length", row_id_col
    )
    if number_copies:
        ranked_df = _with_copy_numbers(ranked_df)
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("position"))
    assignments = ranked_df.withColumn(
        "sequence_id", slot_lookup.sequence_of(col("position") - 1)
    ).withColumn("offset", F.sum("length").over(longest_first) - col("length"))
    return keyed_df.join(
        assignments.select(row_id_col, *output_columns), row_id_col
    ).drop(row_id_col)


def assemble_sequences(
    packed_df: DataFrame, *, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``n_tokens`` (before padding) and ``pieces``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_ids = call_function(
        "rpad", ids, lit(4 * capacity), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _with_copy_numbers(ranked_df: DataFrame) -> DataFrame:
    """Number duplicates by offset from the first of their consecutive positions, so no task must hold them all."""
    keyed_df = ranked_df.withColumn("original", struct("doc_id", "start", "length"))
    first_positions = keyed_df.groupBy("original").agg(
        F.min("position").alias("first"), F.count("*").alias("n_copies")
    )
    duplicates = first_positions.where(col("n_copies") > 1)
    return skew_safe_join(keyed_df, duplicates, ["original"]).withColumn(
        "copy", zeroifnull(col("position") - col("first"))
    )


@dataclass(frozen=True)
class _Places:
    """A packing plan encoded as rank ranges. Each range fills ``per_sequence`` slots in consecutive sequences."""

    first_ranks: np.ndarray
    first_sequences: np.ndarray
    per_sequence: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[np.ndarray, int]]) -> "_Places":
        bin_counts = np.array([count for _, count in plan], np.int64)
        pattern_matrix = np.array([pattern for pattern, _ in plan], np.int64, ndmin=2).T
        buckets, patterns = np.nonzero(pattern_matrix)
        per_sequence = pattern_matrix[buckets, patterns]
        return cls(
            sizes_to_offsets(per_sequence * bin_counts[patterns])[:-1],
            sizes_to_offsets(bin_counts)[patterns],
            per_sequence,
        )

    def sequence_of(self, rank: Column) -> Column:
        def look_up_sequence(column: pa.Array) -> pa.Array:
            ranks = column.to_numpy()
            range_idx = np.searchsorted(self.first_ranks, ranks, "right") - 1
            return pa.array(
                self.first_sequences[range_idx]
                + (ranks - self.first_ranks[range_idx]) // self.per_sequence[range_idx]
            )

        return arrow_udf(look_up_sequence, "long")(rank)
