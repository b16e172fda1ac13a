"""Exact substring deduplication using a suffix array built one bucket at a time.

Partitioning suffixes by prefix would shuffle each one separately, along with all the text needed to
compare it. Instead, a suffix is bucketed by its *anchor* (a minimizer): the short substring with the
minimum hash in its first ``min_bytes`` bytes. Suffixes that match to that length still share a bucket, but
adjacent suffixes usually share an anchor and are shuffled together as one *run*. Suffixes in a run have
the anchor at different offsets and cannot be equal, so the text of a single-run bucket is never sent to the sort.

Hashes are used only for partitioning. :mod:`chartroom.llm.suffix_sort` compares the actual bytes for equality.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    xxhash64,
)

from chartroom.llm import arrays
from chartroom.llm.removal import remove_ranges, collect_ranges
from chartroom.llm.rows import deduplicate_by_id
from chartroom.llm.suffix_sort import MIN_DEPTH, SuffixSorter
from chartroom.llm.texts import Texts, map_texts
from chartroom.scaling.scratch import materialize, materialized

_SUFFIX_RUNS_TYPE = "array<struct<anchor: long, start: int, end: int>>"
_RUNS_PER_BLOCK = 1 << 11
_RUNS_PER_BATCH = 1 << 14
_POSITIONS_PER_SCAN = 1 << 15
# Runs that start in the same text segment are grouped into one row, which is joined to that segment only.
_SEGMENT_BITS = 18


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 100, bucket_stretches: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Adds ``kept``, the remaining UTF-8 bytes of ``text``, and ``removed_spans``, the maximal removed byte
    ranges. ``kept`` is binary because a removal may split a character. Occurrences are ordered by
    ``doc_id``, then by start offset; they may overlap but never cross document boundaries.

    ``bucket_stretches`` limits the number of suffix runs a task sorts at once. Buckets that exceed this limit or
    the average task size are salted into sub-buckets. The first occurrences from each sub-bucket are then
    deduplicated in a second pass, so the result is the same.

    Null texts are treated as empty, long texts are shuffled in segments, and empty input produces empty output.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    Other columns pass through, and existing ``kept`` or ``removed_spans`` columns are overwritten.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    docs = deduplicate_by_id(docs, "doc_id")
    texts = docs.select("doc_id", col("text").cast("binary").alias("text"))
    deduplicated = remove_ranges(
        docs, _find_duplicate_ranges(texts, min_bytes, bucket_stretches), "kept"
    )
    return deduplicated.withColumn("kept", coalesce("kept", lit(b"")))


@materialized
def _find_duplicate_ranges(
    texts: DataFrame, depth: int, bucket_stretches: int
) -> DataFrame:
    id_field = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"

    def find_bucket_duplicates(runs: DataFrame) -> DataFrame:
        return (
            runs.repartition("bucket")
            .sortWithinPartitions("bucket", "doc_id", "start")
            .mapInArrow(
                partial(_find_repeats, depth=depth),
                f"{id_field}, start long, end long, bytes binary",
            )
        )

    candidate_segments = _split_into_segments(texts, depth).join(
        _find_candidate_runs(texts, depth, bucket_stretches), ["doc_id", "slab"]
    )
    runs = candidate_segments.mapInArrow(
        _read_suffix_runs,
        f"bucket long, {id_field}, start int, is_part boolean, bytes binary",
    )
    first_pass = materialize(find_bucket_duplicates(runs))
    duplicates = first_pass.where(col("bytes").isNull())
    unresolved = first_pass.where(col("bytes").isNotNull())
    if not unresolved.isEmpty():
        duplicates = duplicates.union(
            find_bucket_duplicates(
                unresolved.withColumns(
                    {"bucket": xxhash64("bytes"), "is_part": lit(False)}
                )
            )
        )
    return collect_ranges(duplicates)


def _split_into_segments(texts: DataFrame, depth: int) -> DataFrame:
    """Split each text into segments, indexed by ``slab``, that overlap by more than the longest suffix run."""
    offsets = sequence(lit(0), length("text"), lit(1 << _SEGMENT_BITS))
    segments = transform(
        offsets,
        lambda offset: substring("text", offset + 1, (1 << _SEGMENT_BITS) + 2 * depth),
    )
    return texts.select("doc_id", posexplode(segments).alias("slab", "text"))


@materialized
def _find_candidate_runs(
    texts: DataFrame, depth: int, bucket_stretches: int
) -> DataFrame:
    """Return the suffix runs that share an anchor with another run, grouped by segment. No text is shuffled."""
    runs_col = map_texts(
        partial(_split_suffix_runs, depth=depth), _SUFFIX_RUNS_TYPE, "text"
    )
    runs = materialize(texts.select("doc_id", inline(runs_col)))
    shared_anchors = materialize(runs.groupBy("anchor").count().where(col("count") > 1))
    n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mean_runs_per_task = (shared_anchors.agg(F.sum("count")).first()[0] or 0) // n_tasks
    n_salts = ceil(
        col("count") / min(max(mean_runs_per_task, _RUNS_PER_BLOCK), bucket_stretches)
    )
    bucket = xxhash64("anchor", pmod(xxhash64("doc_id", "start"), n_salts))
    run_struct = struct(
        bucket.alias("bucket"), "start", "end", (n_salts > 1).alias("is_part")
    )
    return (
        runs.join(shared_anchors, "anchor")
        .groupBy("doc_id", shiftright("start", _SEGMENT_BITS).alias("slab"))
        .agg(collect_list(run_struct).alias("stretches"))
    )


def _split_suffix_runs(column: pa.Array, depth: int) -> pa.Array:
    """Split each text's suffixes of at least ``depth`` bytes into runs with the same anchor occurrence."""
    texts = Texts(column)
    counts = np.maximum(np.diff(texts.offsets) - depth, 0)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(texts.data) - depth, _POSITIONS_PER_SCAN):
        positions, hashes = _find_anchor_changes(
            texts.data[offset : offset + _POSITIONS_PER_SCAN + depth - 1], depth
        )
        run_starts.append(offset + positions)
        anchors.append(hashes)
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    text_starts = texts.offsets[:-1]
    limits = texts.offsets[:-1] + counts
    first_run = np.searchsorted(run_starts, text_starts, "right") - 1
    n_runs = np.where(counts > 0, np.searchsorted(run_starts, limits) - first_run, 0)
    run_indices = arrays.concat_ranges(first_run, n_runs)
    base_offsets = np.repeat(text_starts, n_runs)
    run_limits = np.repeat(limits, n_runs)
    runs = arrays.struct_array(
        anchor=anchors[run_indices].view(np.int64),
        start=(np.maximum(run_starts[run_indices], base_offsets) - base_offsets).astype(
            np.int32
        ),
        end=(
            np.minimum(
                np.append(run_starts, len(texts.data))[run_indices + 1], run_limits
            )
            - base_offsets
            + depth
            - 1
        ).astype(np.int32),
    )
    return arrays.list_array(arrays.sizes_to_offsets(n_runs), runs)


def _find_anchor_changes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions where the anchor changes and each new anchor's hash. Ties go to the leftmost."""
    anchor_bytes = max(8, depth // 24 * 8)
    window_hashes = arrays.mix(arrays.sliding_byte_view(data, "<u8").copy())
    size = len(data) - anchor_bytes + 1
    hashes = window_hashes[:size]
    for offset in range(8, anchor_bytes, 8):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + window_hashes[offset : offset + size]
    min_keys = (hashes >> 32 << 32) | np.arange(size, dtype=np.uint64)
    width = 1
    n_candidates = depth - anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    positions = np.flatnonzero(arrays.run_start_mask(min_keys))
    return positions, hashes[min_keys[positions] & 0xFFFFFFFF]


def _read_suffix_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slice_by_size(
            batch["stretches"].value_lengths().to_numpy(), _RUNS_PER_BATCH
        ):
            rows = batch[chunk]
            row_indices = np.repeat(
                np.arange(len(rows)), rows["stretches"].value_lengths().to_numpy()
            )
            bucket, start, end, is_salted = rows["stretches"].flatten().flatten()
            segment_starts = rows["slab"].to_numpy()[row_indices] << _SEGMENT_BITS
            texts, locations = rows["text"].to_pylist(), (
                row_indices,
                start.to_numpy() - segment_starts,
                end.to_numpy() - segment_starts,
            )
            run_bytes = [
                texts[row][lo:hi]
                for row, lo, hi in zip(*(values.tolist() for values in locations))
            ]
            columns = [
                bucket,
                rows["doc_id"].take(row_indices),
                start,
                is_salted,
                pa.array(run_bytes, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["bucket", "doc_id", "start", "is_part", "bytes"]
            )
        arrays.release_memory()


def _find_repeats(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate byte ranges, plus first occurrences in salted buckets with their ``bytes`` for a second pass."""
    for block in arrays.rebatch_by_group(batches, "bucket", _RUNS_PER_BLOCK):
        texts = Texts(block["bytes"])
        starts = texts.offsets[:-1]
        counts = np.diff(texts.offsets) - depth
        sections = np.cumsum(arrays.run_start_mask(block["bucket"].to_numpy())) - 1
        is_duplicate = np.zeros(len(texts.data), bool)
        for positions, is_group_start in SuffixSorter(
            texts.data, starts, counts, sections, depth
        ).sorted_buckets():
            # Runs within a bucket are in corpus order, so the minimum position is the first occurrence.
            is_duplicate[positions] = True
            is_duplicate[
                np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
            ] = False
        duplicate_ranges = texts.words(is_duplicate)
        yield _to_document_ranges(
            block,
            texts,
            duplicate_ranges.starts,
            duplicate_ranges.ends + depth - 1,
            pa.nulls(len(duplicate_ranges.starts), pa.binary()),
        )

        is_salted = block["is_part"].to_numpy(zero_copy_only=False)
        unresolved = arrays.concat_ranges(starts[is_salted], counts[is_salted])
        unresolved = unresolved[~is_duplicate[unresolved]]
        for offset in range(0, len(unresolved), _RUNS_PER_BATCH):
            batch_positions = unresolved[offset : offset + _RUNS_PER_BATCH]
            substrings = pa.array(
                [
                    texts.data[position : position + depth].tobytes()
                    for position in batch_positions.tolist()
                ]
            )
            yield _to_document_ranges(
                block, texts, batch_positions, batch_positions + depth, substrings
            )
    arrays.release_memory()


def _to_document_ranges(
    block: pa.RecordBatch,
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    substrings: pa.Array,
) -> pa.RecordBatch:
    """Convert block-relative byte ranges to ranges in the source documents."""
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    shift = block["start"].to_numpy()[row_indices] - texts.offsets[row_indices]
    columns = [
        block["doc_id"].take(row_indices),
        starts + shift,
        ends + shift,
        substrings,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "end", "bytes"])
