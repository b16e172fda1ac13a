"""Nearest neighbour search by inner product, implemented as a block matrix join on int8-quantised vectors.

The quantised inner product is within a known bound of the true inner product. Only pairs whose upper bound
could still place them in a query's top k are rescored in double precision, so the result is exact.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from chartroom.llm.rows import deduplicate_by_id
from chartroom.llm.vectors import as_matrix, is_valid_vector

TILE_ROWS = 1024

_MAX_QUANTISED_VALUE = 127
# Sums of int8 products below this are exact in single precision, where the matrix routines are fastest.
_MAX_EXACT_FLOAT32_INT = 1 << 24


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, *, block_values: int = 1 << 22
) -> DataFrame:
    """Return the top ``k`` rows of ``corpus`` by inner product for each query, excluding the query's own id.

    Both DataFrames need an integer ``vec_id`` and an ``embedding``. The output has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all.

    Both sides are hash-partitioned by id into blocks of about ``block_values`` components, regardless of content.
    Each pair of blocks is one unit of work that emits at most ``k`` rows per query.

    Vectors that are null or zero, or have null or non-finite components, are skipped, and only vectors of the same
    dimension are compared. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = _count_blocks(queries, block_values)
    n_corpus_blocks = max(parallelism, _count_blocks(corpus, block_values))

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_block_column: str,
        n_other_blocks: int,
    ):
        key_exprs = {
            block_column: pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int"),
            other_block_column: explode(sequence(lit(0), lit(n_other_blocks - 1))),
            "length": size("embedding"),
        }
        group_keys = ["query_block", "corpus_block", "length"]
        # These partitions are compute-heavy for their size in bytes, so Spark must not coalesce them.
        return (
            df.withColumns(key_exprs)
            .repartition(min(2 * n_blocks * n_other_blocks, 1 << 20), *group_keys)
            .groupBy(*group_keys)
        )

    top_k_per_block = (
        group_by_block_pair(
            queries, "query_block", n_query_blocks, "corpus_block", n_corpus_blocks
        )
        .cogroup(
            group_by_block_pair(
                corpus, "corpus_block", n_corpus_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_blocks(left, right, k),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_k_per_block.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


class _Tile:
    """A batch of vectors quantised as ``scales * codes``, with the norm of each residual in ``errors``."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.vectors = as_matrix(table["embedding"])
        self.scales = np.abs(self.vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        scaled = self.vectors / self.scales[:, None]
        self.codes = np.rint(scaled).astype(np.int8)
        self.lengths = np.linalg.norm(scaled, axis=1) * self.scales
        # The margin covers floating-point rounding in the bounds themselves.
        self.errors = (
            np.linalg.norm(scaled - self.codes, axis=1) * self.scales
            + 1e-9 * self.lengths
        )

    def score_bounds(self, other: "_Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise inner products, using the Cauchy-Schwarz inequality."""
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < _MAX_EXACT_FLOAT32_INT
            else np.float64
        )
        estimates = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        ) * np.outer(self.scales, other.scales)
        error_bounds = np.column_stack(
            [self.errors, self.lengths + self.errors]
        ) @ np.stack([other.lengths, other.errors])
        return estimates - error_bounds, estimates + error_bounds


def _search_blocks(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus_tiles = _split_into_tiles(corpus) if len(queries) else []
    results = []
    for query_tile in _split_into_tiles(queries):
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_tile.ids]
        for corpus_tile in corpus_tiles:
            _merge_tile(heaps, query_tile, corpus_tile, k)
        results += [
            (query_id, -negated_id, score)
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for score, negated_id in heap
        ]
    row_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(results, row_type))


def _merge_tile(
    heaps: list[list[tuple[float, int]]], query_tile: _Tile, corpus_tile: _Tile, k: int
) -> None:
    """Merge a corpus tile into each query's min-heap of its top k (score, -id) pairs."""
    lower, upper = query_tile.score_bounds(corpus_tile)
    is_self_match = query_tile.ids[:, None] == corpus_tile.ids
    lower[is_self_match] = -np.inf
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(corpus_tile.ids) > k and np.isinf(thresholds).any():
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    is_candidate = (upper >= thresholds[:, None]) & ~is_self_match
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidate_ids = corpus_tile.ids[is_candidate[row]]
        # Sum from left to right so that identical vectors get identical scores regardless of their tile.
        scores = np.cumsum(
            corpus_tile.vectors[is_candidate[row]] * query_tile.vectors[row], axis=1
        )[:, -1]
        top_indices, heap = np.lexsort((candidate_ids, -scores))[:k], heaps[row]
        for score, vec_id in zip(
            scores[top_indices].tolist(), candidate_ids[top_indices].tolist()
        ):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )


def _split_into_tiles(table: pa.Table) -> list[_Tile]:
    return [
        _Tile(table[start : start + TILE_ROWS])
        for start in range(0, len(table), TILE_ROWS)
    ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    return deduplicated.where(is_valid_vector("embedding")).toDF("vec_id", "embedding")


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    return (
        1 + vectors.agg(zeroifnull(F.sum(size("embedding")))).first()[0] // block_values
    )
