"""Filter documents by a table of ids without shuffling rows that cannot match.

When the id table is too large to broadcast, a plain semi or anti join shuffles the whole corpus. A bitmap of hashed
ids (a single-hash Bloom filter) rules out most rows at scan time, so only candidates go through the exact join. The
bitmap size is capped; as it saturates, more false positives reach the join, but the result is unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from chartroom.llm.rows import unused_name

BITS_PER_ID = 32
# Two million 64-bit rows, enough to rule out half of the non-matching rows even at 90 million ids.
MAX_BITS = 1 << 27


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``ids`` (semi join). Reads ``ids`` multiple times. Null ids never match."""
    return _split_by_membership(docs, ids)[0]


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows excluded by :func:`with_ids` (anti join)."""
    return _split_by_membership(docs, ids)[1]


def _split_by_membership(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key_col, word_col, bits_col = map(unused_name, ("id", "word", "bits"))
    # Cast to the document id type, because equal numbers of different types hash differently.
    lookup_ids = ids.select(
        col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias(key_col)
    )
    n_words = min(lookup_ids.count() * BITS_PER_ID // 64 + 1, MAX_BITS // 64)

    def word_index(column: str) -> Column:
        return pmod(shiftright(xxhash64(column), 6), lit(n_words))

    def bit_index(column: str) -> Column:
        return pmod(xxhash64(column), lit(64)).cast("int")

    mask = call_function("shiftleft", lit(1).cast("long"), bit_index(key_col))
    bitmap = lookup_ids.groupBy(word_index(key_col).alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    docs_with_bits = docs.join(
        broadcast(bitmap), word_index("doc_id") == col(word_col), "left"
    )
    is_candidate = getbit(zeroifnull(bits_col), bit_index("doc_id")) == 1
    # Use a left join, because the optimizer would push a semi or anti join below the bitmap filter.
    candidates = docs_with_bits.where(is_candidate).join(
        lookup_ids.distinct(), col("doc_id") == col(key_col), "left"
    )
    unmatched = docs_with_bits.where(~is_candidate).union(
        candidates.where(col(key_col).isNull()).drop(key_col)
    )
    return candidates.where(col(key_col).isNotNull()).drop(
        key_col, word_col, bits_col
    ), unmatched.drop(word_col, bits_col)
