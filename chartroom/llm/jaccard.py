"""An exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global token ordering, two sets that meet the similarity threshold share a token in their
prefixes. A candidate pair must therefore pass the prefix filter under every ordering used
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The stages are:

1. A hash ordering, which needs no statistics, prunes documents that cannot match any other.
2. A rarest-first ordering of the remaining shingles generates candidate pairs, so boilerplate yields few.
3. Two more hash orderings filter the candidates by prefix before full sets are shuffled with them.

When only connected components are needed, already connected pairs are skipped, so a cluster of
near-duplicates costs about one comparison per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from chartroom.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    list_array,
    mix,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from chartroom.llm.membership import with_ids, without_ids
from chartroom.llm.rows import deduplicate_by_id, with_fields
from chartroom.llm.texts import Texts, hash_ranges, map_texts
from chartroom.scaling.graphs import connected_components, merge_components
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize, materialized

FILTER_ORDERS = 2
# Each token's posting list is salted into blocks of about this size, each with its own join key.
POSTINGS_PER_BLOCK = 256


def group_similar_documents(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the group. Text is split on
    ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text with fewer than
    ``shingle_words`` words forms one shingle. Null or blank text has no shingles and matches nothing.

    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by id. Other columns are ignored.
    Long texts are not truncated, and empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    return _assign_components(texts, _Similarity.of(shingle_words, threshold))


def find_similar_pairs(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, collapsing exact duplicates. Input handling matches :func:`group_similar_documents`.

    Returns edges as (doc_id, other_id, jaccard), smaller id first, and membership as (doc_id, original). Edges
    connect only canonical documents: ``original`` is the minimum id among documents with the same shingle set.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    similarity = _Similarity.of(shingle_words, threshold)
    members = _screen_candidates(texts, similarity)
    return _find_all_edges(texts, members, similarity), members.select(
        "doc_id", "original"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`group_similar_documents`, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    components = _assign_components(
        docs.select("doc_id", "text"), _Similarity.of(shingle_words, threshold)
    )
    return without_ids(docs, components.where(col("doc_id") != col("component_id")))


@dataclass(frozen=True)
class _Similarity:
    """Shingle size and Jaccard threshold. Bounds use integer arithmetic so that no match is lost to rounding."""

    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "_Similarity":
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(10_000))

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def shingle_sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text in ascending order."""
        texts, width = Texts(column), self.shingle_words
        words = texts.words()
        n_words = np.diff(words.offsets)
        offsets = sizes_to_offsets(n_words + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], n_words)] = hash_ranges(
            texts.lower_ascii(), words.starts, words.ends
        )
        rolling_hashes = padded[: offsets[-1]]
        for shift in range(1, width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64 + padded[shift : shift + offsets[-1]]
            )
        hashes = mix(rolling_hashes).view(np.int64)
        for start, count in zip(
            offsets.tolist(), np.maximum(n_words - width + 1, n_words > 0).tolist()
        ):
            shingles = np.sort(hashes[start : start + count])
            yield shingles[run_start_mask(shingles)]

    def sketch(self, column: pa.Array) -> pa.Array:
        """Return each set's size, digest, hash-ordered prefix and the minimum prefix overlap for a match.

        Extending the prefixes by k tokens raises the required overlap by k. Setting k to 1/16 of the
        set size prunes documents that share only a header or footer.
        """
        sizes = []
        digests = []
        prefixes = []
        min_prefix_overlaps = []
        for shingles in self.shingle_sets(column):
            size = len(shingles)
            min_overlap = self.least_overlap(len(shingles))
            sizes.append(size)
            digests.append(blake2b(shingles, digest_size=16).digest())
            prefixes.append(shingles[: size - min_overlap + 1 + size // 16])
            min_prefix_overlaps.append(1 + min_overlap // 16)
        return struct_array(
            n_shingles=sizes,
            digest=digests,
            prefix=_lists(prefixes),
            need=min_prefix_overlaps,
        )

    def profile(self, column: pa.Array) -> pa.Array:
        """Return each set and its prefix per filter ordering. Truncating prefix tokens to 32 bits loses no matches."""
        sets = list(self.shingle_sets(column))
        prefixes = []
        for shingles in sets:
            prefix_length = len(shingles) - self.least_overlap(len(shingles)) + 1
            for order in range(1, FILTER_ORDERS + 1):
                prefixes.append(
                    np.sort(mix(shingles.view(np.uint64) + order))[
                        :prefix_length
                    ].astype(np.int32)
                )
        prefixes_by_order = list_array(
            np.arange(len(sets) + 1) * FILTER_ORDERS, _lists(prefixes)
        )
        return struct_array(
            size=[len(shingles) for shingles in sets],
            shingles=_lists(sets),
            prefixes=prefixes_by_order,
        )


@materialized
def _assign_components(texts: DataFrame, similarity: _Similarity) -> DataFrame:
    members = _screen_candidates(texts, similarity)
    profiles = _build_profiles(
        texts, members.where("may_link").select("doc_id"), similarity
    )
    postings = _build_prefix_postings(profiles, similarity)
    roots = connected_components(
        _verify(_pair_with_centres(postings, similarity), profiles, similarity)
    )
    cross_component_edges = _verify(
        _pair_across_components(postings, roots, similarity), profiles, similarity
    )
    roots = merge_components(
        roots,
        cross_component_edges.select("root", "other_root").toDF("node", "neighbour"),
    )
    members_with_roots = skew_safe_join(
        members, roots.withColumnRenamed("node", "original"), ["original"]
    )
    return members_with_roots.select(
        "doc_id", "n_shingles", coalesce("root", "original").alias("component_id")
    )


@materialized
def _find_all_edges(
    texts: DataFrame, members: DataFrame, similarity: _Similarity
) -> DataFrame:
    profiles = _build_profiles(
        texts, members.where("may_link").select("doc_id"), similarity
    )
    empty_roots = members.select(
        col("doc_id").alias("node"), col("doc_id").alias("root")
    ).limit(0)
    pairs = _pair_across_components(
        _build_prefix_postings(profiles, similarity), empty_roots, similarity
    )
    edge_cols = ["node", "neighbour"]
    unique_pairs = (
        pairs.select(least(*edge_cols), greatest(*edge_cols))
        .toDF(*edge_cols)
        .distinct()
    )
    return _verify(unique_pairs, profiles, similarity).toDF(
        "doc_id", "other_id", "jaccard"
    )


@materialized
def _screen_candidates(texts: DataFrame, similarity: _Similarity) -> DataFrame:
    """Map each document to its canonical id (``original``) and flag canonical match candidates (``may_link``)."""
    sketch_schema = (
        "struct<n_shingles: long, digest: binary, prefix: array<long>, need: long>"
    )
    raw_sketches = with_fields(
        texts, map_texts(similarity.sketch, sketch_schema, "text")
    ).drop("text")
    sketches = materialize(
        raw_sketches.withColumn("spare", F.size("prefix") - col("need"))
    )
    digest_hash = xxhash64("digest")
    unshared_counts = (
        sketches.select(digest_hash.alias("owner"), "prefix")
        .select("owner", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(F.count("*").alias("n_unshared"))
    )
    canonical_docs = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
        .withColumn("owner", digest_hash)
        .join(unshared_counts, "owner", "left")
    )
    is_canonical = col("doc_id") == col("original")
    return skew_safe_join(
        sketches.select("doc_id", "n_shingles", "digest", "spare"),
        canonical_docs,
        ["digest"],
    ).select(
        "doc_id",
        "n_shingles",
        when(col("n_shingles") > 0, col("original"))
        .otherwise(col("doc_id"))
        .alias("original"),
        (is_canonical & (zeroifnull("n_unshared") <= col("spare"))).alias("may_link"),
    )


@materialized
def _build_profiles(
    texts: DataFrame, chosen: DataFrame, similarity: _Similarity
) -> DataFrame:
    profile_schema = (
        "struct<size: long, shingles: array<long>, prefixes: array<array<int>>>"
    )
    profile = map_texts(similarity.profile, profile_schema, "text")
    return with_fields(with_ids(texts, chosen), profile).drop("text")


@materialized
def _build_prefix_postings(profiles: DataFrame, similarity: _Similarity) -> DataFrame:
    """Index the shared tokens in each rarest-first prefix. ``remain`` counts the tokens from that position onward."""
    tokens = profiles.select("doc_id", "size", explode("shingles").alias("token"))
    shared_token_counts = materialize(
        tokens.groupBy("token").count().where(col("count") > 1)
    )
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("count"), desc("token")
    )
    suffix_length = col("remain")
    return (
        tokens.join(shared_token_counts, "token")
        .select(
            "token",
            "doc_id",
            "size",
            row_number().over(frequency_desc_window).cast("long").alias("remain"),
        )
        .where(similarity.is_enough(suffix_length, col("size"), suffix_length))
    )


def _pair_with_centres(postings: DataFrame, similarity: _Similarity) -> DataFrame:
    """Pair each document in a posting list with the likeliest source document: the one with the fewest rarer tokens."""
    centres = postings.groupBy("token").agg(
        F.min(struct(col("size") - col("remain"), "doc_id", "size", "remain")).alias(
            "other"
        )
    )
    pairs = _apply_positional_filter(
        skew_safe_join(postings, centres, ["token"], "inner"), similarity
    )
    # Prefix length bounds the pairs per node, so deduplication and the first verification join can share a shuffle.
    return pairs.repartition("node").distinct()


def _pair_across_components(
    postings: DataFrame, roots: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Pair unconnected documents that share a token. At least one is outside the token's most frequent component."""
    postings_with_roots = materialize(
        postings.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).withColumn("root", coalesce("root", "doc_id"))
    )
    multi_component_tokens = (
        postings_with_roots.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(
            max_by("root", "count").alias("main_root"),
            ceil(F.sum("count") / POSTINGS_PER_BLOCK).alias("n_blocks"),
            F.count("*").alias("n_roots"),
        )
        .where(col("n_roots") > 1)
    )
    candidate_postings = materialize(
        skew_safe_join(postings_with_roots, multi_component_tokens, ["token"], "inner")
    )
    minority_postings = candidate_postings.where(
        col("root") != col("main_root")
    ).select(
        "token",
        explode(sequence(lit(0).cast("long"), col("n_blocks") - 1)).alias("block"),
        struct("doc_id", "size", "remain", "root").alias("other"),
    )
    salted_postings = candidate_postings.withColumn(
        "block", pmod(xxhash64("doc_id"), "n_blocks")
    )
    pairs = salted_postings.join(minority_postings, ["token", "block"])
    is_ordered = (col("root") == col("main_root")) | (col("root") < col("other.root"))
    return _apply_positional_filter(
        pairs.where(is_ordered),
        similarity,
        "root",
        col("other.root").alias("other_root"),
    ).distinct()


def _apply_positional_filter(
    pairs: DataFrame, similarity: _Similarity, *extra_cols: Column | str
) -> DataFrame:
    """Prune pairs using an upper bound on overlap: the length of the shorter suffix from their first shared token."""
    doc_id = col("doc_id")
    other_id = col("other.doc_id")
    may_match = similarity.is_enough(
        least("remain", "other.remain"), col("size"), col("other.size")
    )
    return pairs.where((doc_id != other_id) & may_match).select(
        doc_id.alias("node"), other_id.alias("neighbour"), *extra_cols
    )


def _verify(
    pairs: DataFrame, profiles: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return the pairs that pass every prefix filter and meet the threshold, with their ``jaccard`` similarity."""
    node_prefixes = profiles.select("doc_id", "prefixes").toDF("node", "my_prefixes")
    node_shingles = profiles.select("doc_id", "shingles").toDF("node", "mine")
    neighbour_profiles = profiles.select("doc_id", "prefixes", "shingles").toDF(
        "neighbour", "their_prefixes", "theirs"
    )
    all_prefixes_overlap = array_min(
        zip_with("my_prefixes", "their_prefixes", arrays_overlap)
    )
    overlap = col("overlap")
    size = F.size("mine").cast("long")
    other_size = F.size("theirs").cast("long")
    return (
        pairs.join(node_prefixes, "node")
        .join(neighbour_profiles, "neighbour")
        .where(all_prefixes_overlap)
        .join(node_shingles, "node")
        # Use explode to evaluate the intersection once; a plain projection would be inlined into the filter.
        .withColumn(
            "overlap",
            explode(F.array(F.size(array_intersect("mine", "theirs")).cast("long"))),
        )
        .where(similarity.is_enough(overlap, size, other_size))
        .select(
            *pairs.columns, (overlap / (size + other_size - overlap)).alias("jaccard")
        )
    )


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
