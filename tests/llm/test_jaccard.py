"""Tests for the Jaccard similarity join against a brute-force pairwise comparison, using synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from chartroom.llm import jaccard
from chartroom.llm.queries import near_duplicate_groups
from chartroom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    DOCS_SCHEMA,
    find_component_roots,
    generate_words,
    run_duckdb_query,
)
from tests.support import assert_same_rows, make_df


def shingle_sets(texts: list[str | None], width: int) -> dict[int, set]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    return dict(enumerate(map(extract_shingles, texts)))


def brute_force_jaccard_clusters(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    sets = shingle_sets(texts, width)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_component_roots(sets, edges).items()
    ]


def generate_near_duplicates(rng: random.Random) -> list[str | None]:
    """Generate groups of texts by making small edits to earlier ones, so many pairs fall near any threshold."""
    footer, texts = generate_words(rng, 12), []
    for length in (1, 4, 6, 9, 15, 30, 60, 60, 120, 300):
        variants = [generate_words(rng, length) + footer * (length % 2)]
        for _ in range(40):
            words = list(rng.choice(variants))
            for _ in range(1 + length // 50):
                start = rng.randint(0, len(words))
                words[start : start + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(9, 10))]
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_BLOCK", 4)
    threshold_boundary_pair = ["a b c d e f g", "a b c d e f g h"]
    tokenization_cases = [
        None,
        "",
        " \n",
        "Éa B",
        "éa b",
        "Éa\x0bb",
        "Éa\xa0b",
        "x " * 50,
        "X x x x x",
    ]
    texts = (
        generate_near_duplicates(random.Random(width))
        + threshold_boundary_pair
        + tokenization_cases
    )
    docs_df = make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))
    groups_df = jaccard.group_similar_documents(
        docs_df, shingle_words=width, threshold=threshold
    )
    expected = brute_force_jaccard_clusters(texts, width, threshold)
    assert 30 < len({root for _, _, root in expected}) < 300
    assert_same_rows(groups_df, expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(random.Random(9))
    sets = shingle_sets(texts, 5)
    canonical_ids = {
        n: list(sets.values()).index(shingles) if shingles else n
        for n, shingles in sets.items()
    }
    distinct_ids = sorted(n for n in set(canonical_ids.values()) if sets[n])
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(distinct_ids, 2)
    ]
    pairs_df, membership_df = jaccard.find_similar_pairs(
        make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))
    )
    assert_same_rows(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.75])
    assert_same_rows(membership_df, canonical_ids.items())


def test_groups_match_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir),
        run_duckdb_query(sample_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_deduplication_limits_comparisons_in_large_groups_and_handles_edge_cases(
    spark, monkeypatch
):
    rng = random.Random(7)
    pair_counts = []
    original_verify = jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    base_text = " ".join(generate_words(rng, 100))
    long_text = " ".join(generate_words(rng, 150_000))
    group = [(10 + n, f"{base_text} own{n}") for n in range(1500)]
    shared_prefix_row = (
        3,
        long_text[: len(long_text) // 2] + " " + " ".join(generate_words(rng, 70_000)),
    )
    rows = [
        *group,
        (1, long_text),
        (2, long_text + " more"),
        shared_prefix_row,
        (4, None),
        (4, None),
        (5, None),
        (None, "no id"),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "7 AS component_id", "8 AS size"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df).drop("text")
    assert_same_rows(deduplicated_df, [(doc_id, 7, 8) for doc_id in (1, 3, 4, 5, 10)])
    assert sum(pair_counts) < 2 * len(group)
