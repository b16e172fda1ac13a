"""Text quality rules based on simple counts and on divergence from per-language reference distributions.

Prose in a given language has stable frequencies of character classes and common words. All-caps text, markup,
keyword lists and tables do not. Each text's character and word histograms are therefore compared with each language's
reference using the Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.

The counts use *words*, which are delimited by ASCII whitespace. The word histogram uses *terms* instead: lowercased
runs of letters, so that "The" and "the," are the same term.
"""

import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, make_valid_utf8, struct

from chartroom.llm.arrays import release_memory, struct_array
from chartroom.llm.rows import with_fields
from chartroom.llm.texts import (
    Texts,
    Words,
    hash_ranges,
    is_whitespace,
    map_texts,
    iter_text_chunks,
)
from chartroom.llm.words import (
    ranges_to_mask,
    factorize_words_per_text,
    get_text_indices,
    extract_word_bytes,
    count_ngrams,
)
from chartroom.scaling.scratch import materialize, temporary_scratch

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line break",
    "punctuation",
    "symbol",
    "unprintable",
)
# Capped because the references for all languages are serialized with every task.
MAX_LANGUAGES = 2000

# The characters that ``n_symbols`` counts.
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Unicode classifies these as punctuation, but they are not used as punctuation in prose.
_MARKUP_CHARS = "#*%&@/\\_{}"
_CLASS_OF_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_TERM_BUCKETS = 1 << 12
_VERDICT_TYPE = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, base_failed: boolean,
    kept: boolean, reason: string, reference_lang: string, char_distance: double, word_distance: double
>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated trigrams.
    A histogram is checked only if it has at least ``min_chars`` characters or ``min_terms`` terms. The maximum
    distances are asymptotic: a finite text gets an extra tolerance of twice the divergence expected from sampling.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 200
    min_terms: int = 40
    max_char_distance: float = 0.25
    max_word_distance: float = 0.22


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over :data:`CHARACTER_CLASSES` and over its common ``terms`` plus a final "other" bin."""

    lang: str
    class_shares: tuple[float, ...]
    terms: tuple[str, ...] = ()
    term_shares: tuple[float, ...] = (1.0,)


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality counts, distances and a pass/fail result computed over each full ``text``. Does not shuffle.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the occurrences of
    ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier one; and ``n_repeat_words``, the
    words in trigrams that occur more than once. ``base_failed`` is true if these counts violate the base rules.

    ``reference_lang`` is the language of the nearest reference (the first on a tie), and ``char_distance`` and
    ``word_distance`` are the distances to it. A row is ``kept`` unless it has a rejection ``reason``: 'too_short',
    'repetitive', 'unusual_characters' or 'unusual_words', whichever applies first.

    A null or blank text has no words and is too short. The distance of an empty histogram is null, and without
    references only the base rules apply. Memory is linear in the longest text. Null ids and duplicate rows get no
    special handling, empty input gives empty output, and existing columns with the output names are replaced.
    """

    def evaluate_batch(column: pa.Array) -> pa.Array:
        counts = _compute_base_counts(column)
        reference_metrics, outlier_flags = _compare_to_references(
            _Histograms(column), references, rules
        )
        too_short, repetitive = _find_base_rule_violations(counts, rules)
        violations = struct_array(
            too_short=too_short, repetitive=repetitive, **outlier_flags
        )
        reason = pc.case_when(violations, *violations.type.names)
        result = {
            "base_failed": too_short | repetitive,
            "kept": reason.is_null(),
            "reason": reason,
        }
        return struct_array(**counts, **result, **reference_metrics)

    return with_fields(
        docs, map_texts(evaluate_batch, _VERDICT_TYPE, make_valid_utf8("text"))
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", struct("*").alias("row")), references, rules
    )
    return evaluated.where("kept").select("row.*")


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    common_share: float = 0.004,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` from all of its texts, sorted by language. The corpus need not be clean.

    The first pass estimates a draft character class distribution. The second counts only *typical* texts, which pass
    the base rules and match that draft. A term is common if its occurrences in them make up at least ``common_share``
    of all the language's terms, so there are at most ``1 / common_share`` common terms. They are found exactly without
    shuffling the vocabulary: the first pass also counts term hash buckets, and a common term must be in a common bucket.

    Rows with a null ``lang`` or ``text`` are ignored, duplicate rows count each time, and a language with no typical
    text gets no reference. Raises ``ValueError`` for more than :data:`MAX_LANGUAGES` languages.
    """
    if not 0 < common_share <= 1:
        raise ValueError("common_share must be above 0 and at most 1")
    labelled = docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    drafts = _aggregate_counts(labelled, _count_draft, common_share)
    counts_by_lang = _aggregate_counts(
        labelled, partial(_count_typical, drafts=drafts, rules=rules), common_share
    )
    return [
        counts.reference(lang)
        for lang, counts in sorted(counts_by_lang.items())
        if counts.classes.any()
    ]


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: Sequence[float]
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of ``counts`` from a distribution; 0 for an all-zero row."""
    row_totals = counts.sum(axis=1, keepdims=True)
    observed_probs = np.where(
        row_totals > 0, counts / np.maximum(row_totals, 1), reference_probs
    )
    divergence = (
        _entropy((observed_probs + reference_probs) / 2)
        - (_entropy(observed_probs) + _entropy(np.array(reference_probs))) / 2
    )
    return np.sqrt(np.clip(divergence, 0.0, 1.0))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1.0))).sum(axis=-1)


def _compute_base_counts(column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts(column)
    data = texts.data
    in_word = ~is_whitespace(texts.data)
    words = texts.words(in_word)
    text_indices = get_text_indices(words)
    repeat_starts = np.flatnonzero(
        count_ngrams(factorize_words_per_text(data, words), text_indices, 3) > 1
    )
    is_char_start = data >> 6 != 0b10
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.add.reduceat(
            in_word & is_char_start, texts.offsets[:-1], dtype=np.int64
        ),
        "n_symbols": np.add.reduceat(
            _IS_SYMBOL[data], texts.offsets[:-1], dtype=np.int64
        ),
        "n_dup_lines": _count_repeated_lines(texts, words),
        "n_repeat_words": np.bincount(
            text_indices[
                ranges_to_mask(len(text_indices), repeat_starts, repeat_starts + 3)
            ],
            minlength=len(column),
        ),
    }


def _count_repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(texts.data != ord("\n"))
    is_counted = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    _, first_occurrences = np.unique(
        factorize_words_per_text(texts.data, lines), return_index=True
    )
    is_counted[first_occurrences] = False
    return np.bincount(
        get_text_indices(lines)[is_counted], minlength=len(lines.offsets) - 1
    )


def _find_base_rule_violations(
    counts: dict[str, np.ndarray], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    n_words = counts["n_words"]
    return (
        n_words < rules.min_words,
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words,
    )


class _Histograms:
    """Histograms for a batch of texts. ``classes`` has one row per text; ``terms`` indexes the shared ``vocabulary``."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("")
        code_points = np.frombuffer(
            "".join(column.to_pylist()).encode("utf-32-le"), np.int32
        )
        class_lookup = np.bincount(code_points)
        unique_code_points = np.flatnonzero(class_lookup)
        class_lookup[unique_code_points] = [
            CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
            for code_point in unique_code_points.tolist()
        ]
        text_indices = np.repeat(
            np.arange(len(column)), pc.utf8_length(column).to_numpy()
        )
        self.classes = _bincount_by_text(
            text_indices, class_lookup[code_points], len(column), len(CHARACTER_CLASSES)
        )

        lowercased = Texts(pc.utf8_lower(column))
        terms = lowercased.words(
            (lowercased.data - ord("a") < 26) | (lowercased.data >= 0x80)
        )
        encoded = pc.dictionary_encode(extract_word_bytes(lowercased.data, terms))
        self.vocabulary = encoded.dictionary.view(pa.string())
        self.terms = encoded.indices.to_numpy()
        self.owners = get_text_indices(terms)

    def of_terms(self, common_terms: Sequence[str]) -> np.ndarray:
        """Return per-text counts of each common term, with a final bin for all other terms."""
        bins = (
            pc.index_in(self.vocabulary, pa.array(common_terms, pa.string()))
            .fill_null(len(common_terms))
            .to_numpy()
        )
        return _bincount_by_text(
            self.owners, bins[self.terms], len(self.classes), len(common_terms) + 1
        )

    def buckets(self) -> np.ndarray:
        """Return the hash bucket of each vocabulary term. Buckets are consistent across tasks."""
        texts = Texts(self.vocabulary)
        return (
            hash_ranges(texts.data, texts.offsets[:-1], texts.offsets[1:])
            % _TERM_BUCKETS
        ).astype(np.int64)


def _classify_character(character: str) -> str:
    if character.isspace():
        return "line break" if character == "\n" else "space"
    if character.isupper():
        return "capital"
    if character in _MARKUP_CHARS:
        return "symbol"
    return _CLASS_OF_CATEGORY.get(unicodedata.category(character)[0], "unprintable")


def _bincount_by_text(
    text_indices: np.ndarray, bins: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def _compare_to_references(
    histograms: _Histograms,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> tuple[dict, dict]:
    """Return each text's nearest reference and both distances to it, plus flags for distances over the threshold."""
    n_texts = len(histograms.classes)
    nearest = np.full(n_texts, -1)
    distances = np.full((2, n_texts), np.inf)
    n_bins = np.ones((2, n_texts))
    for index, reference in enumerate(references):
        char_distances = jensen_shannon_distance(
            histograms.classes, reference.class_shares
        )
        word_distances = jensen_shannon_distance(
            histograms.of_terms(reference.terms), reference.term_shares
        )
        is_nearer = np.hypot(char_distances, word_distances) < np.hypot(*distances)
        nearest[is_nearer] = index
        distances[:, is_nearer] = char_distances[is_nearer], word_distances[is_nearer]
        n_bins[:, is_nearer] = [len(reference.class_shares)], [
            len(reference.term_shares)
        ]

    sample_sizes = np.stack(
        [
            histograms.classes.sum(axis=1),
            np.bincount(histograms.owners, minlength=n_texts),
        ]
    )
    has_distance = (sample_sizes > 0) & (nearest >= 0)
    # For n samples from the reference itself, 8 * ln(2) * n * divergence is approximately chi-squared.
    sampling_bias = (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    exceeds_threshold = (
        distances**2
        > np.square([[rules.max_char_distance], [rules.max_word_distance]])
        + 2 * sampling_bias
    )
    is_outlier = (
        has_distance
        & exceeds_threshold
        & (sample_sizes >= [[rules.min_chars], [rules.min_terms]])
    )
    langs = pa.array([reference.lang for reference in references], pa.string())
    metrics = {
        "reference_lang": langs.take(pa.array(nearest, mask=~has_distance[0])),
        "char_distance": pa.array(distances[0], mask=~has_distance[0]),
        "word_distance": pa.array(distances[1], mask=~has_distance[1]),
    }
    return metrics, {
        "unusual_characters": is_outlier[0],
        "unusual_words": is_outlier[1],
    }


@dataclass(frozen=True)
class _LanguageCounts:
    """Counts for one language from one pass. ``common`` is keyed by term, or by bucket id in the draft pass."""

    classes: np.ndarray
    n_terms: int
    common: dict[str, int]

    def reference(self, lang: str) -> LanguageReference:
        terms = sorted(self.common, key=lambda term: (-self.common[term], term))
        term_shares = [self.common[term] / self.n_terms for term in terms]
        class_shares = tuple((self.classes / self.classes.sum()).tolist())
        return LanguageReference(
            lang,
            class_shares,
            tuple(terms),
            (*term_shares, max(1 - sum(term_shares), 0.0)),
        )


def _count_draft(
    lang: str, chunks: Iterator[pa.Array]
) -> Iterator[tuple[str, Sequence, Sequence]]:
    class_counts = np.zeros(len(CHARACTER_CLASSES), np.int64)
    bucket_counts = np.zeros(_TERM_BUCKETS, np.int64)
    for histograms in map(_Histograms, chunks):
        class_counts += histograms.classes.sum(axis=0)
        bucket_counts += np.bincount(
            histograms.buckets()[histograms.terms], minlength=_TERM_BUCKETS
        )
    yield "class", CHARACTER_CLASSES, class_counts
    yield "total", ["seen", "counted"], [bucket_counts.sum()] * 2
    yield "term", np.flatnonzero(bucket_counts), bucket_counts[bucket_counts > 0]


def _count_typical(
    lang: str,
    chunks: Iterator[pa.Array],
    drafts: dict[str, _LanguageCounts],
    rules: QualityRules,
) -> Iterator[tuple[str, Sequence, Sequence]]:
    draft_reference = LanguageReference(
        lang, drafts[lang].classes / max(drafts[lang].classes.sum(), 1)
    )
    common_buckets = list(map(int, drafts[lang].common))
    for column in chunks:
        histograms = _Histograms(column)
        _, outlier_flags = _compare_to_references(histograms, [draft_reference], rules)
        is_typical = ~np.any(
            [
                *_find_base_rule_violations(_compute_base_counts(column), rules),
                *outlier_flags.values(),
            ],
            axis=0,
        )
        term_counts = np.bincount(
            histograms.terms[is_typical[histograms.owners]],
            minlength=len(histograms.vocabulary),
        )
        candidates = np.flatnonzero(
            np.isin(histograms.buckets(), common_buckets) & (term_counts > 0)
        )
        yield "class", CHARACTER_CLASSES, histograms.classes[is_typical].sum(axis=0)
        yield "total", ["seen", "counted"], [len(histograms.terms), term_counts.sum()]
        yield "term", histograms.vocabulary.take(candidates), term_counts[candidates]


def _aggregate_counts(
    labelled: DataFrame, count_fn: Callable, common_share: float
) -> dict[str, _LanguageCounts]:
    """Sum the (kind, names, counts) yielded by ``count_fn`` per language. Rare terms are not collected to the driver."""

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                column = batch["text"].filter(pc.equal(batch["lang"], lang))
                entries = count_fn(
                    lang, (column[chunk] for chunk in iter_text_chunks(column))
                )
                yield pa.concat_batches(
                    [_build_count_batch(lang, *entry) for entry in entries]
                )
        release_memory()

    partial_counts = labelled.mapInArrow(
        count_by_language, "lang string, kind string, name string, count long"
    )
    is_term = col("kind") == "term"
    max_summary_rows = MAX_LANGUAGES * (len(CHARACTER_CLASSES) + 2)
    with temporary_scratch(labelled.sparkSession):
        totals = materialize(
            partial_counts.groupBy("lang", "kind", "name").agg(
                F.sum("count").alias("count")
            )
        )
        summary_rows = totals.where(~is_term).take(max_summary_rows + 1)
        if len(summary_rows) > max_summary_rows:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        summaries = _group_counts_by_language(summary_rows)
        n_seen = from_json(
            lit(
                json.dumps(
                    {lang: summary["seen"] for lang, summary in summaries.items()}
                )
            ),
            "map<string, long>",
        )
        is_common = col("count") >= common_share * n_seen[col("lang")]
        common_counts = _group_counts_by_language(
            totals.where(is_term & is_common).collect()
        )
    return {
        lang: _LanguageCounts(
            np.array([summary[name] for name in CHARACTER_CLASSES]),
            summary["counted"],
            common_counts[lang],
        )
        for lang, summary in summaries.items()
    }


def _group_counts_by_language(rows: list) -> dict[str, dict[str, int]]:
    counts = defaultdict(dict)
    for lang, _, name, count in rows:
        counts[lang][name] = count
    return counts


def _build_count_batch(
    lang: str, kind: str, names: Sequence, counts: Sequence
) -> pa.RecordBatch:
    labels = (pa.repeat(label, len(names)) for label in (lang, kind))
    columns = [*labels, pa.array(names).cast(pa.string()), pa.array(counts, pa.int64())]
    return pa.record_batch(columns, ["lang", "kind", "name", "count"])
