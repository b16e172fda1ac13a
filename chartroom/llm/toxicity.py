"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on token-level tags. When only document-level labels are available,
:func:`infer_spans_from_labels` infers the tags as latent variables.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartroom.llm import arrays
from chartroom.llm.crf import LinearChainCRF, fit_crf, infer_latent_tag_marginals
from chartroom.llm.rows import balanced_sample, with_fields
from chartroom.llm.texts import Texts, hash_ranges, map_texts, iter_text_chunks
from chartroom.scaling.parallelism import repartition_small_input
from chartroom.scaling.scratch import materialize

logger = logging.getLogger(__name__)

FEATURE_BITS = 20
WINDOW_TOKENS = 32
STEM_BYTES = 6

_NUM_MINHASHES = 3
_SPANS_TYPE = "array<struct<start: long, end: long, score: double>>"
# ASCII letters and digits, plus all non-ASCII bytes.
_IS_TOKEN_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def score_toxicity(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Add ``score``, the maximum toxicity probability over the tokens of ``text``, and ``toxic_spans``.

    A span is a run of tokens with probability at least 0.5, reported as code point offsets with its
    maximum probability. Using the maximum prevents long, harmless texts from accumulating a high score.
    Texts are tagged in full, and no shuffle is needed.

    Null texts and texts without tokens score 0. In scripts without spaces, each clause is one token. Null IDs and
    duplicate rows are processed normally, empty input gives empty output, and existing columns with the output
    names are overwritten.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        tokens = _Tokens(texts)
        marginals = tagger.marginals(tokens.features(), tokens.is_first)
        scores = np.zeros(len(texts))
        scores[np.diff(tokens.offsets) > 0] = np.maximum.reduceat(
            marginals, np.flatnonzero(tokens.is_first)
        )
        return arrays.struct_array(score=scores, toxic_spans=tokens.spans(marginals))

    return with_fields(
        docs,
        map_texts(
            score_texts, f"struct<score: double, toxic_spans: {_SPANS_TYPE}>", "text"
        ),
    )


def train_tagger(
    tagged_docs: DataFrame, *, sample_windows: int = 16_000
) -> LinearChainCRF:
    """Train the CRF on rows of ``text`` and ``toxic_spans``, given as (start, end) code point offsets.

    Samples at most ``sample_windows`` 32-token windows, half of them containing a toxic token if enough exist.
    Null spans are treated as empty. With no toxic tokens, logs a warning and returns a model that tags nothing.
    """
    span_bounds = (
        col("toxic_spans")[field].cast("array<long>").alias(field)
        for field in ("start", "end")
    )
    inputs = tagged_docs.select("text", *span_bounds)
    windows = materialize(
        inputs.mapInArrow(
            _split_into_windows,
            "draw long, features binary, tags binary, is_toxic boolean",
        )
    )
    toxic, non_toxic = (
        windows.where(col("is_toxic") == label)
        .orderBy("draw")
        .limit(sample_windows // 2)
        for label in (True, False)
    )
    sample = toxic.union(non_toxic).toArrow()
    features, tags = (sample[name].to_pylist() for name in ("features", "tags"))
    all_tags = np.frombuffer(b"".join(tags), np.int8)
    if not all_tags.any():
        logger.warning(
            "there is no toxic token to learn from, so nothing will be tagged"
        )
    all_features = (
        np.frombuffer(b"".join(features), np.int32)
        .reshape(len(all_tags), _Tokens.N_FEATURES)
        .T
    )
    return fit_crf(
        all_features,
        all_tags,
        np.array([len(window) for window in tags], np.int64),
        1 << FEATURE_BITS,
    )


def infer_spans_from_labels(
    labelled_docs: DataFrame, *, sample_rows: int = 4000, min_marginal: float = 0.4
) -> DataFrame:
    """Infer (text, toxic_spans) for a sample of at most ``sample_rows`` (text, toxic) rows, without truncating texts.

    Assumes that non-toxic texts have no toxic tokens and toxic texts have at least one. Fits a CRF on word, stem and
    bigram features, then tags the tokens in toxic texts whose marginal is at least ``min_marginal``. Any feature shared
    by two toxic texts can be learned, so even a few labels give some signal. Drops duplicates and rows with nulls.
    """

    def tag_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ]:
            yield from _infer_spans(chunks, min_marginal)
        arrays.release_memory()

    examples = labelled_docs.select(
        "text", (col("toxic").cast("int") != 0).alias("label")
    )
    sample = balanced_sample(examples, sample_rows).coalesce(1)
    return repartition_small_input(
        materialize(
            sample.mapInArrow(tag_sample, f"text string, toxic_spans {_SPANS_TYPE}")
        )
    )


class _Tokens:
    """Alphanumeric tokens for a batch of texts, with ASCII letters lowercased."""

    N_FEATURES = 8

    def __init__(self, texts: pa.Array):
        self._texts = Texts(texts)
        self._lowered = self._texts.lower_ascii()
        token_mask = _IS_TOKEN_BYTE[self._lowered]
        token_mask[_multibyte_punctuation_mask(self._lowered)] = False
        self._starts, self._ends, self.offsets = self._texts.words(token_mask)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.is_first = arrays.run_start_mask(self.owners)
        self.hashes = arrays.mix(hash_ranges(self._lowered, self._starts, self._ends))

    def phrases(self) -> np.ndarray:
        """Return the hashes of each token's word, stem, and left and right bigrams."""
        stems = hash_ranges(
            self._lowered,
            self._starts,
            np.minimum(self._ends, self._starts + STEM_BYTES),
        )
        prev_hashes, next_hashes = self._neighbours()
        bigrams = (
            prev_hashes * arrays.GOLDEN_RATIO_64 + self.hashes,
            self.hashes * arrays.GOLDEN_RATIO_64 + next_hashes,
        )
        return np.stack([self.hashes, stems, *map(arrays.mix, bigrams)])

    def features(self) -> np.ndarray:
        """Return hash buckets for each token's phrases and neighbours. The word gets three to tolerate a collision."""
        prev_hashes, next_hashes = self._neighbours()
        extra_word_hashes = (self.hashes >> i * FEATURE_BITS for i in (1, 2))
        hashes = [
            *self.phrases(),
            *extra_word_hashes,
            arrays.mix(prev_hashes + 1),
            arrays.mix(next_hashes + 2),
        ]
        return (
            np.stack([feature.astype(np.int32) for feature in hashes])
            & (1 << FEATURE_BITS) - 1
        )

    def spans(self, scores: np.ndarray, threshold: float = 0.5) -> pa.Array:
        """Return each text's spans of consecutive tokens scoring at least ``threshold``."""
        toxic_indices = np.flatnonzero(scores >= threshold)
        run_starts = np.flatnonzero(
            arrays.run_start_mask(toxic_indices - np.arange(len(toxic_indices)))
            | self.is_first[toxic_indices]
        )
        first_tokens = toxic_indices[run_starts]
        last_tokens = np.maximum.reduceat(toxic_indices, run_starts)
        text_starts = self._characters(self._texts.offsets[self.owners[first_tokens]])
        spans = arrays.struct_array(
            start=self._characters(self._starts[first_tokens]) - text_starts,
            end=self._characters(self._ends[last_tokens]) - text_starts,
            score=np.maximum.reduceat(scores[toxic_indices], run_starts),
        )
        return arrays.list_array(np.searchsorted(first_tokens, self.offsets), spans)

    def overlap(self, starts: pa.ListArray, ends: pa.ListArray) -> np.ndarray:
        """Return 1 for each token that overlaps a span in its text, and 0 otherwise."""
        text_indices = np.repeat(
            np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy()
        )
        text_starts, text_ends = (
            self._characters(self._texts.offsets[text_indices + shift])
            for shift in (0, 1)
        )
        starts, ends = (
            np.clip(
                text_starts + bound.flatten().fill_null(0).to_numpy(),
                text_starts,
                text_ends,
            )
            for bound in (starts, ends)
        )
        first_tokens = np.searchsorted(self._characters(self._ends), starts, "right")
        counts = np.searchsorted(self._characters(self._starts), ends) - first_tokens
        tags = np.zeros(len(self.owners), np.int8)
        tags[arrays.concat_ranges(first_tokens, np.where(ends > starts, counts, 0))] = 1
        return tags

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        return np.roll(self.hashes, 1) * ~self.is_first, np.roll(
            self.hashes * ~self.is_first, -1
        )

    def _characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self._lowered >> 6 == 0b10), byte_offsets
        )


def _multibyte_punctuation_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask for spaces and punctuation: U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F."""
    lead_indices = np.flatnonzero(data >= 0xC2)
    lead = data[lead_indices]
    second = data[lead_indices + 1]
    is_punct = (
        (lead == 0xC2)
        | ((lead == 0xE2) & (second <= 0x81))
        | ((lead == 0xE3) & (second == 0x80))
    )
    return np.minimum(
        arrays.concat_ranges(
            lead_indices[is_punct], np.where(lead[is_punct] == 0xC2, 2, 3)
        ),
        len(data) - 1,
    )


def _split_into_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in map(batch.__getitem__, iter_text_chunks(batch["text"])):
            tokens = _Tokens(chunk["text"])
            features, tags = tokens.features().T, tokens.overlap(
                chunk["start"], chunk["end"]
            )
            window_starts = np.flatnonzero(
                arrays.concat_ranges(0, np.diff(tokens.offsets)) % WINDOW_TOKENS == 0
            )
            windows = list(map(slice, window_starts, [*window_starts[1:], len(tags)]))
            yield pa.record_batch(
                {
                    "draw": arrays.mix(
                        np.add.reduceat(tokens.hashes, window_starts)
                    ).view(np.int64),
                    "features": pa.array(
                        [features[window].tobytes() for window in windows], pa.binary()
                    ),
                    "tags": pa.array(
                        [tags[window].tobytes() for window in windows], pa.binary()
                    ),
                    "is_toxic": np.maximum.reduceat(tags, window_starts) > 0,
                }
            )


def _infer_spans(
    chunks: list[pa.RecordBatch], min_marginal: float
) -> Iterator[pa.RecordBatch]:
    tokenized = [_Tokens(chunk["text"]) for chunk in chunks]
    labels = np.concatenate(
        [chunk["label"].to_numpy(zero_copy_only=False) for chunk in chunks]
    )
    text_indices = np.repeat(
        np.arange(len(labels)),
        np.concatenate([np.diff(tokens.offsets) for tokens in tokenized]),
    )
    phrases = np.hstack([tokens.phrases() for tokens in tokenized])
    shared_phrases = _find_shared_phrases(
        phrases[:, labels[text_indices]], text_indices[labels[text_indices]]
    )
    features = (
        pc.index_in(phrases.ravel(), shared_phrases)
        .fill_null(-1)
        .to_numpy()
        .reshape(phrases.shape)
        + 1
    )
    is_shared = features[-1] > 0
    sample_weights = _compute_sample_weights(
        phrases[-1, is_shared], text_indices[is_shared], labels
    )
    marginals = (
        infer_latent_tag_marginals(features, text_indices, labels, sample_weights)
        * labels[text_indices]
    )
    for chunk, tokens, start in zip(
        chunks, tokenized, arrays.sizes_to_offsets([len(t.owners) for t in tokenized])
    ):
        spans = tokens.spans(
            marginals[start : start + len(tokens.owners)], min_marginal
        )
        yield pa.record_batch([chunk["text"], spans], ["text", "toxic_spans"])


def _find_shared_phrases(phrases: np.ndarray, text_indices: np.ndarray) -> pa.Array:
    """Return phrase hashes found in at least two texts. A phrase unique to one text would only overfit its label."""
    order = np.argsort(phrases.ravel())
    hashes = phrases.ravel()[order]
    phrase_text_indices = np.tile(text_indices, len(phrases))[order]
    return pc.unique(
        hashes[
            ~arrays.run_start_mask(hashes) & arrays.run_start_mask(phrase_text_indices)
        ]
    )


def _compute_sample_weights(
    bigrams: np.ndarray, text_indices: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Weight near-duplicate toxic texts by 1 / group size, grouping by MinHash signatures of shared bigrams."""
    signatures = np.zeros(len(labels), np.uint64)
    for salt in range(_NUM_MINHASHES):
        min_hashes = np.full(len(labels), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, text_indices, arrays.mix(bigrams + np.uint64(salt)))
        signatures += min_hashes
    is_candidate = labels & (np.bincount(text_indices, minlength=len(labels)) > 1)
    _, group_ids, group_sizes = np.unique(
        signatures * is_candidate, return_inverse=True, return_counts=True
    )
    return np.where(is_candidate, 1 / group_sizes[group_ids], 1.0)
