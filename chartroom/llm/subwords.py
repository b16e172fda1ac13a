"""A fastText-style classifier: averaged embeddings of hashed subwords, followed by a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained with stochastic gradient descent on a bounded sample and applied to full texts on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from chartroom.llm.arrays import (
    list_array,
    sizes_to_offsets,
    release_memory,
    struct_array,
    sliding_byte_view,
)
from chartroom.llm.rows import balanced_sample
from chartroom.llm.texts import (
    CHUNK_BYTES,
    Texts,
    is_whitespace,
    map_texts,
    iter_text_chunks,
)

BUCKET_BITS = 17
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STEPS = 1500
_BATCH_ROWS = 32
_LEARNING_RATE = 0.5
_EXCERPT_SIZES = (8, 16, 32, 64, 128)
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained linear classifier over hashed subwords.

    ``bucket_logits`` holds each bucket's embedding, premultiplied by the output layer. Averaging and
    that layer are both linear, so this does not change predictions. The averaged logits of a text with
    n subwords are multiplied by ``sharpness * n / (n + half_length)``, a form of temperature scaling
    that lowers confidence on short texts. ``min_score`` is the minimum posterior probability required
    to accept the top label.
    """

    labels: tuple[str, ...]
    letters_only: bool
    bucket_logits: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    min_score: float = 0.65

    def classify(self, text: Column | str) -> Column:
        """Return ``struct<posteriors, n_words>``. Posteriors follow ``labels`` order and are uniform without words."""
        return map_texts(
            self._classify,
            "struct<posteriors: array<double>, n_words: long>",
            make_valid_utf8(text),
        )

    def _classify(self, column: pa.Array) -> pa.Array:
        texts, in_word = _read_texts_with_word_mask(column, self.letters_only)
        logit_sums = np.zeros((len(column), len(self.labels)))
        counts = np.zeros(len(column))
        for buckets, positions in _hash_subwords(texts.data, in_word):
            offsets = np.searchsorted(positions, texts.offsets)
            logit_sums += self._sum_logits(buckets, offsets)
            counts += np.diff(offsets)
        posteriors = _softmax(
            logit_sums * self.sharpness / (counts + self.half_length)[:, None]
        )
        return struct_array(
            posteriors=list_array(
                np.arange(len(column) + 1) * len(self.labels), posteriors.ravel()
            ),
            n_words=np.diff(texts.words(in_word).offsets),
        )

    def _sum_logits(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logit_sums = np.zeros((len(offsets) - 1, len(self.labels)))
        for start in range(0, len(buckets), CHUNK_BYTES):
            logits = self.bucket_logits.take(
                buckets[start : start + CHUNK_BYTES], axis=0
            )
            bounds = np.clip(offsets - start, 0, len(logits))
            nonempty_rows = np.flatnonzero(np.diff(bounds))
            logit_sums[nonempty_rows] += np.add.reduceat(logits, bounds[nonempty_rows])
        return logit_sums


def train_classifier(
    labelled: DataFrame, *, letters_only: bool, sample_rows: int = 8000, seed: int = 0
) -> SubwordClassifier:
    """Fit a classifier to at most ``sample_rows`` of the (text, label) rows, with equal class priors.

    ``letters_only`` makes the model ignore case, ASCII digits and ASCII punctuation. Every fifth example
    of each label is held out for temperature calibration. Rows with no label or no words are ignored;
    if no rows remain, the classifier has no labels.

    Sampled texts are not truncated, and each step draws excerpts from random positions. Training runs in
    the task that gathers the sample, so only the model is collected to the driver.
    """

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        )
        if examples := list(
            filter(len, (_to_example_batch(chunk, letters_only) for chunk in chunks))
        ):
            model = _fit(pa.concat_batches(examples), letters_only, seed)
            values = (
                list(model.labels),
                model.bucket_logits.tobytes(),
                [model.sharpness, model.half_length],
            )
            yield pa.record_batch(
                [pa.array([value]) for value in values],
                ["labels", "logits", "temperature"],
            )
        del examples
        release_memory()

    sample = balanced_sample(
        labelled.withColumn("label", col("label").cast("string")), sample_rows
    )
    coalesced = sample.select("label", make_valid_utf8("text").alias("text")).coalesce(
        1
    )
    model_rows = coalesced.mapInArrow(
        fit_sample, "labels array<string>, logits binary, temperature array<double>"
    ).collect()
    if not model_rows:
        return SubwordClassifier(
            (), letters_only, np.zeros((1 << BUCKET_BITS, 0), np.float32)
        )
    labels, logits, temperature = model_rows[0]
    bucket_logits = np.frombuffer(logits, np.float32).reshape(
        1 << BUCKET_BITS, len(labels)
    )
    return SubwordClassifier(tuple(labels), letters_only, bucket_logits, *temperature)


def _fit(sample: pa.RecordBatch, letters_only: bool, seed: int) -> SubwordClassifier:
    labels, classes = np.unique(
        sample["label"].to_numpy(zero_copy_only=False), return_inverse=True
    )
    word_bytes = sample["words"]
    examples = _TrainingExamples(
        word_bytes.flatten().to_numpy(),
        sizes_to_offsets(word_bytes.value_lengths().to_numpy()),
        classes,
    )
    rows_by_class = [
        np.flatnonzero(classes == class_id) for class_id in range(len(labels))
    ]
    holdout_rows = np.concatenate(
        [rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE] for rows in rows_by_class]
    )
    rng = np.random.default_rng(seed)
    logits = _run_minibatch_sgd(
        examples, [np.setdiff1d(rows, holdout_rows) for rows in rows_by_class], rng
    )
    model = SubwordClassifier(tuple(labels), letters_only, logits)
    return (
        _calibrate_temperature(model, examples, holdout_rows, rng)
        if len(holdout_rows)
        else model
    )


@dataclass(frozen=True)
class _TrainingExamples:
    """Training texts concatenated into one byte array, with a single space after each word."""

    data: np.ndarray
    offsets: np.ndarray
    classes: np.ndarray

    def excerpts(
        self, rows: np.ndarray, size: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``size`` consecutive subwords from a random position in each row to simulate short texts."""
        text_starts = self.offsets[rows, None]
        lengths = self.offsets[rows + 1, None] - self.offsets[rows, None]
        # Every byte starts a subword, which needs one byte of lookbehind and a few of lookahead.
        width = size + max(SUBWORD_BYTES)
        data = self.data[
            text_starts + (rng.integers(lengths) + np.arange(width)) % lengths
        ].ravel()
        buckets, positions = map(
            np.concatenate, zip(*_hash_subwords(data, data != ord(" ")))
        )
        order = np.argsort(positions, kind="stable")
        starts = np.searchsorted(positions[order], np.arange(len(rows)) * width + 1)
        return buckets[order[starts[:, None] + np.arange(size)]]


def _run_minibatch_sgd(
    examples: _TrainingExamples,
    rows_by_class: list[np.ndarray],
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize cross-entropy on short excerpts using minibatch SGD with linear learning rate decay."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, len(rows_by_class))
    ).astype(np.float32)
    train_rows = np.concatenate(rows_by_class)
    class_offsets = sizes_to_offsets([len(rows) for rows in rows_by_class])
    for step in range(_STEPS):
        classes = rng.integers(len(rows_by_class), size=_BATCH_ROWS)
        size = _EXCERPT_SIZES[step % len(_EXCERPT_SIZES)]
        buckets = examples.excerpts(
            train_rows[
                rng.integers(class_offsets[classes], class_offsets[classes + 1])
            ],
            size,
            rng,
        )
        hidden = embeddings[buckets].mean(axis=1)
        errors = _softmax(hidden @ output_weights)
        errors[np.arange(_BATCH_ROWS), classes] -= 1
        errors *= _LEARNING_RATE * (1 - step / _STEPS)
        flat_indices = buckets[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        np.subtract.at(
            embeddings.ravel(),
            flat_indices.ravel(),
            np.repeat(errors @ output_weights.T / size, size, axis=0).ravel(),
        )
        output_weights -= hidden.T @ errors / _BATCH_ROWS
    return embeddings @ output_weights


def _calibrate_temperature(
    model: SubwordClassifier,
    examples: _TrainingExamples,
    rows: np.ndarray,
    rng: np.random.Generator,
) -> SubwordClassifier:
    """Grid-search the temperature parameters to minimize log loss on held-out excerpts of all sizes."""
    logit_sums = np.concatenate(
        [
            model.bucket_logits[examples.excerpts(rows, size, rng)].sum(axis=1)
            for size in _EXCERPT_SIZES
        ]
    )
    counts = np.repeat(_EXCERPT_SIZES, len(rows))[:, None]
    target_indices = np.arange(len(logit_sums)), np.tile(
        examples.classes[rows], len(_EXCERPT_SIZES)
    )

    def loss(temperature: tuple[float, float]) -> float:
        sharpness, half_length = temperature
        return -np.log(
            _softmax(logit_sums * sharpness / (counts + half_length))[target_indices]
            + 1e-3
        ).mean()

    sharpness, half_length = min(
        ((2 ** (a / 2), 2.0**b) for a in range(-4, 9) for b in range(10)), key=loss
    )
    return replace(model, sharpness=sharpness, half_length=half_length)


def _to_example_batch(batch: pa.RecordBatch, letters_only: bool) -> pa.RecordBatch:
    """Convert a batch to ``label`` and ``words`` columns, dropping rows with no words."""
    texts, in_word = _read_texts_with_word_mask(batch["text"], letters_only)
    byte_positions = np.flatnonzero(in_word | np.roll(in_word, 1))
    offsets = np.searchsorted(byte_positions, texts.offsets)
    words = list_array(offsets, np.where(in_word, texts.data, ord(" "))[byte_positions])
    return pa.record_batch([batch["label"], words], ["label", "words"]).filter(
        np.diff(offsets) > 0
    )


def _read_texts_with_word_mask(
    column: pa.Array, letters_only: bool
) -> tuple[Texts, np.ndarray]:
    """Return the texts and a boolean mask of the bytes that belong to words."""
    texts = Texts(pc.utf8_lower(column) if letters_only else column)
    data = texts.data
    return texts, (
        (data - ord("a") < 26) | (data >= 0x80)
        if letters_only
        else ~is_whitespace(data)
    )


def _hash_subwords(
    data: np.ndarray, in_word: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and byte positions of all subwords, once per subword size.

    A subword is a byte n-gram of a word padded with one zero byte on each side.
    """
    size = len(in_word)
    padded_mask = np.concatenate([[False], in_word, np.zeros(max(SUBWORD_BYTES), bool)])
    windows = sliding_byte_view(
        np.concatenate([np.zeros(1, np.uint8), data * in_word]), "<u4"
    )[:size].copy()
    for width in SUBWORD_BYTES:
        is_subword = padded_mask[:size] | in_word
        for offset in range(1, width - 1):
            is_subword &= padded_mask[offset : offset + size]
        positions = np.flatnonzero(is_subword)
        ngrams = (
            windows.take(positions) & np.uint32((1 << 8 * width) - 1)
        ) ^ np.uint32(width << 28)
        yield (ngrams * _HASH_MULTIPLIER) >> (32 - BUCKET_BITS), positions


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
