"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from chartroom.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
)
from chartroom.llm.texts import iter_text_chunks
from chartroom.scaling.parallelism import coalesce_input_splits

_PIECE_COLUMNS = "start long, length long, doc_tokens long, ids binary"
_BYTES_PER_CHUNK = 4 << 20
_BYTES_PER_CALL = 1 << 16
# Each task caches token IDs for this many words and gets enough input to amortize filling the cache.
_WORD_CACHE_SIZE = 2_000_000
_INPUT_BYTES_PER_TASK = 128 << 20


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split sequences longer than ``max_length``.

    Each output row has ``doc_id``, ``start`` (the token offset within the document), ``length``, ``doc_tokens``
    and ``ids``, packed as little-endian uint32 values. ``tokenizer_file`` is a JSON file for the
    ``tokenizers`` library; it is read on the driver and shipped in the task closure.

    A null or empty text yields only the end ID. Every row is treated as a document, even if its ID is null or
    duplicated, so a corpus can repeat a text intentionally. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_json)
            for chunk in map(
                batch.__getitem__, iter_text_chunks(batch["text"], _BYTES_PER_CHUNK)
            ):
                yield _split_into_pieces(
                    chunk["doc_id"], *encoder.encode(chunk["text"]), end_id, max_length
                )
        del encoder
        release_memory()

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_PIECE_COLUMNS)]
    ).toNullable()
    return coalesce_input_splits(texts, _INPUT_BYTES_PER_TASK).mapInArrow(
        tokenize, schema
    )


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, output_col: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each ``text`` as in :func:`tokenize_pieces`, or 0 if it would yield only the end ID."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_json)
            for chunk in iter_text_chunks(batch, _BYTES_PER_CHUNK):
                counts = np.diff(encoder.encode(batch[chunk])[1]).astype(np.int64)
                yield pa.array(counts + (counts > 0))
        del encoder
        release_memory()

    counts = arrow_udf(count_tokens, "long")(make_valid_utf8(coalesce("text", lit(""))))
    return coalesce_input_splits(docs, _INPUT_BYTES_PER_TASK).withColumn(
        output_col, counts
    )


class _Encoder:
    """Batch text encoder that caches token IDs per distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        # Import lazily so that operators that don't tokenize can run without the package.
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's a\tprobe,  of 12\r\nwords . "
        self._is_wordwise = self._run(pa.array([probe])).values.equals(
            self._run(pa.array(probe.split())).values
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets of each text within them."""
        if not self._is_wordwise:
            encoded = self._run(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(words.values)
        encoded = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        hits = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._run(uncached_words)])
        return self._ids.take(cache_indices)

    def _run(self, texts: pa.Array) -> pa.ListArray:
        sizes, ids = [], [np.empty(0, np.uint32)]
        for chunk in iter_text_chunks(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            sizes += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return list_array(sizes_to_offsets(sizes), np.concatenate(ids))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    end_id: int,
    max_length: int,
) -> pa.RecordBatch:
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(0, piece_counts) * max_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(terminated_ids),
    ]
    pieces = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        pieces,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
