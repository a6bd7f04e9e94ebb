"""Tokenization of texts into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gamewatch.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    to_byte_buffer,
    iter_text_slices,
)

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Each distinct word is looked up once per slice, so larger slices need fewer lookups overall.
_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 16 << 20
_BYTES_PER_CALL = 4096

# Byte-level tokenizers never merge these characters with a preceding letter.
_PUNCTUATION = ".,;:!?"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). Only a document's first piece can be shorter than ``max_tokens``.
    ``tokenizer_json`` is a tokenizer serialized as JSON by the ``tokenizers`` library.

    Each row is a separate document, even if it is a duplicate or its id is null. A null or empty
    text produces one piece containing only ``end_id``. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    token_bytes = _token_bytes(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, and each extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _Encoder(broadcast_tokenizer.value, token_bytes)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice].fill_null(""))
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id, or None if words cannot be tokenized independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or not all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            set(token["content"]) & set(f" {_PUNCTUATION}") for token in added_tokens
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.uint16)


class _Encoder:
    """Encodes texts, using a much faster per-word cache when ``token_bytes`` is provided."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None) -> None:
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_word_boundary(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(data, boundaries).dictionary_encode()
        id_bytes, id_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        # Build the hash table from the input words and probe it with the much larger cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(cache_misses))]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words where tokens cannot merge, encode, and split the ids by byte length."""
        data, offsets = to_byte_buffer(words)
        inner_offsets = offsets[1:-1]
        should_split = ~_is_word_boundary(data)[inner_offsets - 1] | (
            np.diff(offsets[:-1] // _BYTES_PER_CALL) > 0
        )
        ids, _ = self._encode_each(
            _to_string_array(data, np.r_[0, inner_offsets[should_split], len(data)])
        )
        return _serialize_token_ids(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for text in texts.to_pylist():
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that no token can span."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Visible ASCII and the trailing bytes of two-byte characters from U+00C0 up are not whitespace.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_punctuation = np.logical_or.reduce(
        [data[1:] == byte for byte in _PUNCTUATION.encode()]
    )
    return is_visible[:-1] & (data[1:] == 0x20) | is_letter[:-1] & is_punctuation


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(data, offsets).view(pa.large_string())


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = sizes_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _serialize_token_ids(ids, sizes_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )


def _serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids, offsets * ID_TYPE.itemsize)
