"""Word tokenization and shingling with 64-bit hashes.

Words are delimited by ASCII whitespace. Only A-Z are lowercased.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gamewatch.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    to_byte_buffer,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class HashLists(NamedTuple):
    """One list of hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in the output of ``to_byte_buffer``."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Lowercase and hash each word located by ``word_spans``."""
    lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    return hash_spans(lowercased, starts, ends - starts)


def hash_text_words(texts: pa.Array) -> HashLists:
    """Return the word hashes of each text, preserving word order."""
    data, offsets = to_byte_buffer(texts)
    starts, ends = word_spans(data, offsets)
    return HashLists(word_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)


def shingle_sets(text_words: HashLists, width: int) -> HashLists:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """
    word_counts = text_words.sizes
    # Zero-pad each text so that shingles cannot cross text boundaries.
    padded_starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[concat_ranges(padded_starts[:-1], word_counts)] = text_words.hashes
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hashes = rolling_hashes(padded, width)[
        concat_ranges(padded_starts[:-1], shingle_counts)
    ]

    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return HashLists(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )
