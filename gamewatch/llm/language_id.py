"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are
interleaved with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of
the languages that contain it. The predicted language is the one with the most hits after
correcting for its filter's expected false positives.

Filters are packed eight to a byte array (a plane), sized for the filter with the most n-grams.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamewatch.errors import ModelError
from gamewatch.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    sizes_to_offsets,
    sizes_to_parent_indices,
    runs,
    iter_text_slices,
)
from gamewatch.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

MAX_LANGUAGES = 256

# Default model size limit, which also bounds the data collected and broadcast.
MAX_BYTES = 32 << 20

# Above this rate, false positives overwhelm the true hits in a sentence-length text.
MAX_FALSE_POSITIVE_RATE = 0.9

# Minimum plane size when the size limit allows; keeps the false positive rate under 5%.
SLOT_BITS = 20
_SLOTS_PER_GRAM = 8

_GRAM_LENGTHS = (2, 3, 4)

# Each of an n-gram's slot indices is a bit field of its 64-bit hash.
_HASHES = 2
_MAX_SLOT_BITS = 64 // _HASHES

# A plane is at least one 64-bit word.
_MIN_SLOT_BITS = 3

# Lookup table from a byte value to its bits, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, with ``languages[i]`` in bit ``i % 8`` of ``planes[i // 8]``."""

    languages: tuple[str, ...]
    planes: tuple[np.ndarray, ...]

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        fill_ratios = [
            _byte_counts(plane) @ _BYTE_TO_BITS / len(plane) for plane in self.planes
        ]
        return np.ravel(fill_ratios)[: len(self.languages)] ** _HASHES

    def hits(
        self, ngrams: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Count n-gram hits for each text (rows) in each language's filter (columns)."""
        slots_by_size = {
            size: [
                (ngrams >> shift).view(np.int64) & (size - 1)
                for shift in _slot_shifts(size)
            ]
            for size in set(map(len, self.planes))
        }
        counts = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce(
                [plane[slot] for slot in slots_by_size[len(plane)]]
            )
            mask_counts = np.bincount(
                (text_indices << 8) + masks, minlength=n_texts << 8
            )
            counts.append(mask_counts.reshape(n_texts, 256) @ _BYTE_TO_BITS)
        return np.hstack(counts)[:, : len(self.languages)]


@scratch_scope()
def fit_language_filters(
    labelled: DataFrame,
    min_ratio: float = 0.25,
    slot_bits: int | None = None,
    max_bytes: int = MAX_BYTES,
) -> LanguageFilters:
    """Fit filters on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_ratio`` times its maximum across languages. Without this threshold, quotations and
    mislabelled rows would eventually saturate every filter.

    Filters are sized by n-gram count within ``max_bytes``, unless ``slot_bits`` fixes their size.
    Raises ``ModelError`` if a filter is too saturated to distinguish its language from others.
    """
    if slot_bits is not None and not _MIN_SLOT_BITS <= slot_bits <= _MAX_SLOT_BITS:
        raise ValueError(
            f"slot_bits must lie between {_MIN_SLOT_BITS} and {_MAX_SLOT_BITS}"
        )
    labelled = labelled.select("lang", "text").dropna(subset="lang")
    language_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ModelError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = [name for [name] in language_rows]
    if not languages:
        return LanguageFilters((), ())
    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    counts = materialize(
        _count_ngrams(labelled.select(language_index.alias("language"), "text"))
    )
    ngrams = materialize(
        _filter_typical_ngrams(counts, min_ratio).select("language", "gram")
    )

    max_ngrams = [1] * -(-len(languages) // 8)
    for language, count in ngrams.groupBy("language").count().collect():
        max_ngrams[language // 8] = max(max_ngrams[language // 8], count)
    sizes = (
        [1 << slot_bits] * len(max_ngrams)
        if slot_bits
        else _plane_sizes(max_ngrams, max_bytes)
    )
    if sum(sizes) > max_bytes:
        raise ValueError(
            f"the filters take {sum(sizes)} bytes, which is more than max_bytes"
        )

    words = _build_bloom_words(ngrams, sizes).toArrow()
    slots = np.zeros(sum(sizes), np.uint8)
    slots.view("<i8")[words["place"].to_numpy()] = words["bits"].to_numpy()
    filters = LanguageFilters(
        tuple(languages), tuple(np.split(slots, sizes_to_offsets(sizes)[1:-1]))
    )
    fp_rates = filters.false_positive_rates()
    if fp_rates.max() > MAX_FALSE_POSITIVE_RATE:
        raise ModelError(
            f"the filter of {languages[fp_rates.argmax()]!r} is saturated, with {fp_rates.max():.1%} of "
            f"false positives; raise {'slot_bits' if slot_bits else 'max_bytes'}"
        )
    return filters


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's share (0 to 1) of all corrected hits.

    Each prediction uses only the row's ``text``, and existing output columns are overwritten.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically.
    """
    languages = filters.languages
    broadcast_planes = docs.sparkSession.sparkContext.broadcast(filters.planes)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageFilters(languages, broadcast_planes.value)
        letters = _letter_table()
        fp_rates = model.false_positive_rates()
        for texts in batches:
            predictions = [
                _predict(texts[rows], model, fp_rates, letters)
                for rows in iter_text_slices(texts)
            ]
            yield pa.concat_arrays(predictions)

    prediction = F.col("lang_pred")
    return docs.withColumn("lang_pred", predict("text")).withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _predict(
    texts: pa.Array, filters: LanguageFilters, fp_rates: np.ndarray, letters: np.ndarray
) -> pa.Array:
    labels = pa.array([*filters.languages, UNDETERMINED])
    label_indices = np.zeros(len(texts), int)
    scores = np.zeros(len(texts))
    if filters.languages:
        ngrams, text_indices = _hash_ngrams(texts, letters)
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        excess = (
            filters.hits(ngrams, text_indices, len(texts))
            - ngram_counts[:, None] * fp_rates
        )
        true_hits = np.maximum(excess, 0) / np.maximum(1 - fp_rates, 1e-9)
        label_indices = np.where(
            ngram_counts > 0, true_hits.argmax(axis=1), len(filters.languages)
        )
        scores = true_hits.max(axis=1) / np.maximum(true_hits.sum(axis=1), 1e-9)
    return pa.StructArray.from_arrays(
        [labels.take(label_indices), scores], ["lang_pred", "score"]
    )


def _letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def _hash_ngrams(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every n-gram that contains a letter.

    Texts are lowercased, and non-letters are treated as spaces.
    """
    padding = " " * (max(_GRAM_LENGTHS) - 1)
    padded = [
        padding + text + padding
        for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
    ]
    symbols = letters[np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")]
    text_indices = sizes_to_parent_indices(np.array([len(text) for text in padded]))
    rolling_hash = symbols * GOLDEN_GAMMA
    hashes = []
    hash_text_indices = []
    for length in range(2, max(_GRAM_LENGTHS) + 1):
        rolling_hash = rolling_hash[:-1]
        rolling_hash ^= rolling_hash >> 29
        rolling_hash += symbols[length - 1 :] * np.uint32(2 * length - 1)
        rolling_hash *= GOLDEN_GAMMA
        if length in _GRAM_LENGTHS:
            # Non-letters map to 0 and every step preserves 0, so letterless n-grams hash to 0.
            has_letter = rolling_hash != 0
            hashes.append(rolling_hash[has_letter])
            hash_text_indices.append(text_indices[: len(rolling_hash)][has_letter])
    return np.concatenate(hashes), np.concatenate(hash_text_indices)


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_table()
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for rows in iter_text_slices(texts):
                    ngrams = np.sort(_hash_ngrams(texts[rows], letters)[0]).view(
                        np.int64
                    )
                    starts, counts = runs(ngrams)
                    columns = [pa.repeat(language, len(starts)), ngrams[starts], counts]
                    yield pa.record_batch(columns, ["language", "gram", "uses"])

    partial_counts = labelled.mapInArrow(
        count_partition, "language long, gram long, uses long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))


def _filter_typical_ngrams(counts: DataFrame, min_ratio: float) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("uses").alias("all_uses"))
    frequency = F.col("uses") / F.col("all_uses")
    is_typical = frequency >= min_ratio * F.max(frequency).over(
        Window.partitionBy("gram")
    )
    counts_with_totals = counts.join(F.broadcast(totals), "language")
    return counts_with_totals.withColumn("is_typical", is_typical).filter("is_typical")


def _plane_sizes(max_ngrams: list[int], max_bytes: int) -> list[int]:
    """Compute each plane's slot count from the n-gram count of its largest filter.

    To fit within ``max_bytes``, planes with the most slots per n-gram are halved first.
    """
    target_bits = np.ceil(np.log2(np.multiply(max_ngrams, _SLOTS_PER_GRAM))).astype(
        np.int64
    )
    sizes = 1 << target_bits.clip(SLOT_BITS, _MAX_SLOT_BITS)
    while sizes.sum() > max_bytes and (can_shrink := sizes > 1 << _MIN_SLOT_BITS).any():
        sizes[np.argmax(can_shrink * sizes / max_ngrams)] //= 2
    return sizes.tolist()


def _slot_shifts(size: int) -> list[int]:
    """Return the bit offsets of the hash fields that index a plane of ``size`` slots."""
    return [64 - field * (size.bit_length() - 1) for field in range(1, _HASHES + 1)]


def _byte_counts(plane: np.ndarray) -> np.ndarray:
    """Count each byte value, in slices to limit memory since NumPy widens bytes to 64 bits."""
    starts = range(0, len(plane), SLICE_BYTES)
    return sum(
        np.bincount(plane[start : start + SLICE_BYTES], minlength=256)
        for start in starts
    )


def _build_bloom_words(ngrams: DataFrame, sizes: list[int]) -> DataFrame:
    """Return the index (``place``) and ``bits`` of each nonzero word in the concatenated planes."""
    language = F.col("language")
    plane = F.shiftright(language, 3).cast("int")
    shifts = [
        F.lit(list(by_plane))[plane] for by_plane in zip(*map(_slot_shifts, sizes))
    ]
    fields = [F.call_function("shiftright", F.col("gram"), shift) for shift in shifts]
    slots = [field.bitwiseAND(F.lit(sizes)[plane] - 1) for field in fields]
    byte_offset = F.lit(sizes_to_offsets(sizes).tolist())[plane] + F.col("slot")
    bits = ngrams.select(language, F.explode(F.array(*slots)).alias("slot")).select(
        (byte_offset * 8 + language % 8).alias("bit")
    )
    bitmask = F.expr("shiftleft(1L, int(bit % 64))")
    return bits.groupBy(F.shiftright("bit", 6).alias("place")).agg(
        F.bit_or(bitmask).alias("bits")
    )
