"""Locality-sensitive text fingerprints based on TLSH (Oliver, Cheng and Chen, 2013).

Byte triplets from a five-byte sliding window are hashed into buckets. A fingerprint encodes the
quartile of each bucket's count, the quartile ratios and the log-scaled text length. A small edit
changes the quartile of only a few buckets, so similar texts have similar fingerprints.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gamewatch.llm.arrays import SLICE_BYTES, mix64, to_byte_buffer, iter_text_slices

BUCKETS = 256

# Distances are capped at this value. Unrelated texts of equal length score about 420.
MAX_DISTANCE = 512

_WINDOW = 5
_HEADER_BYTES = 3
_DIGEST_BYTES = _HEADER_BYTES + BUCKETS // 4
_LENGTH_STEP = 1.25
_RATIO_STEPS = 15

# Distance penalty for a bucket that differs by 0, 1, 2 or 3 quartiles.
_BUCKET_PENALTIES = np.array([0, 1, 2, 6], np.uint8)

# Distance penalty per step beyond the first when lengths or quartile ratios differ.
_HEADER_PENALTY = 12

# Bit offsets of the four buckets packed into each fingerprint byte.
_SHIFTS = np.array([6, 4, 2, 0], np.uint8)


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a whole text of any length as 134 hexadecimal digits.

    The result depends only on the text, so identical texts have identical fingerprints. Null is
    treated as an empty string.
    """

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        batches = [
            _encode(*_bucket_counts(texts[row_slice]))
            for row_slice in iter_text_slices(texts)
        ]
        return pa.array(
            [row.tobytes().hex() for batch in batches for row in batch], pa.string()
        )

    return digest(text)


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint distance, from 0 to ``MAX_DISTANCE``, or null if either is null."""

    @F.arrow_udf("int")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        (left_header, left_body), (right_header, right_body) = _decode(
            left_digests
        ), _decode(right_digests)
        steps = np.abs(left_header - right_header)
        header_distance = np.where(
            steps <= 1, steps, (steps - 1) * _HEADER_PENALTY
        ).sum(axis=1)
        body_distance = _BUCKET_PENALTIES[np.abs(left_body - right_body)].sum(
            axis=1, dtype=int
        )
        is_null = np.array(left_digests.is_null()) | np.array(right_digests.is_null())
        return pa.array(
            np.minimum(header_distance + body_distance, MAX_DISTANCE),
            pa.int32(),
            mask=is_null,
        )

    return compare(left, right)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint similarity, from 0 to 1 (identical), or null if either is null."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _bucket_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's triplet count per bucket and its length in bytes.

    Each byte forms a triplet with every pair of the four preceding bytes. Texts are left-padded
    with zeros.
    """
    data, offsets = to_byte_buffer(texts)
    lengths, lookback = np.diff(offsets), _WINDOW - 1
    pad_positions = np.repeat(offsets[:-1], lookback)
    padded = np.insert(data, pad_positions, 0)
    # Padding is counted in an extra first row, which is dropped from the result.
    row_offsets = np.repeat(
        np.arange(1, len(texts) + 1, dtype=np.uint32) * BUCKETS, lengths
    )
    row_offsets = np.insert(row_offsets, pad_positions, 0)

    lags = list(combinations(range(1, _WINDOW), 2))
    multipliers = mix64(np.arange(len(lags))).astype(np.uint32) | 1
    counts = np.zeros((len(texts) + 1) * BUCKETS, np.int64)
    for start in range(lookback, len(padded), SLICE_BYTES):
        chunk = padded[start - lookback : start + SLICE_BYTES].astype(np.uint32)
        for (lag1, lag2), multiplier in zip(lags, multipliers, strict=True):
            bins = (
                chunk[lookback:] << 16
                | chunk[lookback - lag1 : -lag1] << 8
                | chunk[lookback - lag2 : -lag2]
            )
            bins *= multiplier
            bins ^= bins >> 15
            bins *= multiplier
            bins //= 2**32 // BUCKETS
            bins += row_offsets[start : start + SLICE_BYTES]
            counts += np.bincount(bins, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)[1:], lengths


def _encode(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    quartiles = np.sort(counts, axis=1)[
        :, [BUCKETS * quarter // 4 - 1 for quarter in (1, 2, 3)]
    ]
    quartile_codes = (counts[:, None, :] > quartiles[:, :, None]).sum(
        axis=1, dtype=np.uint8
    )
    body = np.bitwise_or.reduce(
        quartile_codes.reshape(len(counts), -1, 4) << _SHIFTS, axis=2
    )
    ratios = quartiles[:, :2] * _RATIO_STEPS // np.maximum(quartiles[:, 2:], 1)
    length_codes = np.log1p(lengths) // np.log(_LENGTH_STEP)
    return np.column_stack([length_codes, ratios, body]).astype(np.uint8)


def _decode(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode fingerprints into their headers and per-bucket quartile codes."""
    hex_digits = "".join(fingerprints.fill_null("00" * _DIGEST_BYTES).to_pylist())
    rows = np.frombuffer(bytes.fromhex(hex_digits), np.uint8).reshape(
        len(fingerprints), _DIGEST_BYTES
    )
    quartile_codes = rows[:, _HEADER_BYTES:, None] >> _SHIFTS & 3
    return rows[:, :_HEADER_BYTES].astype(int), quartile_codes.reshape(
        -1, BUCKETS
    ).view(np.int8)
