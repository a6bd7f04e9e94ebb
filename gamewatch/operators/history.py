"""Training data selection and sampling.

The latest day is held out of training, so that an exploit in progress is not learnt as normal.
Rows with a null minute belong to neither the training set nor the holdout set.
"""

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.functions.time import as_utc, in_time_range
from gamewatch.sources.scratch import materialize

HOLDOUT = timedelta(days=1)

_HASH_RANGE = 2**62


def training_cutoff(
    as_of: datetime | None = None, holdout: timedelta = HOLDOUT
) -> datetime:
    """Return ``as_of`` (default: now) minus ``holdout``, rounded up to a whole minute.

    A minute-aligned cutoff splits raw events and per-minute aggregates consistently. Filtering the
    events lets the scan skip files.
    """
    cutoff = as_utc(as_of or datetime.now(UTC)) - holdout
    minute_start = cutoff.replace(second=0, microsecond=0)
    return cutoff if cutoff == minute_start else minute_start + timedelta(minutes=1)


def training_history(
    features: DataFrame, as_of: datetime | None = None, holdout: timedelta = HOLDOUT
) -> DataFrame:
    """Return the feature rows before the holdout period."""
    return features.filter(
        in_time_range("minute_window", None, training_cutoff(as_of, holdout))
    )


def deterministic_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 42
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows, or all if there are fewer; ``keys`` must be unique.

    The rows with the lowest key hashes are selected, independent of row order or file layout.
    A hash prefilter leaves only slightly more than ``size`` rows to rank. When ``df`` is
    aggregated by ``keys``, Spark pushes that filter below the aggregation.
    """
    total_rows = df.count()
    if total_rows <= size:
        return df
    key_hash = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_RANGE))
    expected_rows = size + 6 * math.sqrt(size) + 1
    while True:
        hash_threshold = int(min(expected_rows / total_rows, 1) * _HASH_RANGE)
        candidates = materialize(df.filter(key_hash < hash_threshold))
        if candidates.count() >= size:
            return candidates.orderBy(key_hash, *keys).limit(size)
        expected_rows *= 2
