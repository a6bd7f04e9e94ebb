"""Find the small fraction of hash keys that occur in more than one text.

Deduplication generates up to one key per word, and nearly all of them are unique. One row per key
would be many times the size of the corpus, so keys are shuffled in compressed bundles and only
those shared with another text are expanded into rows.

Keys are hash-partitioned into buckets of bounded size. With more than ``FAN_OUT`` buckets, the
shuffle runs in multiple stages to keep bundles large. A hot key within one task is already known
to be shared, so one representative record goes to its bucket and the rest are spread evenly to
avoid skew.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamewatch.llm.arrays import sizes_to_offsets, runs, iter_text_slices
from gamewatch.sources.scratch import materialize

RECORDS_PER_BUCKET = 1_000_000
FAN_OUT = 1024

# A key with more records than this in one task's buffer is treated as a hot key.
_FREQUENT_KEY_THRESHOLD = 8

# Record status: matches only active records, matches any other text, or known to be shared.
_PASSIVE, _ACTIVE, _SHARED = range(3)

_BUNDLE_SCHEMA = "lane long, records long, bundle binary"


class Records(NamedTuple):
    """Hash keys with their payload fields. ``passive`` records do not match each other."""

    keys: np.ndarray
    fields: Mapping[str, np.ndarray]
    passive: np.ndarray | bool = False


def find_shared_keys(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Iterable[Records]],
    fields: str,
    expected_records: int,
    records_per_bucket: int = RECORDS_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return a materialized row of ``key`` and the DDL ``fields`` per record with a shared key.

    ``fields`` must include the text's ``id``, since a key repeated within one text is not shared.
    Keys are truncated, so about 1 in 4,000 unique keys is a false positive; there are no false
    negatives. ``texts`` must be materialized so that a retried task produces the same bundles.
    """
    schema = StructType.fromDDL(f"key long, {fields}")
    field_dtypes = [
        (field.name, field.type.to_pandas_dtype()) for field in to_arrow_schema(schema)
    ]
    dtype = np.dtype([*field_dtypes, ("status", np.uint8)])
    n_buckets = max(1, -(-expected_records // records_per_bucket))
    strides = [1]
    while strides[0] * fan_out < n_buckets:
        strides.insert(0, strides[0] * fan_out)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                buffer += [
                    _pack_records(records, dtype, n_buckets)
                    for records in extract_records(batch[chunk])
                ]
                if sum(map(len, buffer)) >= records_per_bucket:
                    yield _bundle_records(
                        _concat_records(buffer, dtype), n_buckets, strides[0]
                    )
                    buffer = []
        if buffer:
            yield _bundle_records(_concat_records(buffer, dtype), n_buckets, strides[0])

    def make_rebundle_fn(stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(
            _bundle_records(_decompress_bundles(group, dtype), n_buckets, stride)
        )

    def filter_shared(group: pa.Table) -> pa.Table:
        records = _decompress_bundles(group, dtype)
        records = records.take(np.argsort(records["key"]))
        starts, sizes = runs(records["key"])
        status = np.maximum.reduceat(records["status"], starts)
        is_matched = (status == _ACTIVE) & _has_multiple_text_ids(
            records, starts, sizes
        )
        shared = records.compress(np.repeat(is_matched | (status == _SHARED), sizes))
        return pa.table({name: shared[name].copy() for name in schema.names})

    bundles = texts.mapInArrow(bundle_partition, _BUNDLE_SCHEMA)
    for stride in strides[1:]:
        bundles = bundles.groupBy("lane").applyInArrow(
            make_rebundle_fn(stride), _BUNDLE_SCHEMA
        )
    return materialize(bundles.groupBy("lane").applyInArrow(filter_shared, schema))


def _pack_records(records: Records, dtype: np.dtype, n_buckets: int) -> np.ndarray:
    """Pack records into a structured array, keyed by bucket id followed by the low 32 hash bits."""
    packed = np.empty(len(records.keys), dtype)
    packed["key"] = ((records.keys >> 32) * n_buckets >> 32 << 32) | (
        records.keys & 0xFFFFFFFF
    )
    packed["status"] = np.where(records.passive, _PASSIVE, _ACTIVE)
    for name, values in records.fields.items():
        packed[name] = values
    return packed


def _concat_records(chunks: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(dtype)


def _has_multiple_text_ids(
    records: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return whether each run of records contains more than one distinct text id."""
    id_changes = sizes_to_offsets(records["id"][1:] != records["id"][:-1])
    return id_changes[starts + sizes - 1] > id_changes[starts]


def _bundle_records(records: np.ndarray, n_buckets: int, stride: int) -> pa.RecordBatch:
    """Build a bundle per ``stride`` buckets, with a salted shuffle key (``lane``) in that range."""
    records = records.take(np.argsort(records["key"]))
    salt = zlib.crc32(records["key"][:64].tobytes())
    starts, sizes = runs(records["key"])
    is_overflow = np.repeat(
        (sizes > _FREQUENT_KEY_THRESHOLD)
        & _has_multiple_text_ids(records, starts, sizes),
        sizes,
    )
    records["status"][is_overflow] = _SHARED
    is_overflow[starts] = False
    routed = records.compress(~is_overflow)
    overflow = records.compress(is_overflow)

    shuffle_keys = (routed["key"] >> 32) // stride * stride + salt % stride
    chunks = [
        (shuffle_keys[start], routed[start : start + size])
        for start, size in zip(*runs(shuffle_keys), strict=True)
    ]
    size = max(len(records) // max(len(chunks), 256), _FREQUENT_KEY_THRESHOLD)
    for i, start in enumerate(range(0, len(overflow), size)):
        chunks.append(((salt + i) % n_buckets, overflow[start : start + size]))
    return pa.record_batch(
        {
            "lane": pa.array([shuffle_key for shuffle_key, _ in chunks], pa.int64()),
            "records": pa.array([len(chunk) for _, chunk in chunks], pa.int64()),
            "bundle": pa.array(
                [_compress_records(chunk) for _, chunk in chunks], pa.binary()
            ),
        }
    )


def _compress_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress records, since bytes at the same offset mostly repeat."""
    byte_planes = records.view(np.uint8).reshape(len(records), -1).T
    return pa.compress(np.ascontiguousarray(byte_planes), "zstd", asbytes=True)


def _decompress_bundles(bundles: pa.Table, dtype: np.dtype) -> np.ndarray:
    chunks = []
    for count, bundle in zip(
        bundles["records"].to_pylist(), bundles["bundle"].to_pylist(), strict=True
    ):
        byte_planes = np.frombuffer(
            pa.decompress(bundle, count * dtype.itemsize, "zstd"), np.uint8
        )
        chunks.append(byte_planes.reshape(-1, count).T.ravel())
    return _concat_records(chunks, dtype)
