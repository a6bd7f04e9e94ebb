"""Spark session creation and configuration, with defaults tuned for the jobs."""

import re
import tempfile
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from threading import Lock

from pyspark.sql import SparkSession

from gamewatch.errors import ConfigurationError

SESSION_SETTINGS = {
    # Results do not depend on the time zone; it only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile longer methods, so very large models run faster with split code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Model fitting runs many small queries, which would evict the scans from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression doubles the time it takes to build plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_changing_settings = Lock()
_users = Counter()
_replaced = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("gamewatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Streaming state partitions are never coalesced, and each adds overhead per micro-batch.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. A cluster's executors would each use their own disk.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="gamewatch-")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit.

    Concurrent uses of the same settings are reference-counted: only the last exit restores them.
    """
    scope_key = id(spark), frozenset(settings.items())
    with _changing_settings:
        if not _users[scope_key]:
            _replaced[scope_key] = {key: spark.conf.get(key, None) for key in settings}
            _apply_settings(spark, settings)
        _users[scope_key] += 1
    try:
        yield
    finally:
        with _changing_settings:
            _users[scope_key] -= 1
            if not _users[scope_key]:
                del _users[scope_key]
                _apply_settings(spark, _replaced.pop(scope_key))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
