"""A Parquet table that commits each delivery (a named batch) exactly once.

A plain append is not idempotent and exposes partial writes after a crash. Here each delivery is
written to its own folder and is committed only once the manifest references that folder::

    <table>/commit=appended-9f2c41d7e05b8a36/event_day=2025-03-04/part-....parquet
    <table>/commit=000000017-5b8a36e0/event_day=2025-03-04/part-....parquet
    <table>/_manifest/000017.json

Appends appear atomically and exactly once, in a folder whose name is derived from the delivery id,
so a file stream can consume them. Upserts and compacted commits use numbered folders instead.

Files are never overwritten or deleted, so a writer can be retried after failing at any point, and
readers are unaffected. If two writers race, the second fails rather than lose the first's rows.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import reduce
from hashlib import sha256
from itertools import pairwise
from operator import or_
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamewatch.errors import SourceError
from gamewatch.functions.time import utc_date, utc_floor
from gamewatch.schema import check_schema
from gamewatch.session import temporary_settings
from gamewatch.sources.daily import rebalance_by_day
from gamewatch.sources.documents import Document
from gamewatch.sources.files import Folder, join_path
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.manifest import Commit, DeliveryId, Manifest

# Commit count that triggers compaction of the newest commits, keeping reads fast while streaming.
MAX_COMMITS = 16

# Requested minutes are merged into at most this many ranges for Parquet predicate pushdown. Spark
# also filters each row, and many more ranges would make that code too long to JIT-compile.
_TIME_RANGES = 16

_WRITE_SETTINGS = {
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task keeps one file open per day and falls back to sorting by day only above this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}

_MANIFEST = "_manifest"
_APPEND_COMMIT_PREFIX = "commit=appended-"

# The folder name under which Spark stores a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DeliveryTable:
    """A table with the declared ``columns`` plus the ``delivery_id`` that wrote each row.

    If ``key`` is set, deliveries are upserts: keys must be unique within a delivery, and the latest
    row wins. Use ``best`` to keep the row that minimises a SQL expression instead, and ``summed``
    to sum columns across a key's rows; neither requires the writer to read the current row. A key
    whose row matches the SQL predicate ``deleted_if`` is treated as deleted.

    If ``dated_by`` is set, rows are partitioned by that timestamp's UTC date, as ``day_column``, so
    that reads can be pruned to specific days and minutes. Tables that are only read by whole days
    can disable ``sorted_by_time`` for much cheaper writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType | str,
        *,
        key: Sequence[str] = (),
        best: str | None = None,
        summed: Sequence[str] = (),
        deleted_if: str | None = None,
        dated_by: str | None = None,
        day_column: str = "event_day",
        sorted_by_time: bool = True,
        max_commits: int = MAX_COMMITS,
    ) -> None:
        if key and dated_by and dated_by not in key:
            raise ValueError(
                "dated_by must be part of the key, so that no row changes its day"
            )
        self.schema = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self._spark = spark
        self._path = path
        self._root = Folder(spark, path)
        self._key = list(key)
        self._best = best
        self._summed = list(summed)
        self._deleted_if = deleted_if
        self._dated_by = dated_by
        self._day_column = day_column
        self._sorted_by_time = sorted_by_time
        self._max_commits = max_commits
        self._document = Document(spark, join_path(path, _MANIFEST))
        self._layout = {
            "columns": self.schema.toDDL(),
            "key": self._key,
            "dated_by": dated_by,
            "day_column": day_column,
        }
        merge_rules = {"best": best, "summed": self._summed, "deleted_if": deleted_if}
        self._layout |= {name: rule for name, rule in merge_rules.items() if rule}

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the delivery table at ``path``, or return None if there is none."""
        metadata = Document(spark, join_path(path, _MANIFEST)).read()
        return metadata and cls(spark, path, **metadata["layout"])

    def manifest(self) -> Manifest:
        """Load the latest manifest, checking that the stored layout matches this table's."""
        metadata = self._document.read()
        if metadata and metadata["layout"] != self._layout:
            raise SourceError(
                f"{self._path} holds another kind of table: {metadata['layout']}"
            )
        return Manifest.from_dict(metadata["manifest"]) if metadata else Manifest()

    def commit(
        self, delivery_id: DeliveryId, df: DataFrame, gather_days: bool = True
    ) -> bool:
        """Commit ``df`` and return True, or return False if the delivery is already committed.

        If ``gather_days`` is False, there is no shuffle and each task writes one file per day.
        """
        manifest = self.manifest()
        if manifest.has(delivery_id):
            return False
        df = check_schema(df, self.schema, f"delivery {delivery_id}")
        if len(manifest.commits) >= self._max_commits:
            manifest = self._fold(manifest, manifest.cheap_fold())

        name = str(delivery_id)
        folder = (
            _next_commit_folder_name(manifest)
            if self._key
            else _append_commit_folder_name(name)
        )
        if not self._root.has(folder):
            self._write(folder, df.withColumn("delivery_id", F.lit(name)), gather_days)
        self._publish(manifest.adding(delivery_id, self._describe(folder, name)))
        return True

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a superset of the current rows in the minute windows of ``df``, including null.

        Commits that end before those minutes are skipped, and the remaining files are sorted by
        time, so for on-time data the cost does not grow with the table size.
        """
        commits = self.manifest().commits
        day = F.coalesce(
            utc_date(self._dated_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        partition = F.concat(F.lit(f"{self._day_column}="), day)
        # Filter to existing partitions so that bad dates from producers cannot inflate the collect.
        matched_df = df.filter(
            partition.isin(sorted({day for c in commits for day in c.days}))
        )
        minute = F.unix_seconds(utc_floor(self._dated_by))
        day_minutes = matched_df.select(partition, minute).distinct().collect()

        minutes = {minute for _, minute in day_minutes}
        if minutes and None not in minutes:
            commits = [
                c for c in commits if c.latest is None or c.latest >= min(minutes)
            ]
        pruned_df = self._current_rows(commits, {day for day, _ in day_minutes})
        return self._without_deleted(pruned_df).filter(
            _build_minute_filter(F.col(self._dated_by), minutes)
        )

    def read(self, days: Collection[date | str | None] | None = None) -> DataFrame:
        """Read the current rows. If ``days`` is set, only those partitions are listed and read."""
        if days is not None and not self._dated_by:
            raise ValueError(f"{self._path} is not stored by day")
        partitions = days and {
            f"{self._day_column}={day or _NULL_PARTITION}" for day in days
        }
        return self._without_deleted(
            self._current_rows(self.manifest().commits, partitions)
        )

    def read_delivery(self, delivery_id: DeliveryId) -> DataFrame:
        """Read the rows of one delivery from an append-only (unkeyed) table."""
        commits = self.manifest().commits
        name = str(delivery_id)
        delivery_commits = [commit for commit in commits if commit.delivery_id == name]
        return self._current_rows(delivery_commits or commits).filter(
            F.col("delivery_id") == name
        )

    def appended_folders(self) -> str:
        """Return a glob of the append folders, which hold each row once, for streaming and SQL."""
        if self._key:
            raise SourceError(
                f"{self._path} replaces rows, so its files cannot simply be read"
            )
        commit_glob = join_path(self._root.uri(), f"{_APPEND_COMMIT_PREFIX}*")
        return (
            join_path(commit_glob, f"{self._day_column}=*")
            if self._dated_by
            else commit_glob
        )

    def compact(self) -> None:
        """Rewrite all current rows as a single commit for the fastest reads."""
        manifest = self.manifest()
        if len(manifest.commits) > 1:
            self._fold(manifest, len(manifest.commits))

    def _fold(self, manifest: Manifest, num_commits: int) -> Manifest:
        folder = _next_commit_folder_name(manifest)
        self._write(
            folder,
            self._current_rows(manifest.commits[-num_commits:]),
            gather_days=True,
        )
        return self._publish(manifest.folding(num_commits, self._describe(folder)))

    def _publish(self, manifest: Manifest) -> Manifest:
        metadata = {"layout": self._layout, "manifest": asdict(manifest)}
        self._document.write(metadata, after=manifest.revision - 1)
        return manifest

    def _write(self, folder: str, df: DataFrame, gather_days: bool) -> None:
        partition_columns = [self._day_column] if self._dated_by else []
        if partition_columns:
            df = df.withColumn(self._day_column, utc_date(self._dated_by))
            df = rebalance_by_day(df, self._day_column) if gather_days else df
            # Sorting by timestamp also sorts by day, and a single key enables Spark's radix sort.
            df = df.sortWithinPartitions(self._dated_by) if self._sorted_by_time else df
        with temporary_settings(df.sparkSession, _WRITE_SETTINGS):
            with self._root.draft_of(folder) as staging_path:
                df.write.parquet(staging_path, partitionBy=partition_columns)

    def _describe(self, folder: str, delivery_id: str | None = None) -> Commit:
        commit_folder = Folder(self._spark, join_path(self._path, folder))
        days = commit_folder.names() if self._dated_by else []
        commit = Commit(folder, commit_folder.size(), days, delivery_id)
        if not days:
            return commit
        [latest] = (
            self._scan([commit], None)
            .agg(F.max(F.unix_seconds(self._dated_by)))
            .first()
        )
        return replace(commit, latest=latest)

    def _current_rows(
        self, commits: list[Commit], days: Collection[str] | None = None
    ) -> DataFrame:
        if not self._key or len(commits) < 2:
            return self._scan(commits, days).drop("commit")
        if self._best or self._summed:
            return self._merged(self._scan(commits, days))

        # The oldest commit holds most of the rows, so deduplicate only the later commits and
        # anti-join only the day partitions that they changed.
        base_commit, *later_commits = commits
        unchanged, changed = [], None
        if self._dated_by:
            requested_days = {
                day for day in base_commit.days if days is None or day in days
            }
            changed = requested_days & {
                day for commit in later_commits for day in commit.days
            }
            unchanged = requested_days - changed
        base_df = self._current_rows([base_commit], changed).alias("base")
        changes_df = self._merged(self._scan(later_commits, days)).alias("changes")
        join_condition = [
            F.col(f"base.{c}").eqNullSafe(F.col(f"changes.{c}")) for c in self._key
        ]
        df = base_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )
        return (
            df.unionByName(self._current_rows([base_commit], unchanged))
            if unchanged
            else df
        )

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(f"({self._deleted_if}) IS NOT TRUE") if self._deleted_if else df
        )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        columns = versions_df.drop("commit").columns
        row = F.struct(*columns)
        selected_row = (
            F.min_by(row, F.expr(self._best)) if self._best else F.max_by(row, "commit")
        )
        values = [
            F.sum(name) if name in self._summed else selected_row[name]
            for name in columns
        ]
        merged = F.struct(
            *[value.alias(name) for value, name in zip(values, columns)]
        ).alias("row")
        return versions_df.groupBy(*self._key).agg(merged).select("row.*")

    def _scan(self, commits: list[Commit], days: Collection[str] | None) -> DataFrame:
        columns = f"{self._layout['columns']}, delivery_id string, commit string"
        if self._dated_by:
            columns += f", {self._day_column} date"
            paths = [
                join_path(self._path, commit.folder, day)
                for commit in commits
                for day in commit.days
                if days is None or day in days
            ]
        else:
            paths = [join_path(self._path, commit.folder) for commit in commits]
        if not paths:
            return create_local_df(self._spark, [], columns)
        return (
            self._spark.read.schema(columns)
            .option("basePath", self._path)
            .parquet(*paths)
        )


def _build_minute_filter(ts: Column, minutes: set[int | None]) -> Column:
    """Build a predicate of a few time ranges covering ``minutes``, given as epoch-second starts."""
    non_null_minutes = minutes - {None}
    starts = sorted(minute for minute in non_null_minutes if minute >= 0)
    gaps = [(prev + 60, curr) for prev, curr in pairwise(starts) if curr > prev + 60]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _TIME_RANGES - 1]
    bounds = (
        sorted([starts[0], starts[-1] + 60, *sum(widest_gaps, ())]) if starts else []
    )
    ts_bounds = [F.timestamp_seconds(F.lit(bound)) for bound in bounds]
    ranges = [
        (ts >= start) & (ts < end)
        for start, end in zip(ts_bounds[::2], ts_bounds[1::2])
    ]
    if len(starts) < len(non_null_minutes):
        # Use one pre-epoch range: Parquet pushdown's legacy calendar would shift bounds in 1582.
        ranges.append(ts < F.timestamp_seconds(F.lit(0)))
    return reduce(or_, ranges, ts.isNull() if None in minutes else F.lit(False))


def _append_commit_folder_name(delivery_id: str) -> str:
    return _APPEND_COMMIT_PREFIX + sha256(delivery_id.encode()).hexdigest()[:16]


def _next_commit_folder_name(manifest: Manifest) -> str:
    return f"commit={manifest.revision + 1:09d}-{uuid4().hex[:8]}"
