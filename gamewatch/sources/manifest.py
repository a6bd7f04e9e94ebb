"""Delivery table metadata: the folders that hold its data and the deliveries already committed."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Self


@dataclass(frozen=True)
class BatchId:
    """Identifies a delivery in an ordered series, such as a stream's micro-batches."""

    series: str
    number: int

    def __str__(self) -> str:
        return f"{self.series}#{self.number}"


# Deliveries outside a series use an opaque string ID that is only compared for equality.
DeliveryId = str | BatchId


@dataclass(frozen=True)
class Commit:
    """Metadata for one committed folder: its size in bytes, day partitions and delivery ID.

    A commit produced by compaction has no ``delivery_id``. ``latest`` is the commit's maximum
    timestamp in epoch seconds, if known.
    """

    folder: str
    size: int
    days: list[str]
    delivery_id: str | None
    latest: int | None = None


@dataclass(frozen=True)
class Manifest:
    """The active commits, oldest first, and the deliveries committed so far.

    ``taken`` stores only the high-water mark of each series, so the manifest does not grow while a
    stream runs.
    """

    revision: int = 0
    commits: list[Commit] = field(default_factory=list)
    taken: dict[str, int] = field(default_factory=dict)
    delivery_count: int = 0
    newest_delivery: str | None = None

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Self:
        """Deserialize a manifest from the output of ``dataclasses.asdict``."""
        return cls(
            **{**fields, "commits": [Commit(**commit) for commit in fields["commits"]]}
        )

    def has(self, delivery_id: DeliveryId) -> bool:
        """Return whether the delivery has already been committed."""
        series, batch_number = _get_series_position(delivery_id)
        return self.taken.get(series, -1) >= batch_number

    def adding(self, delivery_id: DeliveryId, commit: Commit) -> Self:
        """Return the next revision, with ``commit`` appended and its delivery recorded."""
        series, batch_number = _get_series_position(delivery_id)
        return replace(
            self,
            revision=self.revision + 1,
            commits=[*self.commits, commit],
            taken={**self.taken, series: batch_number},
            delivery_count=self.delivery_count + 1,
            newest_delivery=commit.delivery_id,
        )

    def folding(self, count: int, compacted: Commit) -> Self:
        """Return the next revision, with ``compacted`` replacing the latest ``count`` commits."""
        return replace(
            self,
            revision=self.revision + 1,
            commits=[*self.commits[:-count], compacted],
        )

    def cheap_fold(self) -> int:
        """Return how many of the latest commits to compact into one (at least two).

        An older commit is included only if it is no larger than the newer ones combined, so the
        bulk of a table is rewritten only when the table has doubled in size.
        """
        sizes = [commit.size for commit in reversed(self.commits)]
        count = 2
        while count < len(sizes) and sizes[count] <= sum(sizes[:count]):
            count += 1
        return count


def _get_series_position(delivery_id: DeliveryId) -> tuple[str, int]:
    if isinstance(delivery_id, BatchId):
        return f"{delivery_id.series}#", delivery_id.number
    return delivery_id, 0
