"""A k-means model, with cluster roles and quality metrics derived from its centroids."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from statistics import fmean
from typing import Any, Self

from gamewatch.errors import ModelError
from gamewatch.models.scaler import Scaler

# Markets averaging at most this many players are treated as single-account activity.
SOLO_PLAYER_THRESHOLD = 1.5

# Clusters with a smaller radius are treated as a single point.
MIN_RADIUS = 1e-12


@dataclass(frozen=True)
class Cluster:
    """A centroid in raw units, with optional size and dispersion statistics.

    ``radius`` is the members' root-mean-square distance to the centroid and ``spread`` is their
    mean distance, both in standardized units.
    """

    id: int
    centroid: tuple[float, ...]
    size: int | None = None
    radius: float | None = None
    spread: float | None = None

    @property
    def unit(self) -> float:
        """The divisor for normalizing distances: the radius, or 1 for a single-point cluster."""
        return self.radius if self.radius >= MIN_RADIUS else 1.0


@dataclass(frozen=True)
class ClusterModel:
    """Clusters in ascending id order, with the scaler used to compute distances.

    Ids are arbitrary, so roles are derived from centroids and sizes. Ties go to the lowest id.
    A calibrated model has a ``cutoff``: the distance, in radii, above which a row is an anomaly.
    """

    scaler: Scaler
    clusters: tuple[Cluster, ...]
    cutoff: float | None = None

    def __post_init__(self) -> None:
        if list(self.ids) != sorted(set(self.ids)):
            raise ModelError(
                f"cluster ids must be distinct and ascending, not {self.ids}"
            )
        for cluster in self.clusters:
            coordinates = cluster.centroid
            if len(coordinates) != len(self.features) or not all(
                map(math.isfinite, coordinates)
            ):
                raise ModelError(
                    f"centroid {cluster.id} needs a finite value for each feature"
                )

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Self:
        """Deserialize a model from JSON-decoded ``dataclasses.asdict`` output."""
        clusters = [
            Cluster(**{**c, "centroid": tuple(c["centroid"])})
            for c in fields["clusters"]
        ]
        return cls(
            Scaler.from_dict(fields["scaler"]), tuple(clusters), fields["cutoff"]
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in coordinate order."""
        return self.scaler.features

    @property
    def ids(self) -> tuple[int, ...]:
        """The cluster ids, in ascending order."""
        return tuple(cluster.id for cluster in self.clusters)

    @property
    def is_measured(self) -> bool:
        """Whether cluster sizes, radii and spreads have been computed."""
        return all(cluster.radius is not None for cluster in self.clusters)

    @property
    def occupied(self) -> tuple[Cluster, ...]:
        """The non-empty clusters."""
        if not self.is_measured:
            raise ModelError(
                "the cluster sizes are unknown; measure the model on rows first"
            )
        return tuple(cluster for cluster in self.clusters if cluster.size)

    @property
    def member_count(self) -> int:
        """The number of rows used to compute the cluster statistics."""
        return sum(cluster.size for cluster in self.occupied)

    def coordinate(self, cluster: Cluster, feature: str) -> float:
        """Return a centroid's value for ``feature``, in raw units."""
        return cluster.centroid[self.features.index(feature)]

    def distance(self, first: Cluster, second: Cluster) -> float:
        """Return the Euclidean distance between two centroids, in standardized units."""
        return math.dist(
            *(self.scaler.standardize(c.centroid) for c in (first, second))
        )

    def normal_cluster(self) -> Cluster | None:
        """Return the largest cluster, which represents normal player activity."""
        if not self.clusters:
            return None
        return max(
            self.occupied, key=lambda cluster: cluster.size, default=self.clusters[0]
        )

    def volume_outlier(self, among: Iterable[Cluster] | None = None) -> Cluster | None:
        """Return the cluster with the highest ``total_quantity``, limited to ``among`` if given."""
        return self._highest(
            self.clusters if among is None else among, "total_quantity"
        )

    def bot_like_cluster(self) -> Cluster | None:
        """Return the single-player cluster with the highest transaction rate.

        Returns None unless that rate exceeds the normal cluster's.
        """
        if not {"transaction_count", "unique_players"} <= set(self.features):
            return None
        solo_clusters = [
            c
            for c in self.clusters
            if self.coordinate(c, "unique_players") <= SOLO_PLAYER_THRESHOLD
        ]
        most_active = self._highest(solo_clusters, "transaction_count")
        if most_active is None:
            return None
        normal_rate = self.coordinate(self.normal_cluster(), "transaction_count")
        return (
            most_active
            if self.coordinate(most_active, "transaction_count") > normal_rate
            else None
        )

    def mean_squared_distance(self) -> float | None:
        """Return the mean squared distance from each member to its centroid."""
        if not self.occupied:
            return None
        return sum(c.size * c.radius**2 for c in self.occupied) / self.member_count

    def davies_bouldin_index(self) -> float | None:
        """Return the mean similarity of each cluster to its most similar cluster; lower is better.

        See Davies and Bouldin (1979). Returns None if fewer than two clusters are non-empty.
        """
        clusters = self.occupied
        if len(clusters) < 2:
            return None
        return fmean(
            max(
                (a.spread + b.spread) / self.distance(a, b)
                for b in clusters
                if b is not a
            )
            for a in clusters
        )

    def _highest(self, clusters: Iterable[Cluster], feature: str) -> Cluster | None:
        return max(
            clusters,
            key=lambda cluster: self.coordinate(cluster, feature),
            default=None,
        )
