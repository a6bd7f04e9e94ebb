"""Online clustering that adapts to data drift without retraining on the full history.

Implements mini-batch k-means (Sculley, 2010) with exponential decay. Each centroid is the weighted
mean of its assigned rows, and a row's weight halves with every half-life. Decay is based on event
time, so a pause in processing does not affect the weights.
"""

from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.models import Cluster, ClusterModel
from gamewatch.operators.clustering import assign_clusters, collect_member_statistics
from gamewatch.operators.scaling import impute_features
from gamewatch.sources.documents import Document
from gamewatch.sources.files import join_path
from gamewatch.sources.manifest import DeliveryId
from gamewatch.sources.model_store import save_model
from gamewatch.sources.scratch import cached

HALF_LIFE = timedelta(days=7)

# Weight of an initial centroid, in rows. Stops the first few assigned rows from moving it too far.
PRIOR_WEIGHT = 100.0


@dataclass(frozen=True)
class _ClusterState:
    """Current model, decayed weight and row count per cluster, and the latest minute processed."""

    model: ClusterModel
    weights: list[float]
    absorbed: list[int]
    newest_second: int | None = None
    delivery_id: str | None = None


class AdaptiveClusters:
    """Cluster model at ``path``, updated in order from deliveries of finalized minute windows.

    Cluster ids and the scaler are fixed, so clusters stay comparable over time. After each
    delivery the model is saved to ``model_path`` for scoring jobs to load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: ClusterModel,
        half_life: timedelta = HALF_LIFE,
        prior_weight: float = PRIOR_WEIGHT,
    ) -> None:
        self.model_path = join_path(path, "model")
        self._spark = spark
        self._document = Document(spark, join_path(path, "progress"))
        self._half_life = half_life.total_seconds()
        num_clusters = len(start.clusters)
        self._start = _ClusterState(
            start, weights=[prior_weight] * num_clusters, absorbed=[0] * num_clusters
        )

    def apply(self, delivery_id: DeliveryId, features: DataFrame) -> None:
        """Update the model from feature vectors that have a ``minute_window`` column.

        Replaying the last delivery leaves the model unchanged.
        """
        state = self._progress()
        with cached(features):
            # Scan on replay too: a stream commits its state only if the whole batch has been read.
            epoch_seconds = F.unix_seconds("minute_window")
            min_ts, max_ts = features.agg(
                F.min(epoch_seconds), F.max(epoch_seconds)
            ).first()
            if max_ts is None:
                return
            if str(delivery_id) != state.delivery_id:
                state = self._absorb(state, features, min_ts, max_ts)
                self._document.write(
                    asdict(replace(state, delivery_id=str(delivery_id)))
                )
        save_model(self._spark, state.model, self.model_path)

    def current(self) -> ClusterModel:
        """Return the current model, with each cluster's size set to its cumulative row count."""
        state = self._progress()
        clusters = [
            replace(c, size=n) for c, n in zip(state.model.clusters, state.absorbed)
        ]
        return replace(state.model, clusters=tuple(clusters))

    def _progress(self) -> _ClusterState:
        record = self._document.read()
        if record is None:
            return self._start
        return _ClusterState(
            **{**record, "model": ClusterModel.from_dict(record["model"])}
        )

    def _absorb(
        self, state: _ClusterState, features: DataFrame, min_ts: int, max_ts: int
    ) -> _ClusterState:
        model = state.model
        previous_ts = min_ts if state.newest_second is None else state.newest_second
        current_ts = max(previous_ts, max_ts)
        row_weight = F.pow(
            0.5, (current_ts - F.unix_seconds("minute_window")) / self._half_life
        )
        batch_stats = collect_member_statistics(
            assign_clusters(features, model),
            F.sum(row_weight).alias("weight"),
            F.array(
                *[F.sum(row_weight * x) for x in impute_features(model.scaler)]
            ).alias("sums"),
        )

        clusters, weights, row_counts = [], [], []
        for cluster, old_weight, row_count in zip(
            model.clusters, state.weights, state.absorbed
        ):
            centroid, weight = cluster.centroid, old_weight * 0.5 ** (
                (current_ts - previous_ts) / self._half_life
            )
            stats = batch_stats.get(cluster.id)
            if stats and stats.weight:
                pairs = zip(centroid, stats.sums)
                centroid = tuple(
                    (weight * x + batch_sum) / (weight + stats.weight)
                    for x, batch_sum in pairs
                )
                weight += stats.weight
            clusters.append(Cluster(cluster.id, centroid))
            weights.append(weight)
            row_counts.append(row_count + (stats.size if stats else 0))
        return _ClusterState(
            ClusterModel(model.scaler, tuple(clusters)), weights, row_counts, current_ts
        )
