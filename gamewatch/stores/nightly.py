"""Nightly runs that recalibrate an autoencoder on historical data and score the latest day."""

from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamewatch.functions.time import as_utc, in_time_range
from gamewatch.models import Autoencoder
from gamewatch.operators.history import training_cutoff, training_history
from gamewatch.operators.reconstruction import recalibrate, add_reconstruction_error
from gamewatch.sources.documents import Document
from gamewatch.sources.files import join_path
from gamewatch.sources.model_store import save_model
from gamewatch.sources.scratch import materialize, scratch_scope


class Run(NamedTuple):
    """Summary of a run. ``folder`` contains the calibrated ``model`` and the ``anomalies``."""

    history_rows: int
    threshold: float
    scored_rows: int
    mean_mse: float | None
    anomaly_rows: int
    folder: str


class NightlyRuns:
    """Store of nightly runs under ``path``, with one directory per run timestamp.

    Outputs are committed by writing the run record, so a rerun replaces them atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def finished(self, as_of: datetime) -> Run | None:
        """Return the completed run for ``as_of``, or None if there is none."""
        record = Document(self._spark, self._folder(as_of)).read()
        return record and Run(**record)

    @scratch_scope()
    def run(
        self, features: DataFrame, network: Autoencoder, as_of: datetime
    ) -> Run | None:
        """Run for ``as_of``, ignoring later ``features``. Return None if there is no history."""
        model, history_stats = recalibrate(training_history(features, as_of), network)
        if not history_stats.history_rows:
            return None
        latest_day = features.filter(
            in_time_range("minute_window", training_cutoff(as_of), as_of)
        )
        scored = materialize(add_reconstruction_error(latest_day, model))
        is_anomaly = F.col("mse") > model.threshold
        metrics = scored.agg(F.count("*"), F.avg("mse"), F.count_if(is_anomaly)).first()

        output_dir = join_path(self._folder(as_of), uuid4().hex)
        save_model(self._spark, model, join_path(output_dir, "model"))
        scored.filter(is_anomaly).write.parquet(join_path(output_dir, "anomalies"))
        run = Run(history_stats.history_rows, model.threshold, *metrics, output_dir)
        Document(self._spark, self._folder(as_of)).write(run._asdict())
        return run

    def _folder(self, as_of: datetime) -> str:
        return join_path(self._path, f"{as_utc(as_of):%Y-%m-%dT%H%M%SZ}")
