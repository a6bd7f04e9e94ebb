"""Storage for job output: models, tables, reports and streaming checkpoints."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gamewatch.models import Autoencoder
from gamewatch.operators.training import TrainingRun, build_loss_table
from gamewatch.session import get_shared_folder
from gamewatch.sources import catalog
from gamewatch.sources.documents import Document
from gamewatch.sources.files import join_path
from gamewatch.sources.json_records import write_json_records
from gamewatch.sources.model_store import Model, ModelRegistry, load_model, save_model

log = logging.getLogger(__name__)

# The catalog schema that holds every saved table.
SCHEMA = "gamewatch"


class Workspace:
    """An output folder with subfolders such as ``models``, ``registry``, ``tables``, ``reports``.

    Jobs rerun with the same ``output_dir`` overwrite their results or resume where they stopped.
    If it is omitted, each run gets a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self._spark = spark
        self.root = output_dir or join_path(
            get_shared_folder(spark), f"run-{uuid4().hex}"
        )
        self.registry = ModelRegistry(spark, self.path("registry"))

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return join_path(self.root, *parts)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to ``name``."""
        return self.path("checkpoints", name)

    def model_path(self, name: str) -> str:
        """Return the folder of the model ``name``."""
        return self.path("models", name)

    def save_model(self, model: Model, name: str) -> Model:
        """Save ``model``, superseding any earlier version, and return it reloaded from storage."""
        save_model(self._spark, model, self.model_path(name))
        log.info("saved the model %s", self.model_path(name))
        return load_model(self._spark, self.model_path(name), type(model))

    def saved_model(self, name: str, model_cls: type[Model]) -> Model | None:
        """Load the model previously saved as ``name``, or return None if there is none."""
        path = self.model_path(name)
        return (
            load_model(self._spark, path, model_cls)
            if Document(self._spark, path).newest()
            else None
        )

    def save_training_run(self, run: TrainingRun) -> Autoencoder:
        """Save a trained autoencoder by name, write its loss report and log its threshold."""
        name, stats = run.model.name, run.calibration
        self.report(build_loss_table(self._spark, run.losses), f"{name}_losses")
        log.info(
            "%s: mean error %g, threshold %g", name, stats.mean_mse, stats.threshold
        )
        return self.save_model(run.model, name)

    def save_table(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the catalog table ``gamewatch.<name>`` and return it as a DataFrame."""
        saved_df = catalog.save_table(df, f"{SCHEMA}.{name}", self.path("tables"))
        log.info("saved the table %s.%s in %s", SCHEMA, name, self.path("tables", name))
        return saved_df

    def save_partitions(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Overwrite the ``column`` partitions of ``gamewatch.<name>`` that appear in ``df``."""
        return catalog.overwrite_partitions(
            df, f"{SCHEMA}.{name}", column, self.path("tables")
        )

    def report(self, df: DataFrame, name: str) -> None:
        """Overwrite the report ``name`` with ``df`` as JSON records, preserving row order."""
        write_json_records(df, self.path("reports", name))
        log.info("wrote the report %s", self.path("reports", name))
