"""Model persistence on shared storage, and a registry of serving names for scoring jobs."""

import re
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import SparkSession

from gamewatch.errors import ModelError
from gamewatch.models import Autoencoder, ClusterModel, Scaler
from gamewatch.sources.documents import Document
from gamewatch.sources.files import Folder, join_path

Model = TypeVar("Model", Scaler, ClusterModel, Autoencoder)


def save_model(spark: SparkSession, model: Model, path: str) -> int:
    """Save ``model`` as the latest revision in the folder ``path`` and return the revision number.

    Feature order, scaler, parameters and threshold are stored in one document to keep them in sync.
    """
    return Document(spark, path).write(
        {"kind": type(model).__name__, "model": asdict(model)}
    )


def load_model(
    spark: SparkSession,
    path: str,
    model_class: type[Model],
    revision: int | None = None,
) -> Model:
    """Load the given revision of the model in the folder ``path``, defaulting to the latest."""
    document = Document(spark, path).read(revision)
    if document is None:
        reason = "no model" if revision is None else f"no revision {revision}"
        raise ModelError(f"there is {reason} in {path}")
    if document.get("kind") != model_class.__name__:
        raise ModelError(
            f"{path} holds a {document.get('kind')}, not a {model_class.__name__}"
        )
    return model_class.from_dict(document["model"])


def load_autoencoder(spark: SparkSession, path: str) -> Autoencoder:
    """Load an autoencoder from a model folder or a ``ModelRegistry.deploy`` serving path."""
    if serving_match := re.fullmatch(r"(.*)/serving/([^/]+)/?", path):
        return ModelRegistry(spark, serving_match[1]).served_model(serving_match[2])
    return load_model(spark, path, Autoencoder)


class ModelRegistry:
    """Registry of published autoencoder versions and the serving names that point to them.

    A version such as ``autoencoder_v2@1`` is immutable. Scoring jobs reference only a serving
    name, so deploying a new version or rolling back to an earlier one requires no change to
    those jobs.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def publish(self, model: Autoencoder) -> str:
        """Register ``model`` under its name and return the new version ID."""
        revision = save_model(self._spark, model, self._path("versions", model.name))
        return f"{model.name}@{revision}"

    def versions(self) -> list[str]:
        """List the IDs of all published versions."""
        return [
            f"{name}@{revision}"
            for name in Folder(self._spark, join_path(self._root, "versions")).names()
            for revision in Document(
                self._spark, self._path("versions", name)
            ).revisions()
        ]

    def load(self, version: str) -> Autoencoder:
        """Load a published model by version ID."""
        name, _, revision = version.rpartition("@")
        if not revision.isdecimal():
            raise ModelError(f"a version id has the form name@number, not {version!r}")
        return load_model(
            self._spark, self._path("versions", name), Autoencoder, int(revision)
        )

    def deploy(self, serving_name: str, version: str) -> str:
        """Point ``serving_name`` at ``version`` after checking that it loads as a complete model.

        Returns the serving path, which scoring jobs accept in place of a model folder.
        """
        self.load(version)
        serving_path = self._path("serving", serving_name)
        Document(self._spark, serving_path).write({"version": version})
        return serving_path

    def served_version(self, serving_name: str) -> str:
        """Return the ID of the version deployed as ``serving_name``."""
        deployment = Document(self._spark, self._path("serving", serving_name)).read()
        if deployment is None:
            raise ModelError(f"nothing is deployed as {serving_name!r} in {self._root}")
        return deployment["version"]

    def served_model(self, serving_name: str) -> Autoencoder:
        """Load the model deployed as ``serving_name``."""
        return self.load(self.served_version(serving_name))

    def _path(self, subfolder: str, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ModelError(
                f"{name!r} cannot name a model; use letters, digits, '_', '.' and '-'"
            )
        return join_path(self._root, subfolder, name)
