"""A small versioned JSON document, updated by adding a numbered revision.

Readers load the highest revision, so updates are atomic: they always see either the old or the new
document. Earlier revisions stay available.
"""

import json
import re
from typing import Any

from pyspark.sql import SparkSession

from gamewatch.sources.files import Folder


class Document:
    """A document stored in one folder as revisions ``000001.json``, ``000002.json`` and so on."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._newest = 0

    def revisions(self) -> list[int]:
        """List the revision numbers in ascending order."""
        matches = (re.fullmatch(r"(\d+)\.json", name) for name in self._folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def newest(self) -> int:
        """Return the latest revision number, or 0 if there is none.

        Streams add a revision per micro-batch, so the number is cached to avoid repeated listings.
        """
        self._newest = self._newest or max(self.revisions(), default=0)
        while self._folder.has(_file_name(self._newest + 1)):
            self._newest += 1
        return self._newest

    def read(self, revision: int | None = None) -> Any:
        """Read a revision (the latest by default), or return None if it does not exist."""
        name = _file_name(self.newest() if revision is None else revision)
        return json.loads(self._folder.read(name)) if self._folder.has(name) else None

    def write(self, content: Any, after: int | None = None) -> int:
        """Write ``content`` as a new revision and return its number.

        For optimistic concurrency, set ``after`` to the revision the content is based on. If the
        next revision already exists, it is left intact and ``FileExistsError`` is raised.
        """
        revision = (self.newest() if after is None else after) + 1
        self._folder.create(
            _file_name(revision), json.dumps(content, indent=1, allow_nan=False)
        )
        return revision


def _file_name(revision: int) -> str:
    return f"{revision:06d}.json"
