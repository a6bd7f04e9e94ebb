"""Small-file I/O on any Spark-accessible storage, for table manifests and model documents.

This is the only module that calls the Hadoop FileSystem API. Table data always goes through Spark.
"""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts, leaving a scheme such as ``hdfs://`` intact."""
    return "/".join([str(folder).rstrip("/"), *parts])


class Folder:
    """A folder on a local or distributed file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._fs.isDirectory(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI for catalogs, which resolve relative paths differently."""
        return self._fs.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """List the names of non-hidden entries in ascending order."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        """Return whether the folder is empty, ignoring hidden entries. Avoids a full listing."""
        return next(self._visible_names(), None) is None

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._location).getLength()

    def read(self, name: str) -> str:
        """Read the file ``name`` as text."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, so that readers never see a partial write."""
        with self.draft_of(name) as staging_path:
            with closing(
                self._fs.create(self._hadoop_path(staging_path), False)
            ) as stream:
                stream.write(bytearray(text.encode()))

    @contextmanager
    def draft_of(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, then rename it to ``name``, failing if that exists."""
        staging_name = f"_draft-{uuid4().hex}"
        yield join_path(self.path, staging_name)
        if self.has(name) or not self._fs.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(join_path(self.path, name))

    def _visible_names(self) -> Iterator[str]:
        if not self.exists():
            return
        entries = self._fs.listStatusIterator(self._location)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith((".", "_")):
                yield name

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(join_path(self.path, name))


class TemporaryFolder(Folder):
    """A new, uniquely named folder in ``parent``, deleted on application exit at the latest.

    Only this class supports deletion, so only the application's own scratch data can be deleted.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, join_path(parent, f"scratch-{uuid4().hex}"))
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
