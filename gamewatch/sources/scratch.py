"""Materialize intermediate results so they can be reused and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame

from gamewatch.session import get_shared_folder, temporary_settings
from gamewatch.sources.files import TemporaryFolder, join_path

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Once a result is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and return a DataFrame that reads it back.

    Later passes read only the columns they need and never rescan the event log. Unlike a cache,
    the result does not need to be unpersisted, so it can safely be returned to the caller. The
    files are deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    spark = df.sparkSession
    temp_folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(temp_folder.remove)
    path = join_path(temp_folder.path, "rows")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its output and clean up its intermediate results."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as step_scope:
            token = _scope.set(step_scope)
            try:
                result = step(*args, **kwargs)
            finally:
                _scope.reset(token)
            return materialize(result)

    return wrapper


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized within a block or decorated function when it exits.

    Results must be saved or collected inside the scope. Long-running sessions should wrap each job.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for repeated reads within a block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
