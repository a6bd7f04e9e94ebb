"""Helpers for building test inputs and comparing results."""

import inspect
import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from itertools import count, pairwise
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamewatch.models import Autoencoder, Layer
from gamewatch.schema import EVENT_COLUMNS, EVENT_SCHEMA, FEATURES
from gamewatch.sources.literals import create_local_df

START = datetime(2025, 3, 10, tzinfo=UTC)
DAY = 86_400

# End of the sample logs, which the reference SQL queries use as the run time.
RUN_TIME = datetime(2025, 3, 17, tzinfo=UTC)

Result = DataFrame | pa.Table | list


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def event(
    seconds=0, player="a", item=1, place=10, kind="buy", quantity=1, price=1.0
) -> tuple:
    """Build an event row, using defaults for unspecified fields."""
    return (timestamp_at(seconds), player, item, place, kind, quantity, price)


def make_event_burst(
    size: int, start: float = 0, gap: float = 0.01, **fields
) -> list[tuple]:
    """Build ``size`` events spaced ``gap`` seconds apart."""
    return [event(start + index * gap, **fields) for index in range(size)]


def make_message(message_id: int, published: float = 0, **fields) -> tuple:
    """Build a feed row whose JSON payload is an ``event`` with the given fields."""
    payload = json.dumps(
        dict(zip(EVENT_COLUMNS, event(**fields))), default=datetime.isoformat
    )
    return (message_id, timestamp_at(published), payload)


def make_random_autoencoder(
    name: str = "random", seed: int = 0, scale: float = 0.7
) -> Autoencoder:
    """Build the standard autoencoder with random signed weights; all zero if ``scale`` is 0."""
    rng = np.random.default_rng(seed)
    layer_sizes = (4, 8, 4, 2, 4, 8, 4)
    layers = [
        {
            "weights": rng.normal(0, scale, (input_dim, output_dim)).tolist(),
            "bias": rng.uniform(0, scale, output_dim).tolist(),
            "activation": "linear" if layer_number == 6 else "relu",
        }
        for layer_number, (input_dim, output_dim) in enumerate(
            pairwise(layer_sizes), start=1
        )
    ]
    return Autoencoder(name, tuple(map(Layer.from_dict, layers)))


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows: Iterable[Sequence], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_events_df(spark, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, EVENT_SCHEMA)


def make_vectors_df(spark, vectors: Iterable[Sequence]) -> DataFrame:
    return create_local_df(
        spark, vectors, ", ".join(f"{feature} double" for feature in FEATURES)
    )


def write_parquet(
    path: Path, rows: Iterable[Sequence], schema: StructType = EVENT_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def records(result: Result) -> list:
    """Return the rows as dictionaries, with UTC timestamps regardless of the system time zone."""
    if isinstance(result, list):
        return result
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_tuples(result: Result) -> list[tuple]:
    return [
        tuple(row.values()) if isinstance(row, dict) else row for row in records(result)
    ]


def to_matrix(result: Result, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float matrix, with NaN for nulls."""
    return np.array(
        [[row[column] for column in columns] for row in records(result)], dtype=float
    )


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that two results are equal as multisets of rows, within floating-point tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(map(_agree, got, want)), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_time_options(job: Callable) -> dict[str, datetime]:
    """Return the keyword arguments that run a job at ``RUN_TIME`` instead of the current time."""
    return dict.fromkeys(
        {"as_of", "end"} & set(inspect.signature(job).parameters), RUN_TIME
    )


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job's expected result, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), f"{job.__name__.upper()}_SQL", None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def parse_record(line: str | bytes) -> dict:
    """Parse a JSON record, converting ``minute_window`` to a datetime."""
    record = json.loads(line)
    if record.get("minute_window"):
        record["minute_window"] = datetime.fromisoformat(record["minute_window"])
    return record


def read_report(output_dir: Path, name: str) -> list[dict]:
    """Read the records of a JSON report in their stored order."""
    parts = sorted((output_dir / "reports" / name).glob("part-*"))
    return [
        parse_record(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@contextmanager
def settings(spark, values: Mapping[str, object]):
    """Temporarily override session configs. Keys omit the ``spark.sql.`` prefix."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


@contextmanager
def crash_at(owner: type, method: str, call: int = 1):
    """Inject a failure into the given call (1-based) of a method and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def compute_numpy_errors(model: Autoencoder, raw_features: np.ndarray) -> np.ndarray:
    """Compute each unscaled vector's reconstruction error with a reference NumPy forward pass."""
    activations = scaled = (
        np.nan_to_num(raw_features) - model.scaler.means
    ) / model.scaler.scales
    for layer in model.layers:
        activations = activations @ np.array(layer.weights) + layer.bias
        if layer.activation == "relu":
            activations = activations.clip(min=0)
    return ((activations - scaled) ** 2).mean(axis=1)


def _agree(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot reorder distinct keys."""
    exact_values = [
        (index, value.timestamp() if isinstance(value, datetime) else value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]
