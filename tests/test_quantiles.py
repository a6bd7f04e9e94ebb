"""Tests that distributed exact quantiles match NumPy across a range of distributions."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamewatch.operators.quantiles import (
    BUCKET_LIMIT,
    compute_grouped_quantiles,
    quantiles,
)
from gamewatch.sources.literals import create_local_df
from tests.helpers import to_tuples

LEVELS = {"least": 0, "q25": 0.25, "median": 0.5, "q99": 0.99, "most": 1}

_random = np.random.default_rng(5)
DISTRIBUTIONS = {
    "single": [3.5],
    "pair": [-1.0, 2.0],
    "constant": [0.1] * 50,
    "signed zeros": [-0.0, 0.0, 0.0, 1.0],
    "one value dominates": [7.0] * 700 + _random.normal(7, 1, 300).tolist(),
    "heavy tails": _random.standard_cauchy(1000).tolist(),
    "narrow and far from zero": (1e9 + _random.random(1000) * 1e-3).tolist(),
    "tiny": (10.0 ** _random.uniform(-12, -6, 1000)).tolist(),
    "huge": [-1e300, -1e150, 1.0, 1e150, 1e300],
}


def expected(values: list[float]):
    return pytest.approx(
        np.quantile(values, list(LEVELS.values())).tolist(), rel=1e-14, abs=0
    )


def column(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_column_quantiles_match_numpy(spark, shape):
    values = DISTRIBUTIONS[shape]
    actual = quantiles(column(spark, values), "x", list(LEVELS.values()), cell_limit=30)
    assert actual == expected(values)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-(10**12), 10**12), min_size=1), st.floats(0, 1))
def test_arbitrary_quantile_of_integers_matches_numpy(spark, values, level):
    [actual] = quantiles(column(spark, map(float, values)), "x", [level], cell_limit=4)
    assert actual == pytest.approx(np.quantile(values, level), abs=1e-3)


@pytest.mark.parametrize("cell_limit", [30, BUCKET_LIMIT])
def test_grouped_quantiles_match_numpy_across_group_sizes(spark, cell_limit):
    groups = {**DISTRIBUTIONS, None: [1.0, 2.0, 10.0]}
    rows = [
        (name, x) for name, values in groups.items() for x in [*values, None, math.nan]
    ]
    df = create_local_df(spark, [*rows, ("no values", None)], "name string, x double")

    actual = to_tuples(compute_grouped_quantiles(df, ["name"], "x", LEVELS, cell_limit))
    assert {name: count for name, count, *_ in actual} == {
        n: len(v) for n, v in groups.items()
    }
    for name, _, *results in actual:
        assert results == expected(groups[name])


def test_returns_none_when_all_values_are_null_or_nan(spark):
    assert quantiles(column(spark, [None, math.nan]), "x", [0.5, 0.9]) == [None, None]


def test_rejects_out_of_range_quantile_level(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(column(spark, [1.0]), "x", [95])
