"""Helpers for operators built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would re-evaluate it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column, data_type: str = "int") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array that is already bound (see ``let``).

    Sums are computed in blocks of size sqrt(n) to limit the cost on very long arrays.
    """
    block_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")

    def accumulate_block(start: Column) -> Column:
        return let(
            array_sum(F.slice(numbers, 1, start - 1)),
            lambda preceding_sum: F.transform(
                F.slice(numbers, start, block_size),
                lambda _, i: preceding_sum + array_sum(F.slice(numbers, start, i + 1)),
            ),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(numbers), block_size), accumulate_block)
    )
