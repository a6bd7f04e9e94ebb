"""Helpers for building structs and expanding them into rows and columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that emits one row per mapping and one column per key."""
    return F.inline(F.array(*map(_as_struct, rows)))


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap ``columns`` in a generator for ``select`` to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions. In a chain of
    projections that each reference their inputs several times, such as neural network layers, the
    inlined expression grows exponentially. Filters on a generator's output are not pushed down.
    """
    return explode_rows([columns])


def largest_with_share(parts: Sequence[tuple[Column, Mapping[str, Column]]]) -> Column:
    """Return the fields of the largest ``(size, fields)`` pair as a struct; ties go to the first.

    Appends a ``share`` field with that pair's size as a fraction of the total.
    """
    sizes = [size for size, _ in parts]
    largest = F.array_max(F.array(*sizes))
    share = F.try_divide(largest, reduce(add, sizes))
    return F.coalesce(
        *[
            F.when(size == largest, _as_struct({**fields, "share": share}))
            for size, fields in parts
        ]
    )


def _as_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
