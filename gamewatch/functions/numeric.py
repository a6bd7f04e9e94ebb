"""Numeric expressions that handle edge cases: constant columns, rounding ties and bin edges."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_mean(column: Column | str) -> Column:
    """Aggregate function: return the mean, with no rounding error for a constant column."""
    return F.when(_is_constant(column), F.min(column).cast("double")).otherwise(
        F.avg(column)
    )


def population_std(column: Column | str, if_constant: float = 0.0) -> Column:
    """Aggregate function: return the population stddev, or ``if_constant`` for a constant column.

    Merging partial moments can give a constant column a stddev near 1e-16, and dividing by that
    would amplify floating-point error into a feature value. Comparing min and max is exact.
    """
    return F.when(_is_constant(column), if_constant).otherwise(F.stddev_pop(column))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double half to even like NumPy, avoiding ``bround``'s costly decimal conversion."""
    return F.rint(value * 10**decimals) / 10**decimals


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the 0-based bin of ``value`` among ``num_bins`` equal-width bins over [low, high].

    Integer bounds use exact arithmetic, since doubles can put large values on a bin edge in the
    wrong bin. If ``low == high``, all values go in the middle bin.
    """
    if low == high:
        return F.lit(num_bins // 2)
    if isinstance(low, int):
        width = F.lit(high).cast("decimal(20, 0)") - low
        bin_index = F.call_function(
            "div", (value.cast("decimal(20, 0)") - low) * num_bins, width
        )
    else:
        bin_index = F.floor((value - low) * num_bins / (high - low))
    return F.least(bin_index, F.lit(num_bins - 1)).cast("int")


def _is_constant(column: Column | str) -> Column:
    return F.min(column) == F.max(column)
