"""Value-dispersion expressions used by the detectors.

The detectors measure how alike a transaction's output values are by the
coefficient of variation. Their rule weighs each output value by the number of
resolved inputs (and, for CoinShuffle, by the placements of the transaction in
the period): the multiset holds every value ``w`` times. Repeating every value
``w`` times leaves the mean and the population deviation unchanged, so the
sample deviation of the repeated multiset of ``N = w * n`` values is

    stddev_pop * sqrt(N / (N - 1))

and no row needs to be replicated. The variation is NULL (never an error) when
``N < 2`` or the mean is zero, so a comparison against a threshold is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_variation(stddev_pop: Column, mean: Column, n_values: Column) -> Column:
    """Sample deviation over mean of a multiset of ``n_values`` values."""
    n = n_values.cast("double")
    sample = stddev_pop * F.sqrt(F.try_divide(n, n - F.lit(1.0)))
    return F.when((n_values > 1) & (mean != 0), F.try_divide(sample, mean))


def population_variation(stddev_pop: Column, mean: Column, n_values: Column) -> Column:
    """Population deviation over mean; NULL for fewer than two values or a zero mean."""
    return F.when((n_values > 1) & (mean != 0), F.try_divide(stddev_pop, mean))


def guarded_ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """``numerator / denominator`` as double, ``default`` when the divisor is not positive."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if default is None:
        return F.when(denominator > 0, value)
    return F.when(denominator > 0, value).otherwise(F.lit(float(default)))
