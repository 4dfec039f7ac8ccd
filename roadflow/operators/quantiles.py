"""Quantile aggregates.

Exact quantiles use Spark's percentile aggregates, whose buffer is a map of
distinct value to count: map tasks combine their rows into those maps before
the shuffle, so a busy group costs memory in proportion to its distinct
speeds, not to its rows. The approximate variants use a mergeable quantile
sketch with a bounded size per group, for histories too large for that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative rank error of the approximate variants: 1 / accuracy.
DEFAULT_ACCURACY = 10_000


def discrete_quantile(column: str, p: float) -> Column:
    """Smallest value s such that at least the fraction p of the rows are <= s."""
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY {column})")


def interpolated_quantile(column: str, p: float) -> Column:
    """Linear interpolation at position p * (n - 1) of the sorted values."""
    return F.percentile(F.col(column), F.lit(float(p)))


def median(column: str) -> Column:
    """Middle value, or the mean of the two middle values."""
    return F.median(F.col(column))


def approx_quantile(column: str, p: float, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """A value whose rank is within n / accuracy of the exact quantile's rank."""
    return F.percentile_approx(F.col(column), float(p), accuracy)
