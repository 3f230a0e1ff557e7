"""Exact monetary sums, safe division and statistical helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.schemas import MONEY_TOTAL_TYPE

# Keeps the z-score finite when the standard deviation is 0.
Z_SCORE_EPSILON = 1e-6

# Below this distance the p-value is within 1e-12 of 1; otherwise 25 terms give the same precision.
KOLMOGOROV_MIN_DISTANCE = 0.2
KOLMOGOROV_TERMS = 25


def money_sum(amount: str, where: str = "true") -> Column:
    """Return the exact sum of ``amount`` over rows matching a SQL predicate, or 0 if none match."""
    return F.expr(
        f"CAST(coalesce(sum(if({where}, {amount}, NULL)), 0) AS {MONEY_TOTAL_TYPE})"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def percentage(numerator: str, denominator: str) -> Column:
    """Return the result of :func:`safe_divide` as a percentage."""
    return safe_divide(F.expr(f"100D * {numerator}"), denominator)


def distance_from_mean(amount: str, total: str, count: str) -> Column:
    """Return ``amount - total / count``, or 0 if the count is 0 or null.

    The subtraction uses decimal arithmetic, so an amount equal to the mean gives exactly 0.
    """
    return safe_divide(F.expr(f"double({amount} * {count} - {total})"), count)


def z_score(distance: Column, stddev_col: str) -> Column:
    """Return ``distance`` from the mean in standard deviations, or 0 if there is no variance."""
    stddev = F.col(stddev_col)
    return F.when(stddev > 0, distance / (stddev + Z_SCORE_EPSILON)).otherwise(0.0)


def kolmogorov_p_value(statistic: Column) -> Column:
    """Return the asymptotic p-value for a scaled Kolmogorov-Smirnov statistic."""

    def add_term(acc: Column, k: Column) -> Column:
        return acc + F.pow(-1.0, k - 1) * F.exp(-2 * F.pow(k * statistic, 2))

    series = F.aggregate(
        F.expr(f"sequence(1, {KOLMOGOROV_TERMS})"), F.lit(0.0), add_term
    )
    return F.when(statistic < KOLMOGOROV_MIN_DISTANCE, 1.0).otherwise(2 * series)
