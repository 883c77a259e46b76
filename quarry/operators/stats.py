"""Statistics built from aggregates: correlations, contingency tests, summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_ranks(df: DataFrame, column: str, alias: str) -> DataFrame:
    """``df`` plus ``alias``, the 1-based rank of ``column`` with ties sharing the mean rank.

    Ranks come from the distinct values: count per value, then a running sum over the
    sorted distinct values gives the rows below each value.  Only the distinct-value
    table (one row per value) passes through the ordered window; the rows themselves
    get their rank by a join on the value.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        column,
        (F.coalesce(F.sum("_c").over(w), F.lit(0)) + (F.col("_c") + 1) / 2.0).alias(alias))
    return df.join(ranked, column)


def _guarded_corr(a: str, b: str):
    """Sample correlation, null when fewer than two rows or a side is constant."""
    return F.when((F.count(F.lit(1)) >= 2) & (F.var_samp(a) > 0) & (F.var_samp(b) > 0), F.corr(a, b))


def pearson_and_spearman(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(n, pearson, spearman)`` for the non-null columns ``a`` and ``b``."""
    ranked = average_ranks(average_ranks(df.select(a, b), a, "_ra"), b, "_rb")
    return ranked.agg(F.count(F.lit(1)).alias("n"),
                      _guarded_corr(a, b).alias("pearson"),
                      _guarded_corr("_ra", "_rb").alias("spearman"))


def chi_squared_sf(statistic: float, dof: int) -> float:
    """Upper tail probability of the chi-squared distribution (regularized gamma Q)."""
    if statistic is None or dof <= 0:
        return float("nan")
    return _gamma_q(dof / 2.0, statistic / 2.0)


def _gamma_q(a: float, x: float) -> float:
    if x <= 0:
        return 1.0
    if x < a + 1:
        # Series for the lower incomplete gamma function.
        term = total = 1.0 / a
        n = a
        for _ in range(10000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    # Continued fraction (Lentz) for the upper incomplete gamma function.
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h
