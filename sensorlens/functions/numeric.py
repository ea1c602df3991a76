"""Numeric helpers: rounding half to even and the isolation-forest path constant."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euler-Mascheroni constant, used by the average unsuccessful-search path length.
EULER_GAMMA = 0.5772156649


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double to `digits` places, halves to even, on its binary value.

    Spark's `round` and `bround` round the decimal text of the double, which
    differs from NumPy and DuckDB for values such as 1.015; scaling and `rint`
    rounds the binary value like they do.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def average_path_length_col(n: Column | str) -> Column:
    """c(n) as a column expression."""
    col = (F.col(n) if isinstance(n, str) else n).cast("double")
    return (
        F.when(col <= 1, F.lit(0.0))
        .when(col == 2, F.lit(1.0))
        .otherwise(F.lit(2.0) * (F.log(col - 1.0) + F.lit(EULER_GAMMA)) - F.lit(2.0) * (col - 1.0) / col)
    )
