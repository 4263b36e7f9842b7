"""Numeric helpers with exact, engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half up to ``scale`` decimals.

    Both inputs are whole counts. The rounding is done in integer arithmetic,
    ``floor((2 * 10^s * n + d) / (2 * d)) / 10^s``, so 201/200 gives 1.01 and no
    binary fraction can tip a tie the wrong way. NULL when the denominator is
    NULL or 0.
    """
    factor = 10**scale
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = (n * (2 * factor) + d).cast("decimal(38,0)") / (d * 2).cast("decimal(38,0)")
    return F.when(d > 0, F.floor(scaled).cast("double") / F.lit(float(factor)))
