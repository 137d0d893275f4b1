"""Whole-number rounding with halves away from zero, including an exact rounded mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str) -> Column:
    """Round a decimal to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3), as long."""
    return F.round(_col(c), 0).cast("long")


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Exact mean ``total / count`` rounded half away from zero, as long; NULL when ``count`` is 0.

    ``avg`` on decimals keeps only a few extra digits, so a true mean just under a half can be
    rounded up. Here the rounding is exact: with ``s = |total|`` and ``n = count``, the result is
    ``floor((2s + n) / 2n)`` with the sign restored, and the floor is taken by subtracting the
    remainder, so no digit is ever rounded away.
    """
    total, count = _col(total), _col(count)
    n2 = (count * 2).cast("decimal(20,0)")
    magnitude = (F.abs(total).cast("decimal(38,6)") * 2 + count.cast("decimal(20,0)"))
    whole = ((magnitude - F.pmod(magnitude, n2)) / n2).cast("long")
    return F.when(count > 0, F.when(total < 0, -whole).otherwise(whole))
