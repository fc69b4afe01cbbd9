"""Rounding and ratios with the semantics the reports need.

Reports round half to even on the scaled double (``rint(x * 10^d) / 10^d``),
which is neither Spark's ``round`` (half up) nor ``bround`` (decimal based);
the two differ from it on values such as 0.125 or 2.675.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column, digits: int) -> Column:
    """Round half to even at ``digits`` places on the scaled double.

    Adding 0.0 turns a negative zero into 0.0 so results compare equal.
    """
    scale = float(10 ** digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """``num / den * 100``; null when ``den`` is 0 or null."""
    return ratio(num, den) * F.lit(100.0)


def floor_div(num: Column, den: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.floor(num.cast("double") / F.lit(float(den))).cast("long")
