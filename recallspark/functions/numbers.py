"""Exact rounding for reported shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_half_even(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half to even to one decimal, as a DOUBLE.

    Computed in integer arithmetic, so a share that is exactly halfway (such as
    7 of 2000, 0.35%) rounds by the rule instead of by the binary error of a
    float. NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("long") * F.lit(1000)
    d = _col(den).cast("long")
    q = F.when(d > 0, F.floor(n / d).cast("long"))
    r = n - q * d
    bump = F.when(r * 2 > d, 1).when((r * 2 == d) & (q % 2 != 0), 1).otherwise(0)
    return ((q + bump) / F.lit(10.0)).cast("double")


def round_half_even(x: Column | str, scale: int = 1) -> Column:
    """Round a DOUBLE half to even; exact for quarter-step values such as quartiles."""
    return F.bround(_col(x).cast("double"), scale)


def grouped_digits(n: Column | str) -> Column:
    """A whole number as text with a comma before every third digit, whatever the machine's language."""
    return F.regexp_replace(_col(n).cast("string"), r"(?<=[0-9])(?=(?:[0-9]{3})+\z)", ",")
