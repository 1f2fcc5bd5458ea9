"""Date parsing and arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallspark import rules


def parse_ymd(text: Column | str, lo: str = rules.DATE_MIN, hi: str = rules.DATE_MAX) -> Column:
    """Parse ``yyyyMMdd`` text to a DATE; anything else becomes NULL.

    Only exactly eight ASCII digits forming a real calendar date between ``lo``
    and ``hi`` are accepted: empty text, ISO dates with dashes, seven-digit
    text, impossible days (``20130230``) and absurd years all give NULL.
    Works the same with ANSI mode on or off.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(c, "yyyyMMdd")
    in_range = parsed.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return F.when(c.rlike("^[0-9]{8}$") & in_range, parsed)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; NULL if either is NULL, negatives kept."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)
