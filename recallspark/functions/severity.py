"""Ranks and scores looked up from small label maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallspark import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_of(value: Column | str, ranks: Mapping[str, int], default: int = rules.UNKNOWN_RANK) -> Column:
    """Rank of an exact label; unknown labels and NULL get ``default``."""
    c = _col(value)
    expr = None
    for label, rank in ranks.items():
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_class_i(classification: Column | str) -> Column:
    """1 for exactly 'Class I', else 0 (NULL included)."""
    return F.when(_col(classification) == F.lit("Class I"), F.lit(1)).otherwise(F.lit(0))


def severity_score(classification: Column | str) -> Column:
    """Class I 3, Class II 2, Class III 1, anything else or NULL 0 (exact match)."""
    return rank_of(classification, rules.SEVERITY_SCORE, default=0)
