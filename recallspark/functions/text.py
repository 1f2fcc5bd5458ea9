"""Free-text classification by ordered regex rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallspark import rules

# Java regex flags that give Python's defaults: (?U) makes \s, \b and \w
# Unicode-aware, (?d) makes '\n' the only line terminator '.' refuses.
_PYTHON_DIALECT = "(?Ud)"


def python_regex(pattern: str) -> str:
    """A Java pattern that matches as ``re.search(pattern, text)`` would."""
    return _PYTHON_DIALECT + pattern


def reason_category(
    text: Column | str,
    rule_list: Sequence[tuple[str, str]] = rules.REASON_RULES,
    fallback: str = rules.RESIDUAL_CATEGORY,
) -> Column:
    """Label of the first rule whose pattern occurs in the lower-cased text.

    NULL text matches nothing and gets the fallback label. The whole text is
    searched; rules are tried in order and the first hit wins (a CASE WHEN,
    which short-circuits like the rule loop it replaces).
    """
    lowered = F.lower(F.col(text) if isinstance(text, str) else text)
    expr = None
    for label, pattern in rule_list:
        cond = lowered.rlike(python_regex(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))
