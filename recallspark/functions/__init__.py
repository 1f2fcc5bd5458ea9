"""Column-expression builders. Each compiles a rule from :mod:`recallspark.rules`
into built-in Spark functions, so every transform stays inside whole-stage codegen
with no Python UDF."""

from recallspark.functions.buckets import size_bucket_label, size_bucket_order, size_bucket_domain
from recallspark.functions.dates import parse_ymd, days_between
from recallspark.functions.numbers import grouped_digits, pct_half_even, round_half_even
from recallspark.functions.severity import is_class_i, rank_of, severity_score
from recallspark.functions.text import reason_category, python_regex

__all__ = [
    "days_between",
    "grouped_digits",
    "is_class_i",
    "parse_ymd",
    "pct_half_even",
    "python_regex",
    "rank_of",
    "reason_category",
    "round_half_even",
    "severity_score",
    "size_bucket_domain",
    "size_bucket_label",
    "size_bucket_order",
]
