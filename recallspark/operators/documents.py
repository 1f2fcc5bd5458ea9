"""The audit reports as complete documents: figures, counts by category, and the rules in words."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.operators.cleaning import RECALLS_FROM_RAW_SQL

#: How the columns come about that an event's recalls may disagree on.
ROLLUP_RULES = {
    "classification_primary": "The most severe classification among the event's recalls: Class I, then II, III and Not Yet Classified; other values only if there is none of these.",
    "reason_category_primary": "The category that most of the event's recalls have; of equally frequent ones the first in alphabetical order.",
    "status": "The least resolved status among the event's recalls: Ongoing, then Completed, then Terminated; other values only if there is none of these.",
    "event_termination_date": "The latest termination date, but only once every recall of the event is Terminated; never estimated.",
}


def with_category_counts(report: DataFrame, recalls: DataFrame) -> DataFrame:
    """A one-row report and ``reason_category_counts``, a map from each category to its recalls."""
    counts = recalls.groupBy("reason_category").agg(F.count(F.lit(1)).alias("n"))
    # One entry for each of a dozen categories.
    as_map = counts.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("reason_category", "n")))).alias("reason_category_counts"))
    return report.crossJoin(as_map)


def with_rules(report: DataFrame, rules: Mapping[str, str] = ROLLUP_RULES) -> DataFrame:
    """A one-row report and ``rollup_rules``, a map from columns to how they come about."""
    return report.withColumn("rollup_rules", F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)))


def document_entries(cleaning: DataFrame, events: DataFrame) -> DataFrame:
    """The counts and rules of both documents, a row each."""
    counts = cleaning.select(F.lit("cleaning_report").alias("report"), F.explode("reason_category_counts").alias("entry", "recalls"), F.lit(None).cast("string").alias("description"))
    rules = events.select(F.lit("events_report").alias("report"), F.explode("rollup_rules").alias("entry", "description"))
    return counts.unionByName(rules, allowMissingColumns=True)


# --- DuckDB reference SQL.

AUDIT_DOCUMENTS_SQL = f"""
WITH recalls AS ({RECALLS_FROM_RAW_SQL})
SELECT 'cleaning_report' AS report, reason_category AS entry, count(*) AS recalls, NULL AS description FROM recalls GROUP BY 2
UNION ALL
SELECT 'events_report', entry, NULL, description FROM (VALUES {', '.join(f"('{k}', '{v.replace(chr(39), chr(39) * 2)}')" for k, v in ROLLUP_RULES.items())}) rules(entry, description)
"""
