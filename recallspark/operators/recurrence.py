"""Firms that recall again for a cause they had before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.operators.repairs import STANDARDISE_FIRMS_SQL
from recallspark.operators.rollup import RECALL_EVENTS_CTES_SQL


def firm_repeat_causes(events: DataFrame, firms: DataFrame) -> DataFrame:
    """Each event that repeats an earlier cause of its firm, with the event before it and the days between.

    ``firms`` names a firm for each spelling, so that case, spaces, full stops and
    commas never split a firm's events. Events without a date, a named cause or a
    firm are left out. Only events are ordered, never their recalls."""
    named = F.col("reason_category_primary") != F.lit(rules.RESIDUAL_CATEGORY)
    given = events.where(named & F.col("first_recall_initiation_date").isNotNull()).join(
        firms.select(F.col("spelling").alias("recalling_firm"), "firm_name"), "recalling_firm")
    series = Window.partitionBy("firm_name", "reason_category_primary").orderBy("first_recall_initiation_date", "event_id")
    before = lambda c: F.lag(c).over(series)
    return given.select(
        "event_id", "firm_name", F.col("reason_category_primary").alias("reason_category"), "first_recall_initiation_date",
        (F.row_number().over(series) - 1).alias("repeat_number"), before("event_id").alias("previous_event_id"),
        F.datediff("first_recall_initiation_date", before("first_recall_initiation_date")).alias("days_since_previous"),
    ).where(F.col("repeat_number") > 0)


# --- DuckDB reference SQL.

FIRM_REPEAT_CAUSES_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL},
firms AS ({STANDARDISE_FIRMS_SQL}),
e AS (SELECT event_id, firm_name, reason_category_primary AS reason_category, first_recall_initiation_date AS day
      FROM recall_events JOIN firms ON spelling = recalling_firm
      WHERE first_recall_initiation_date IS NOT NULL AND reason_category_primary != 'Other'),
p AS (SELECT e.event_id, e.firm_name, e.reason_category, e.day, count(*) AS earlier, max((b.day, b.event_id)) AS last
      FROM e JOIN e b ON b.firm_name = e.firm_name AND b.reason_category = e.reason_category AND (b.day, b.event_id) < (e.day, e.event_id)
      GROUP BY ALL)
SELECT event_id, firm_name, reason_category, day AS first_recall_initiation_date, earlier::INTEGER AS repeat_number,
       last[2] AS previous_event_id, (day - last[1])::INTEGER AS days_since_previous
FROM p
"""
