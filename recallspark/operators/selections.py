"""Figures for every selection that a dashboard's reader can make, computed ahead."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallspark.functions import days_between
from recallspark.operators.rollup import RECALL_EVENTS_CTES_SQL

PICKS = ("state", "reason_category", "classification", "year")


def _selections(df: DataFrame, *figures: Column) -> DataFrame:
    """The figures of each selection of none to all columns. A missing value can't be picked."""
    every = df.cube(*PICKS).agg(*figures, *(F.grouping(c).alias(f"_open_{c}") for c in PICKS))
    sound = reduce(and_, ((F.col(f"_open_{c}") == 1) | F.col(c).isNotNull() for c in PICKS))
    return every.where(sound).drop(*(f"_open_{c}" for c in PICKS))


def selection_cube(recalls: DataFrame) -> DataFrame:
    """Recalls, events, largest event and median days to termination of every selection of
    state, cause, class and year that a recall meets; columns not picked are NULL.

    Recalls are reduced twice before the sixteen kinds of selection multiply them: to
    a histogram of days, and to the distinct events of each combination. An event's size
    counts all its recalls, also those outside the selection.
    """
    given = recalls.select("state", "reason_category", "classification", F.year("recall_initiation_date").alias("year"), "event_id",
                           days_between("recall_initiation_date", "termination_date").alias("_days"))
    histogram = given.groupBy(*PICKS, "_days").agg(F.count(F.lit(1)).alias("_n"))
    counted = _selections(histogram, F.sum("_n").alias("recalls"), F.percentile("_days", F.lit(0.5), F.col("_n")).alias("median_days"))

    of_event = given.where(F.col("event_id").isNotNull()).groupBy(*PICKS, "event_id").agg(F.count(F.lit(1)).alias("_n"))
    sizes = of_event.groupBy("event_id").agg(F.sum("_n").alias("_size"))
    events = _selections(of_event.drop("_n").join(sizes, "event_id"), F.count_distinct("event_id").alias("events"), F.max("_size").alias("largest_event"))

    same = reduce(and_, (F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in PICKS))
    return counted.alias("r").join(events.alias("e"), same, "left").select(
        *(f"r.{c}" for c in PICKS), "recalls", F.coalesce("events", F.lit(0)).cast("long").alias("events"), "largest_event", "median_days")


# --- DuckDB reference SQL.

SELECTION_CUBE_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL},
sizes AS (SELECT event_id, num_recalls FROM recall_events),
r AS (SELECT state, reason_category, classification, year(recall_initiation_date)::INTEGER AS year, event_id, num_recalls,
             termination_date - recall_initiation_date AS days FROM recalls LEFT JOIN sizes USING (event_id)),
picks AS (SELECT a, b, c, d FROM (VALUES (true), (false)) w(a), (VALUES (true), (false)) x(b), (VALUES (true), (false)) y(c), (VALUES (true), (false)) z(d)),
met AS (
  SELECT CASE WHEN a THEN r.state END AS state, CASE WHEN b THEN r.reason_category END AS reason_category,
         CASE WHEN c THEN r.classification END AS classification, CASE WHEN d THEN r.year END AS year, event_id, num_recalls, days
  FROM r, picks
  WHERE (NOT a OR r.state IS NOT NULL) AND (NOT b OR r.reason_category IS NOT NULL) AND (NOT c OR r.classification IS NOT NULL) AND (NOT d OR r.year IS NOT NULL))
SELECT state, reason_category, classification, year, count(*)::BIGINT AS recalls, count(DISTINCT event_id)::BIGINT AS events,
       max(num_recalls)::BIGINT AS largest_event, median(days)::DOUBLE AS median_days
FROM met GROUP BY ALL
"""
