"""Event rollup: recalls to one row per real-world event.

All fifteen columns come from a single ``groupBy('event_id').agg(...)``: one
shuffle on ``event_id``, with every aggregate partially evaluated map-side.
That matters for skew: one event can hold a large share of all filings, and
partial aggregation collapses it to one buffer per input partition before the
shuffle, so no task ever sees the hot event's raw rows.

Rules:

* ``status``: least resolved by rank (Ongoing, Completed, Terminated; other 99);
* ``classification_primary``: most severe by rank (Class I .. Not Yet Classified; other 99);
  equal ranks with different values go to the row with the smallest recall_number;
* ``reason_category_primary``: most frequent category, ties to the smallest label;
* first values: the non-NULL value of the row with the smallest recall_number;
* ``event_termination_date``: latest termination date, only if every row's
  status is exactly 'Terminated' (computed from the rows, never from the
  rolled-up status).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.functions import rank_of
from recallspark.operators.cleaning import RECALLS_FROM_RAW_SQL
from recallspark.schemas import RECALL_EVENTS_COLUMNS


def _ranked_pick(value: str, ranks: dict[str, int]) -> Column:
    """Value with the lowest (rank, recall_number), NULL values after non-NULL on full ties."""
    c = F.col(value)
    key = F.struct(
        rank_of(c, ranks).alias("rank"),
        F.col("recall_number").alias("n"),
        c.isNull().alias("missing"),
        c.alias("v"),
    )
    return F.min_by(c, key)


def _first_value(value: str) -> Column:
    """Non-NULL value of the row with the smallest recall_number (then smallest value)."""
    c = F.col(value)
    return F.min_by(c, F.when(c.isNotNull(), F.struct(F.col("recall_number").alias("n"), c.alias("v"))))


def rollup_aggregates() -> list[Column]:
    """The rollup's aggregate expressions, in output order after event_id."""
    all_terminated = F.bool_and(F.coalesce(F.col("status") == F.lit(rules.TERMINATED), F.lit(False)))
    return [
        F.count(F.lit(1)).cast("long").alias("num_recalls"),
        _ranked_pick("status", rules.STATUS_RANK).alias("status"),
        _ranked_pick("classification", rules.CLASSIFICATION_RANK).alias("classification_primary"),
        F.size(F.collect_set("classification")).cast("long").alias("distinct_classifications"),
        F.mode("reason_category", deterministic=True).alias("reason_category_primary"),
        F.size(F.collect_set("reason_category")).cast("long").alias("distinct_reason_categories"),
        *[_first_value(c).alias(c) for c in rules.FIRST_VALUE_COLUMNS],
        F.min("recall_initiation_date").alias("first_recall_initiation_date"),
        F.max("recall_initiation_date").alias("last_recall_initiation_date"),
        F.min("report_date").alias("earliest_report_date"),
        F.when(all_terminated, F.max("termination_date")).alias("event_termination_date"),
    ]


def build_recall_events(recalls: DataFrame, *more: Column) -> DataFrame:
    """One row per non-NULL event_id with the 15 event columns, and after them
    any further aggregates over the event's recalls."""
    rolled = recalls.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(*rollup_aggregates(), *more)
    return rolled.select(*RECALL_EVENTS_COLUMNS, *rolled.columns[len(RECALL_EVENTS_COLUMNS):])


def terminated_without_date(events: DataFrame) -> DataFrame:
    """Events whose rolled-up status is 'Terminated' but that carry no date.

    The date is left NULL, never imputed: either some row's status is an
    unknown spelling of rank 99 or no row has a termination date.
    """
    return events.where(
        (F.col("status") == F.lit(rules.TERMINATED)) & F.col("event_termination_date").isNull()
    ).select("event_id", "num_recalls")


def events_report(recalls: DataFrame, events: DataFrame) -> DataFrame:
    """One-row audit of the rollup.

    The id list of terminated events without a date is gathered with
    ``collect_list`` inside an aggregate; it holds only those anomalies.
    """
    recall_side = recalls.agg(F.count(F.lit(1)).cast("long").alias("input_recall_rows"))
    missing = (F.col("status") == F.lit(rules.TERMINATED)) & F.col("event_termination_date").isNull()
    event_side = events.agg(
        F.count(F.lit(1)).cast("long").alias("output_event_rows"),
        F.count_if(F.col("distinct_classifications") > 1).cast("long").alias("events_with_multiple_classifications"),
        F.count_if(F.col("distinct_reason_categories") > 1).cast("long").alias("events_with_multiple_reason_categories"),
        F.count_if(~F.col("status").eqNullSafe(F.lit(rules.TERMINATED))).cast("long").alias("events_not_fully_terminated"),
        F.count_if(missing).cast("long").alias("terminated_missing_date_count"),
        F.sort_array(F.collect_list(F.when(missing, F.col("event_id")))).alias("terminated_missing_date_ids"),
        F.max("num_recalls").cast("long").alias("max_recalls_in_a_single_event"),
    )
    return recall_side.crossJoin(event_side).select(
        "input_recall_rows",
        "output_event_rows",
        "events_with_multiple_classifications",
        "events_with_multiple_reason_categories",
        "events_not_fully_terminated",
        "terminated_missing_date_count",
        "terminated_missing_date_ids",
        "max_recalls_in_a_single_event",
    )


# --- DuckDB reference SQL.


def _rank_sql(column: str, ranks: dict[str, int]) -> str:
    arms = " ".join(f"WHEN {column} = '{k}' THEN {v}" for k, v in ranks.items())
    return f"CASE {arms} ELSE {rules.UNKNOWN_RANK} END"


RECALL_EVENTS_FROM_RECALLS_SQL = f"""
SELECT
  e.event_id,
  e.num_recalls,
  s.status,
  c.classification_primary,
  e.distinct_classifications,
  m.reason_category_primary,
  e.distinct_reason_categories,
  f.voluntary_mandated, f.recalling_firm, f.state, f.country,
  e.first_recall_initiation_date, e.last_recall_initiation_date, e.earliest_report_date,
  e.event_termination_date
FROM (
  SELECT event_id,
         count(*)::BIGINT AS num_recalls,
         count(DISTINCT classification)::BIGINT AS distinct_classifications,
         count(DISTINCT reason_category)::BIGINT AS distinct_reason_categories,
         min(recall_initiation_date) AS first_recall_initiation_date,
         max(recall_initiation_date) AS last_recall_initiation_date,
         min(report_date) AS earliest_report_date,
         CASE WHEN bool_and(coalesce(status = 'Terminated', false)) THEN max(termination_date) END
           AS event_termination_date
  FROM recalls WHERE event_id IS NOT NULL GROUP BY event_id
) e
JOIN (
  SELECT event_id, status FROM (
    SELECT event_id, status, row_number() OVER (PARTITION BY event_id ORDER BY
      {_rank_sql('status', rules.STATUS_RANK)}, recall_number, status IS NULL, status) AS rn
    FROM recalls WHERE event_id IS NOT NULL) WHERE rn = 1
) s USING (event_id)
JOIN (
  SELECT event_id, classification AS classification_primary FROM (
    SELECT event_id, classification, row_number() OVER (PARTITION BY event_id ORDER BY
      {_rank_sql('classification', rules.CLASSIFICATION_RANK)}, recall_number, classification IS NULL, classification) AS rn
    FROM recalls WHERE event_id IS NOT NULL) WHERE rn = 1
) c USING (event_id)
JOIN (
  SELECT event_id, reason_category AS reason_category_primary FROM (
    SELECT event_id, reason_category, row_number() OVER (PARTITION BY event_id ORDER BY n DESC, reason_category) AS rn
    FROM (SELECT event_id, reason_category, count(*) AS n FROM recalls
          WHERE event_id IS NOT NULL AND reason_category IS NOT NULL GROUP BY ALL)) WHERE rn = 1
) m USING (event_id)
JOIN (
  SELECT event_id,
    arg_min(voluntary_mandated, (recall_number, voluntary_mandated)) FILTER (WHERE voluntary_mandated IS NOT NULL) AS voluntary_mandated,
    arg_min(recalling_firm, (recall_number, recalling_firm)) FILTER (WHERE recalling_firm IS NOT NULL) AS recalling_firm,
    arg_min(state, (recall_number, state)) FILTER (WHERE state IS NOT NULL) AS state,
    arg_min(country, (recall_number, country)) FILTER (WHERE country IS NOT NULL) AS country
  FROM recalls WHERE event_id IS NOT NULL GROUP BY event_id
) f USING (event_id)
"""

RECALL_EVENTS_CTES_SQL = f"""
recalls AS ({RECALLS_FROM_RAW_SQL}),
recall_events AS ({RECALL_EVENTS_FROM_RECALLS_SQL})
"""

BUILD_RECALL_EVENTS_SQL = f"WITH {RECALL_EVENTS_CTES_SQL} SELECT * FROM recall_events"

TERMINATED_WITHOUT_DATE_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT event_id, num_recalls FROM recall_events
WHERE status = 'Terminated' AND event_termination_date IS NULL
"""

EVENTS_REPORT_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT
  (SELECT count(*) FROM recalls)::BIGINT AS input_recall_rows,
  count(*)::BIGINT AS output_event_rows,
  count(*) FILTER (WHERE distinct_classifications > 1)::BIGINT AS events_with_multiple_classifications,
  count(*) FILTER (WHERE distinct_reason_categories > 1)::BIGINT AS events_with_multiple_reason_categories,
  count(*) FILTER (WHERE status IS DISTINCT FROM 'Terminated')::BIGINT AS events_not_fully_terminated,
  count(*) FILTER (WHERE status = 'Terminated' AND event_termination_date IS NULL)::BIGINT
    AS terminated_missing_date_count,
  coalesce(list_sort(list(event_id) FILTER (WHERE status = 'Terminated' AND event_termination_date IS NULL)),
           []::BIGINT[]) AS terminated_missing_date_ids,
  max(num_recalls)::BIGINT AS max_recalls_in_a_single_event
FROM recall_events
"""
