"""DuckDB reference SQL for the BI views, profiles and audits, over views
named after the landed tables."""

from __future__ import annotations

from recallspark import rules
from recallspark.operators.cleaning import RECALLS_FROM_RAW_SQL
from recallspark.operators.rollup import RECALL_EVENTS_CTES_SQL
from recallspark.operators.summaries_sql import (
    BUCKET_DOMAIN_SQL,
    CLASSES_SQL,
    DAYS_SQL,
    bucket_label_sql,
    pct_sql,
)
from recallspark.schemas import RAW_RECORD_FIELDS

_W = f"WITH {RECALL_EVENTS_CTES_SQL}"
_STATES = ", ".join(f"'{c}'" for c in rules.US_STATE_CODES)
_YEAR = "year(recall_initiation_date)::INTEGER"

STATE_METRIC_SQL = f"""
{_W},
s AS (SELECT state, count(*)::DOUBLE AS c,
             avg(CASE WHEN classification = 'Class I' THEN 1 ELSE 0 END)::DOUBLE AS i,
             avg(CASE WHEN classification = 'Class I' THEN 3 WHEN classification = 'Class II' THEN 2
                      WHEN classification = 'Class III' THEN 1 ELSE 0 END)::DOUBLE AS v
      FROM recalls WHERE state IS NOT NULL GROUP BY state)
SELECT state, 'Recall Count' AS metric, c AS value FROM s
UNION ALL SELECT state, '% Class I (Most Severe)', i FROM s
UNION ALL SELECT state, 'Avg Severity Score', v FROM s
"""

YEARLY_TREND_BY_CLASS_SQL = f"""
{_W}
SELECT {_YEAR} AS year, classification, count(*)::BIGINT AS recalls
FROM recalls WHERE recall_initiation_date IS NOT NULL GROUP BY ALL
"""

STATE_YEARLY_TREND_SQL = f"""
{_W}
SELECT state, {_YEAR} AS year, classification, count(*)::BIGINT AS recalls
FROM recalls WHERE state IS NOT NULL AND recall_initiation_date IS NOT NULL GROUP BY ALL
"""

REASON_YEARLY_TREND_SQL = f"""
{_W},
c AS (SELECT {_YEAR} AS year, reason_category, count(*)::BIGINT AS recalls
      FROM recalls WHERE recall_initiation_date IS NOT NULL GROUP BY ALL)
SELECT year, reason_category, recalls, {pct_sql('recalls', 'sum(recalls) OVER (PARTITION BY year)')} AS share FROM c
"""

REASON_BY_CLASS_SQL = f"""
{_W},
c AS (SELECT reason_category, classification, count(*)::BIGINT AS recalls FROM recalls GROUP BY ALL)
SELECT reason_category, classification, recalls,
       (sum(recalls) OVER (PARTITION BY reason_category))::BIGINT AS category_total FROM c
"""

BUCKET_SUMMARY_SQL = f"""
{_W}
SELECT b.bucket, b.bucket_order::INTEGER AS bucket_order, c.events, c.mx AS max_num_recalls,
       'Largest event in this bucket: up to ' || c.mx::VARCHAR || ' recalls' AS label
FROM {BUCKET_DOMAIN_SQL}
JOIN (SELECT {bucket_label_sql('num_recalls')} AS bucket, count(*)::BIGINT AS events, max(num_recalls)::BIGINT AS mx
      FROM recall_events GROUP BY 1) c USING (bucket)
"""

RESOLUTION_HISTOGRAM_SQL = f"""
{_W}
SELECT classification, (floor({DAYS_SQL} / 30.0) * 30)::INTEGER AS bin_start, count(*)::BIGINT AS recalls
FROM recalls WHERE {DAYS_SQL} IS NOT NULL GROUP BY ALL
"""

RELATE_RECALLS_EVENTS_SQL = f"""
{_W}
SELECT r.recall_number, r.event_id, r.classification, e.num_recalls AS event_num_recalls,
       e.status AS event_status, e.classification_primary AS event_classification_primary
FROM recalls r LEFT JOIN recall_events e ON r.event_id = e.event_id
"""

_SELECTION = "state = 'CA' AND recall_initiation_date BETWEEN DATE '2010-01-01' AND DATE '2020-12-31'"

CROSS_FILTER_RECALLS_SQL = f"""
{_W}
SELECT recall_number, event_id, state, reason_category, recall_initiation_date FROM recalls WHERE {_SELECTION}
"""

CROSS_FILTER_EVENTS_SQL = f"""
{_W}
SELECT event_id, num_recalls, status, {bucket_label_sql('num_recalls')} AS bucket FROM recall_events
WHERE event_id IN (SELECT event_id FROM recalls WHERE {_SELECTION} AND event_id IS NOT NULL)
"""

DRILL_DOWN_SQL = f"""
{_W}
SELECT (row_number() OVER (ORDER BY recall_initiation_date DESC NULLS LAST, recall_number ASC NULLS FIRST,
         status ASC NULLS FIRST, classification ASC NULLS FIRST, recalling_firm ASC NULLS FIRST,
         state ASC NULLS FIRST, product_description ASC NULLS FIRST))::BIGINT AS position,
       recall_number, recalling_firm, state, classification, reason_category, product_description,
       recall_initiation_date, status
FROM recalls WHERE reason_category = 'Listeria'
"""

STATE_TOP_REASON_SQL = f"""
{_W},
c AS (SELECT state, reason_category, count(*)::BIGINT AS n FROM recalls WHERE state IS NOT NULL GROUP BY ALL)
SELECT state, sum(n)::BIGINT AS recalls, arg_min(reason_category, (-n, reason_category)) AS top_category,
       arg_min(n, (-n, reason_category))::BIGINT AS top_category_recalls
FROM c GROUP BY state
"""

LARGEST_EVENT_CALLOUT_SQL = f"""
{_W}
SELECT event_id, num_recalls,
       CASE WHEN num_recalls = (SELECT max(num_recalls) FROM recall_events)
            THEN '⚠ Largest recall event in the dataset — ' || num_recalls::VARCHAR || ' recalls' END AS callout
FROM recall_events
"""

EVENT_YEARLY_COUNTS_SQL = f"""
{_W}
SELECT year(first_recall_initiation_date)::INTEGER AS year, count(*)::BIGINT AS events,
       sum(num_recalls)::BIGINT AS recalls,
       count(*) FILTER (WHERE classification_primary = 'Class I')::BIGINT AS class_i_events,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Terminated')::BIGINT AS open_events
FROM recall_events WHERE first_recall_initiation_date IS NOT NULL GROUP BY 1
"""


def _selection_histogram_sql(key: str) -> str:
    return f"""
{_W},
p AS (SELECT DISTINCT {key}, event_id FROM recalls WHERE {key} IS NOT NULL AND event_id IS NOT NULL),
c AS (SELECT p.{key}, {bucket_label_sql('e.num_recalls')} AS bucket, count(*) AS n
      FROM p JOIN recall_events e USING (event_id) GROUP BY ALL),
v AS (SELECT DISTINCT {key} FROM recalls WHERE {key} IS NOT NULL)
SELECT v.{key}, b.bucket, b.bucket_order::INTEGER AS bucket_order, coalesce(c.n, 0)::BIGINT AS events
FROM v CROSS JOIN {BUCKET_DOMAIN_SQL} LEFT JOIN c ON c.{key} = v.{key} AND c.bucket = b.bucket
"""


STATE_EVENT_SIZE_HISTOGRAM_SQL = _selection_histogram_sql("state")
CATEGORY_EVENT_SIZE_HISTOGRAM_SQL = _selection_histogram_sql("reason_category")

MIXED_EVENTS_DETAIL_SQL = f"""
{_W},
v AS (SELECT event_id,
             list_sort(list(DISTINCT classification) FILTER (WHERE classification IS NOT NULL)) AS classifications,
             list_sort(list(DISTINCT reason_category) FILTER (WHERE reason_category IS NOT NULL)) AS reason_categories
      FROM recalls WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT e.event_id, e.num_recalls, coalesce(v.classifications, []::VARCHAR[]) AS classifications,
       coalesce(v.reason_categories, []::VARCHAR[]) AS reason_categories, e.classification_primary
FROM recall_events e JOIN v USING (event_id)
WHERE e.distinct_classifications > 1 OR e.distinct_reason_categories > 1
"""

RESOLUTION_BY_YEAR_SQL = f"""
{_W}
SELECT {_YEAR} AS year, classification, count(*)::BIGINT AS n,
       quantile_cont({DAYS_SQL}, 0.5)::DOUBLE AS median_days, avg({DAYS_SQL})::DOUBLE AS mean_days
FROM recalls WHERE classification IN ({CLASSES_SQL}) AND {DAYS_SQL} IS NOT NULL GROUP BY ALL
"""

# ------------------------------------------------------------------ profiles

PROFILE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM recall_raw)::BIGINT AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'recall_raw')::INTEGER AS columns,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'recall_raw') AS column_names
"""

PROFILE_NULL_COUNTS_SQL = """
SELECT column_name, null_count::BIGINT AS null_count FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM recall_raw) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

PROFILE_DUPLICATE_KEYS_SQL = """
SELECT 'recall_number' AS key_column,
       ((SELECT count(*) FROM recall_raw) - (SELECT count(*) FROM (SELECT DISTINCT recall_number FROM recall_raw)))::BIGINT
         AS duplicate_rows
UNION ALL
SELECT 'event_id',
       ((SELECT count(*) FROM recall_raw) - (SELECT count(*) FROM (SELECT DISTINCT event_id FROM recall_raw)))::BIGINT
"""

PROFILE_VALUE_COUNTS_SQL = """
SELECT 'classification' AS column_name, classification AS value, count(*)::BIGINT AS n FROM recall_raw GROUP BY 2
UNION ALL SELECT 'status', status, count(*)::BIGINT FROM recall_raw GROUP BY 2
UNION ALL SELECT 'product_type', product_type, count(*)::BIGINT FROM recall_raw GROUP BY 2
UNION ALL SELECT 'voluntary_mandated', voluntary_mandated, count(*)::BIGINT FROM recall_raw GROUP BY 2
UNION ALL SELECT 'country', country, count(*)::BIGINT FROM recall_raw GROUP BY 2
"""

PROFILE_TOP_STATES_SQL = """
SELECT rank, state, n FROM (
  SELECT (row_number() OVER (ORDER BY n DESC, state ASC NULLS FIRST))::INTEGER AS rank, state, n
  FROM (SELECT state, count(*)::BIGINT AS n FROM recall_raw GROUP BY state))
WHERE rank <= 20
"""

PROFILE_ODD_LENGTH_STATES_SQL = """
SELECT state, count(*)::BIGINT AS n FROM recall_raw WHERE state IS NULL OR length(state) <> 2 GROUP BY state
"""

PROFILE_MALFORMED_DATES_SQL = """
SELECT recall_number, recall_initiation_date, recalling_firm, product_description FROM recall_raw
WHERE recall_initiation_date IS NULL OR length(recall_initiation_date) <> 8
"""

PROFILE_EMPTY_VS_NULL_SQL = """
SELECT 'recall_initiation_date' AS column_name,
       count(*) FILTER (WHERE recall_initiation_date = '')::BIGINT AS n_empty,
       count(*) FILTER (WHERE recall_initiation_date IS NULL)::BIGINT AS n_null FROM recall_raw
UNION ALL SELECT 'center_classification_date', count(*) FILTER (WHERE center_classification_date = ''),
       count(*) FILTER (WHERE center_classification_date IS NULL) FROM recall_raw
UNION ALL SELECT 'termination_date', count(*) FILTER (WHERE termination_date = ''),
       count(*) FILTER (WHERE termination_date IS NULL) FROM recall_raw
UNION ALL SELECT 'report_date', count(*) FILTER (WHERE report_date = ''),
       count(*) FILTER (WHERE report_date IS NULL) FROM recall_raw
"""


def _consistency_sql(column: str) -> str:
    return (
        f"SELECT '{column}' AS column_name, count(*)::BIGINT AS events, "
        f"count(*) FILTER (WHERE k_{column} > 1)::BIGINT AS mixed_events, "
        f"{pct_sql(f'count(*) FILTER (WHERE k_{column} > 1)', 'count(*)')} AS pct FROM g"
    )


_CONSISTENCY = ("recalling_firm", "state", "country", "voluntary_mandated", "classification", "reason_category")

PROFILE_GROUP_CONSISTENCY_SQL = f"""
WITH recalls AS ({RECALLS_FROM_RAW_SQL}),
g AS (SELECT event_id, {", ".join(f"count(DISTINCT {c}) AS k_{c}" for c in _CONSISTENCY)}
      FROM recalls WHERE event_id IS NOT NULL GROUP BY event_id)
{" UNION ALL ".join(_consistency_sql(c) for c in _CONSISTENCY)}
"""

# ------------------------------------------------------------------ audits

RECONCILE_COUNTS_SQL = f"""
{_W},
x AS (SELECT
  (SELECT max(total_reported_by_api) FROM pulls WHERE pull_id = 1) AS api_total,
  (SELECT count(DISTINCT recall_number) FROM recall_raw) AS raw_distinct,
  (SELECT count(*) FROM recall_raw) AS raw_rows,
  (SELECT count(*) FROM recalls) AS clean_rows,
  (SELECT count(*) FROM recalls WHERE event_id IS NOT NULL) AS keyed_rows,
  (SELECT coalesce(sum(num_recalls), 0) FROM recall_events) AS event_recalls,
  (SELECT count(*) FROM recall_events) AS event_rows,
  (SELECT sum(n) FROM (SELECT num_recalls, count(*) AS n FROM recall_events GROUP BY 1)) AS hist_events,
  (SELECT count(*) FROM recalls WHERE state IS NOT NULL AND state NOT IN ({_STATES})) AS bad_states)
SELECT c AS "check", e::BIGINT AS expected, a::BIGINT AS actual, (e IS NOT DISTINCT FROM a) AS ok FROM (
  SELECT 'api_total_vs_landed' AS c, api_total AS e, raw_distinct AS a FROM x
  UNION ALL SELECT 'clean_rows_vs_raw', raw_rows, clean_rows FROM x
  UNION ALL SELECT 'event_rows_vs_keyed_recalls', keyed_rows, event_recalls FROM x
  UNION ALL SELECT 'bucket_counts_vs_events', event_rows, hist_events FROM x
  UNION ALL SELECT 'invalid_states_left', 0, bad_states FROM x)
"""

_CONTENT = ", ".join(f"'{c}': {c}" for c in (*RAW_RECORD_FIELDS, "openfda"))

DUPLICATE_RECALL_NUMBERS_SQL = f"""
SELECT recall_number, count(*)::BIGINT AS copies, count(DISTINCT {{{_CONTENT}}})::BIGINT AS versions,
       count(DISTINCT page_name)::BIGINT AS pages
FROM recall_raw GROUP BY recall_number HAVING count(*) > 1
"""

STATE_CLEANING_AUDIT_SQL = f"""
SELECT state AS state_raw, country, count(*)::BIGINT AS rows,
       coalesce(country = 'United States' AND state IN ({_STATES}), false) AS kept
FROM recall_raw GROUP BY state, country
"""

RESIDUAL_REASON_TERMS_SQL = f"""
WITH recalls AS ({RECALLS_FROM_RAW_SQL}),
w AS (SELECT unnest(list_distinct(list_filter(regexp_extract_all(lower(reason_for_recall), '\\p{{L}}+'),
                                              lambda x: length(x) >= 3))) AS word
      FROM recalls WHERE reason_category = 'Other' AND reason_for_recall IS NOT NULL),
c AS (SELECT word, count(*)::BIGINT AS rows FROM w GROUP BY word)
SELECT rank, word, rows FROM (
  SELECT (row_number() OVER (ORDER BY rows DESC, word))::INTEGER AS rank, word, rows FROM c) WHERE rank <= 50
"""
