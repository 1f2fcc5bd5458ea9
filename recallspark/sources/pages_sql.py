"""DuckDB reference SQL for page ingestion, pull manifests, the refresh merge
and the weekly counts, over views named after the landed tables."""

from __future__ import annotations

from recallspark.operators.cleaning import RECALLS_FROM_RAW_SQL
from recallspark.operators.rollup import RECALL_EVENTS_CTES_SQL, RECALL_EVENTS_FROM_RECALLS_SQL
from recallspark.operators.summaries_sql import FAQ_MEGA_EVENTS_SQL, FAQ_OTHER_SHARE_SQL, FAQ_VOLUNTARY_SHARE_SQL, KPIS_SQL
from recallspark.schemas import RAW_RECORD_FIELDS

_RECORD_TYPE = "[{" + ", ".join(f'"{f}": "VARCHAR"' for f in RAW_RECORD_FIELDS) + "}]"

READABLE_PAGES_SQL = f"""
SELECT page_name, pull_id, fetched_at, http_status, body,
       from_json(json_extract(body, '$.results'), '{_RECORD_TYPE}') AS results
FROM recall_pages
WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
"""

PAGE_RECORDS_SQL = f"""
SELECT page_name, pull_id::BIGINT AS pull_id, timezone('UTC', fetched_at) AS fetched_at, (u.i - 1)::INTEGER AS page_pos,
       {", ".join(f"u.r.{f} AS {f}" for f in RAW_RECORD_FIELDS)}
FROM ({READABLE_PAGES_SQL}) p,
     LATERAL (SELECT unnest(p.results) AS r, unnest(range(1, len(p.results) + 1)) AS i) u
"""

INGEST_RECALL_PAGES_SQL = PAGE_RECORDS_SQL

PULL_MANIFEST_SUMMARY_SQL = f"""
WITH r AS ({READABLE_PAGES_SQL}),
a AS (SELECT pull_id, timezone('UTC', min(fetched_at)) AS first_fetched_at,
             timezone('UTC', max(fetched_at)) AS last_fetched_at
      FROM recall_pages GROUP BY pull_id),
g AS (SELECT pull_id, list_sort(list(DISTINCT page_name)) AS pages, sum(len(results))::BIGINT AS records
      FROM r GROUP BY pull_id)
SELECT a.pull_id::BIGINT AS pull_id, coalesce(g.pages, []::VARCHAR[]) AS pages,
       len(coalesce(g.pages, []::VARCHAR[]))::INTEGER AS page_count, coalesce(g.records, 0)::BIGINT AS records,
       a.first_fetched_at, a.last_fetched_at, p.total_reported_by_api::BIGINT AS total_reported_by_api,
       p.years_covered::INTEGER[] AS years_covered
FROM a LEFT JOIN g USING (pull_id) LEFT JOIN pulls p USING (pull_id)
"""

MANIFEST_PULL_DATE_SQL = """
SELECT pull_id::BIGINT AS pull_id, substr(pulled_at, 1, 10) AS pull_date FROM pulls
"""

_CLEAN_PAGES_SQL = RECALLS_FROM_RAW_SQL.replace(
    "FROM recall_raw", f"FROM ({PAGE_RECORDS_SQL}) pr"
).replace("SELECT\n  recall_number,", "SELECT\n  page_name, page_pos, fetched_at, recall_number,", 1)

_CLEAN_BASE_SQL = RECALLS_FROM_RAW_SQL.replace(
    "SELECT\n  recall_number,", "SELECT\n  page_name, page_pos, recall_number,", 1
)

_COLS = (
    "recall_number, event_id, status, classification, voluntary_mandated, initial_firm_notification, "
    "reason_category, reason_for_recall, recalling_firm, city, state, state_raw, country, product_description, "
    "product_quantity, distribution_pattern, recall_initiation_date, center_classification_date, report_date, "
    "termination_date"
)

_VERSIONS_SQL = f"""
v AS (
  SELECT {_COLS}, 0 AS tier, NULL::TIMESTAMPTZ AS fetched, page_name AS page, page_pos::INTEGER AS pos
  FROM ({_CLEAN_BASE_SQL}) b
  UNION ALL
  SELECT {_COLS}, 1 AS tier, fetched_at AS fetched, page_name AS page, page_pos AS pos FROM ({_CLEAN_PAGES_SQL}) r),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY recall_number, tier
                               ORDER BY fetched DESC NULLS LAST, page DESC, pos DESC,
                                        {", ".join(c + " DESC NULLS LAST" for c in _COLS.split(", "))}) AS rn_tier
  FROM v)
"""

MERGE_REFRESH_PULL_SQL = f"""
WITH {_VERSIONS_SQL},
best AS (SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY tier DESC) AS rn FROM ranked WHERE rn_tier = 1)
SELECT {_COLS}, CASE WHEN tier = 1 THEN 'refresh' ELSE 'base' END AS source FROM best WHERE rn = 1
"""

REFRESH_STATUS_CHANGES_SQL = f"""
WITH {_VERSIONS_SQL},
o AS (SELECT recall_number, status, termination_date FROM ranked WHERE rn_tier = 1 AND tier = 0),
n AS (SELECT recall_number, event_id, status, termination_date FROM ranked WHERE rn_tier = 1 AND tier = 1)
SELECT n.recall_number, n.event_id, o.status AS old_status, n.status AS new_status,
       o.termination_date AS old_termination_date, n.termination_date AS new_termination_date
FROM n JOIN o USING (recall_number)
WHERE o.status IS DISTINCT FROM n.status OR o.termination_date IS DISTINCT FROM n.termination_date
"""

STREAM_RECALL_COUNTS_BY_REPORT_WEEK_SQL = f"""
WITH recalls AS ({RECALLS_FROM_RAW_SQL})
SELECT date_trunc('week', report_date)::DATE AS week_start, count(*)::BIGINT AS recalls,
       count(*) FILTER (WHERE classification = 'Class I')::BIGINT AS class_i
FROM recalls WHERE report_date IS NOT NULL GROUP BY 1
"""

REFRESH_RECALL_EVENTS_SQL = f"""
WITH recalls AS ({MERGE_REFRESH_PULL_SQL}),
recall_events AS ({RECALL_EVENTS_FROM_RECALLS_SQL}),
refreshed AS (SELECT event_id, bool_or(source = 'refresh') AS refreshed FROM recalls WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT e.*, r.refreshed FROM recall_events e JOIN refreshed r USING (event_id)
"""

RECALL_VERSION_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL},
seen AS (
  SELECT recall_number, tier, fetched, status, classification, termination_date,
         coalesce(fetched, (SELECT pulled_at::TIMESTAMPTZ FROM pulls WHERE pull_id = 1)) AS valid_from
  FROM (SELECT *, row_number() OVER (PARTITION BY recall_number, tier, fetched ORDER BY page DESC, pos DESC,
                                     {", ".join(c + " DESC NULLS LAST" for c in _COLS.split(", "))}) AS rn_time FROM v)
  WHERE rn_time = 1),
marked AS (
  SELECT *, row_number() OVER w = 1
         OR lag(status) OVER w IS DISTINCT FROM status OR lag(classification) OVER w IS DISTINCT FROM classification
         OR lag(termination_date) OVER w IS DISTINCT FROM termination_date AS changed
  FROM seen WINDOW w AS (PARTITION BY recall_number ORDER BY tier, fetched))
SELECT recall_number, (row_number() OVER w)::INTEGER AS version, status, classification, termination_date,
       timezone('UTC', valid_from) AS valid_from, timezone('UTC', lead(valid_from) OVER w) AS valid_to
FROM marked WHERE changed WINDOW w AS (PARTITION BY recall_number ORDER BY tier, fetched)
"""

RECALLED_UPCS_SQL = rf"""
WITH recalls AS ({MERGE_REFRESH_PULL_SQL}),
c AS (SELECT *, unnest(regexp_extract_all(product_description, '(?i)UPC[\s\x{{0B}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}:#-]*([0-9](?:[ -]?[0-9])*)', 1)) AS code FROM recalls)
SELECT DISTINCT replace(replace(code, ' ', ''), '-', '') AS upc, recall_number, recalling_firm, classification, status, recall_initiation_date
FROM c WHERE length(replace(replace(code, ' ', ''), '-', '')) BETWEEN 8 AND 14
"""


def _figures_sql(merged: str, value: str) -> str:
    """Headline figures over merged recalls, a row each."""
    ctes = f"recalls AS ({merged}), recall_events AS ({RECALL_EVENTS_FROM_RECALLS_SQL})"
    panels = [f"({sql.replace(RECALL_EVENTS_CTES_SQL, ctes)})" for sql in (KPIS_SQL, FAQ_OTHER_SHARE_SQL, FAQ_MEGA_EVENTS_SQL, FAQ_VOLUNTARY_SHARE_SQL)]
    return f"UNPIVOT (SELECT COLUMNS(* EXCLUDE (date_min, date_max))::DOUBLE FROM {', '.join(panels)}) ON * INTO NAME figure VALUE {value}"


PUBLISH_REFRESH_SQL = f"""
SELECT figure, refreshed, previous
FROM ({_figures_sql(MERGE_REFRESH_PULL_SQL, "refreshed")})
JOIN ({_figures_sql(MERGE_REFRESH_PULL_SQL.replace("FROM recall_pages", "FROM (FROM recall_pages WHERE false)"), "previous")}) USING (figure)
"""
