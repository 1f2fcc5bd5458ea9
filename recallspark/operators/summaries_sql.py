"""DuckDB reference SQL for the dashboard panels, over views named after the
landed tables. Used by the tests to check the Spark panels row for row."""

from __future__ import annotations

from recallspark import rules
from recallspark.operators.rollup import RECALL_EVENTS_CTES_SQL


def pct_sql(num: str, den: str) -> str:
    """100 * num / den rounded half to even to one decimal, in integer arithmetic."""
    n = f"(1000 * ({num}))::HUGEINT"
    d = f"({den})::HUGEINT"
    q = f"({n} // NULLIF({d}, 0))"
    r = f"({n} - {q} * {d})"
    return (
        f"(({q} + CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} AND {q} % 2 <> 0 THEN 1 ELSE 0 END)"
        f" / 10.0)::DOUBLE"
    )


def bucket_label_sql(size: str) -> str:
    return (
        f"CASE WHEN {size} = 1 THEN '1 (single recall)' WHEN {size} <= 5 THEN '2–5' "
        f"WHEN {size} <= 20 THEN '6–20' WHEN {size} <= 100 THEN '21–100' ELSE '100+' END"
    )


def bucket_order_sql(size: str) -> str:
    return (
        f"(CASE WHEN {size} = 1 THEN 1 WHEN {size} <= 5 THEN 2 WHEN {size} <= 20 THEN 3 "
        f"WHEN {size} <= 100 THEN 4 ELSE 5 END)::INTEGER"
    )


BUCKET_DOMAIN_SQL = (
    "(VALUES ('1 (single recall)', 1), ('2–5', 2), ('6–20', 3), ('21–100', 4), ('100+', 5)) AS b(bucket, bucket_order)"
)

CLASSES_SQL = ", ".join(f"'{c}'" for c in rules.SEVERITY_CLASSES)
DAYS_SQL = "datediff('day', recall_initiation_date, termination_date)"

KPIS_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT r.total_recalls, e.total_events, {pct_sql('r.ci', 'r.total_recalls')} AS pct_class_i,
       r.date_min, r.date_max, r.nyc AS not_yet_classified_count, e.max_event_size
FROM (SELECT count(*)::BIGINT AS total_recalls, count(*) FILTER (WHERE classification = 'Class I') AS ci,
             min(recall_initiation_date) AS date_min, max(recall_initiation_date) AS date_max,
             count(*) FILTER (WHERE classification = 'Not Yet Classified')::BIGINT AS nyc FROM recalls) r,
     (SELECT count(*)::BIGINT AS total_events, max(num_recalls)::BIGINT AS max_event_size FROM recall_events) e
"""

DASHBOARD_HEADLINE_TEXTS_SQL = f"""
SELECT format('{{:,}}', total_recalls) AS total_recalls, format('{{:,}}', total_events) AS total_events, date_min::VARCHAR AS date_min, date_max::VARCHAR AS date_max,
       (SELECT substr(pulled_at, 1, 10) FROM pulls WHERE pull_id = 1) AS pull_date, not_yet_classified_count::VARCHAR AS not_yet_classified_count,
       max_event_size::VARCHAR AS max_event_size
FROM ({KPIS_SQL})
"""

TOP_STATES_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT rank, state, recalls FROM (
  SELECT (row_number() OVER (ORDER BY recalls DESC, state))::INTEGER AS rank, state, recalls
  FROM (SELECT state, count(*)::BIGINT AS recalls FROM recalls WHERE state IS NOT NULL GROUP BY state))
WHERE rank <= 15
"""

YEARLY_SEVERITY_PIVOT_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT year(recall_initiation_date)::INTEGER AS year,
       count(*) FILTER (WHERE classification = 'Class I')::BIGINT AS class_i,
       count(*) FILTER (WHERE classification = 'Class II')::BIGINT AS class_ii,
       count(*) FILTER (WHERE classification = 'Class III')::BIGINT AS class_iii
FROM recalls WHERE classification IN ({CLASSES_SQL}) AND recall_initiation_date IS NOT NULL
GROUP BY 1
"""

REASON_COUNTS_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT reason_category, count(*)::BIGINT AS recalls FROM recalls GROUP BY 1
"""


def box_stats_sql(keys: list[str], with_domain: bool) -> str:
    k = ", ".join(keys)
    where = " AND state IS NOT NULL" if "state" in keys else ""
    body = f"""
WITH {RECALL_EVENTS_CTES_SQL},
d AS (SELECT {k}, {DAYS_SQL} AS days FROM recalls
      WHERE classification IN ({CLASSES_SQL}) AND {DAYS_SQL} IS NOT NULL{where}),
s AS (SELECT {k}, count(*) AS n, quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS q2,
             quantile_cont(days, 0.75) AS q3, max(days) AS mx FROM d GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s),
w AS (SELECT {", ".join('d.' + x for x in keys)},
             min(days) FILTER (WHERE days BETWEEN lo AND hi) AS wlo,
             max(days) FILTER (WHERE days BETWEEN lo AND hi) AS whi,
             count(*) FILTER (WHERE days < lo OR days > hi) AS oc
      FROM d JOIN f USING ({k}) GROUP BY ALL)
"""
    cols = f"""
  coalesce(f.n, 0)::BIGINT AS n, round_even(f.q1, 1)::DOUBLE AS q1, round_even(f.q2, 1)::DOUBLE AS median,
  round_even(f.q3, 1)::DOUBLE AS q3, w.wlo::DOUBLE AS whisker_lo, w.whi::DOUBLE AS whisker_hi,
  f.mx::DOUBLE AS true_max, w.oc::BIGINT AS outlier_count, {pct_sql('w.oc', 'f.n')} AS outlier_pct"""
    if with_domain:
        return body + f"""
SELECT c.classification, {cols}
FROM (VALUES ('Class I'), ('Class II'), ('Class III')) c(classification)
LEFT JOIN f USING (classification) LEFT JOIN w USING (classification)
"""
    return body + f"""
SELECT {", ".join('f.' + x for x in keys)}, {cols}
FROM f JOIN w USING ({k})
"""


RESOLUTION_BOX_STATS_SQL = box_stats_sql(["classification"], True)
STATE_RESOLUTION_BOX_STATS_SQL = box_stats_sql(["state", "classification"], False)

EVENT_SIZE_HISTOGRAM_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL},
c AS (SELECT {bucket_label_sql('num_recalls')} AS bucket, count(*) AS n FROM recall_events GROUP BY 1)
SELECT b.bucket, b.bucket_order::INTEGER AS bucket_order, coalesce(c.n, 0)::BIGINT AS events
FROM {BUCKET_DOMAIN_SQL} LEFT JOIN c USING (bucket)
"""

FAQ_TOP_STATE_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT t.state, t.recalls, {pct_sql('t.recalls', 'a.total')} AS pct
FROM (SELECT state, count(*)::BIGINT AS recalls FROM recalls WHERE state IS NOT NULL
      GROUP BY state ORDER BY recalls DESC, state LIMIT 1) t,
     (SELECT count(*) AS total FROM recalls) a
"""

FAQ_TOP_REASON_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT t.reason_category, t.recalls, {pct_sql('t.recalls', 'a.total')} AS pct
FROM (SELECT reason_category, count(*)::BIGINT AS recalls FROM recalls WHERE reason_category <> 'Other'
      GROUP BY 1 ORDER BY recalls DESC, reason_category LIMIT 1) t,
     (SELECT count(*) AS total FROM recalls) a
"""

FAQ_OTHER_SHARE_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT coalesce({pct_sql("count(*) FILTER (WHERE reason_category = 'Other')", 'count(*)')}, 0.0) AS other_pct
FROM recalls
"""

FAQ_MEGA_EVENTS_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT e.c::BIGINT AS mega_event_count, coalesce({pct_sql('e.s', 'a.total')}, 0.0) AS mega_event_recalls_pct
FROM (SELECT count(*) FILTER (WHERE num_recalls > 100) AS c,
             coalesce(sum(num_recalls) FILTER (WHERE num_recalls > 100), 0) AS s FROM recall_events) e,
     (SELECT count(*) AS total FROM recalls) a
"""

FAQ_VOLUNTARY_SHARE_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT coalesce({pct_sql("count(*) FILTER (WHERE voluntary_mandated = 'Voluntary: Firm initiated')", 'count(*)')}, 0.0)
         AS voluntary_pct,
       coalesce({pct_sql("count(*) FILTER (WHERE voluntary_mandated = 'FDA Mandated')", 'count(*)')}, 0.0)
         AS mandated_pct
FROM recalls
"""

DAYS_TO_TERMINATION_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT recall_number, classification, {DAYS_SQL}::INTEGER AS days_to_termination FROM recalls
"""

SEVERITY_MEASURES_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT recall_number, classification,
       (CASE WHEN classification = 'Class I' THEN 1 ELSE 0 END)::INTEGER AS is_class_i,
       (CASE WHEN classification = 'Class I' THEN 3 WHEN classification = 'Class II' THEN 2
             WHEN classification = 'Class III' THEN 1 ELSE 0 END)::INTEGER AS severity_score
FROM recalls
"""

EVENT_SIZE_BUCKET_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT event_id, num_recalls, {bucket_label_sql('num_recalls')} AS bucket, {bucket_order_sql('num_recalls')} AS bucket_order
FROM recall_events
"""

RECALLS_IN_DATE_RANGE_SQL = f"""
WITH {RECALL_EVENTS_CTES_SQL}
SELECT recall_number, event_id, classification, recall_initiation_date FROM recalls
WHERE recall_initiation_date BETWEEN DATE '2015-01-01' AND DATE '2019-12-31'
"""
