"""How long recalls stay open, counting those that are still open.

Rows are reduced to a histogram of days or months first; running totals then
go over the histogram, whose size doesn't grow with the number of recalls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.operators.cleaning import RECALLS_FROM_RAW_SQL


#: Recalls that began earlier don't count in trends.
FIRST_MONTH = "2004-01-01"


def with_pull_date(recalls: DataFrame, pulls: DataFrame) -> DataFrame:
    """Recalls with ``_pulled``, the date of the base pull."""
    date = pulls.where(F.col("pull_id") == F.lit(1)).agg(F.max(F.substring("pulled_at", 1, 10)).try_cast("date").alias("_pulled"))
    return recalls.crossJoin(F.broadcast(date))


def has_lifetime() -> Column:
    """Recalls of the three severity classes of which it is known how long they were open at least."""
    closed_some_day = F.col("status").eqNullSafe(F.lit(rules.TERMINATED)) & F.col("termination_date").isNull()
    return F.col("classification").isin(list(rules.SEVERITY_CLASSES)) & F.col("recall_initiation_date").isNotNull() & ~closed_some_day


def resolution_survival(recalls: DataFrame, pulls: DataFrame) -> DataFrame:
    """Share of recalls still open after each number of days (the product-limit estimate), by severity class.

    A recall that was still open at the pull tells only that it took longer; it
    counts among those at risk up to that day."""
    end = F.coalesce("termination_date", "_pulled")
    days = with_pull_date(recalls.where(has_lifetime()), pulls).select("classification", F.datediff(end, "recall_initiation_date").alias("days"), F.col("termination_date").isNotNull().alias("_ended"))
    histogram = days.where(F.col("days") >= 0).groupBy("classification", "days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_ended").alias("ended"))
    by_days = Window.partitionBy("classification").orderBy("days")
    later = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = histogram.withColumn("at_risk", F.sum("_n").over(later)).where(F.col("ended") > 0)
    stayed = F.lit(1.0) - F.col("ended") / F.col("at_risk")
    return at_risk.select("classification", "days", "at_risk", "ended", F.product(stayed).over(by_days).alias("open_share"))


def open_recalls_by_month(recalls: DataFrame, pulls: DataFrame) -> DataFrame:
    """Recalls opened, closed and still open in each whole month before the pull, by severity class."""
    given = with_pull_date(recalls.where(has_lifetime() & (F.col("termination_date").isNull() | (F.col("termination_date") >= F.col("recall_initiation_date")))), pulls)
    month = lambda c: F.trunc(c, "month")
    moves = F.array(F.struct(month("recall_initiation_date").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                    F.struct(month("termination_date").alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    counted = given.select("classification", "_pulled", F.explode(moves).alias("_m")).where(F.col("_m.month").isNotNull()).groupBy("classification", "_m.month").agg(
        F.sum("_m.opened").alias("opened"), F.sum("_m.closed").alias("closed"))
    span = with_pull_date(counted.where(F.col("opened") > 0).agg(F.min("month").alias("_first")), pulls)
    last = F.add_months(month("_pulled"), -1)
    # A row a class and month, those without changes too.
    months = span.where(F.col("_first") <= last).select(
        F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("month")).withColumn("classification", F.explode(F.array(*map(F.lit, rules.SEVERITY_CLASSES))))
    by_month = Window.partitionBy("classification").orderBy("month")
    filled = months.join(counted, ["classification", "month"], "left").fillna(0, ["opened", "closed"])
    return filled.select("classification", "month", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(by_month).alias("open_at_end"))


def expected_recalls_by_month(recalls: DataFrame, pulls: DataFrame) -> DataFrame:
    """Recalls reported for each month, and how many to expect once late reports are in.

    A month is expected to grow from its age on as older months did (the
    chain-ladder estimate). Growth by a delay of k months is one plus the recalls
    reported after k months, for each that was known before then in a month old
    enough to tell. Everything past the first count works on months, not recalls.
    """
    month = lambda c: F.trunc(c, "month")
    last = F.add_months(month("_pulled"), -1)
    apart = lambda a, b: F.months_between(b, a).cast("int")
    given = with_pull_date(recalls, pulls).select(month("recall_initiation_date").alias("month"), month("report_date").alias("_reported"), last.alias("_last")).where(
        (F.col("month") >= F.lit(FIRST_MONTH).cast("date")) & (F.col("_reported") >= F.col("month")) & (F.col("_reported") <= F.col("_last")))
    counted = given.groupBy("month", apart("month", "_last").alias("_age"), apart("month", "_reported").alias("_delay")).agg(F.count(F.lit(1)).alias("_n"))
    # A recall becomes known at its delay, and tells nothing about delays above its month's age.
    steps = F.array(F.struct(F.col("_delay").alias("k"), F.col("_n").alias("come"), F.lit(0).cast("long").alias("gone")),
                    F.struct(F.col("_age").alias("k"), F.lit(0).cast("long").alias("come"), F.col("_n").alias("gone")))
    by_delay = counted.select(F.explode(steps).alias("_s")).groupBy("_s.k").agg(F.sum("_s.come").alias("come"), F.sum("_s.gone").alias("gone"))
    # One row a month of delay, so one task can order them all.
    in_order = Window.orderBy("k")
    known = F.sum(F.col("come") - F.col("gone")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    growth = by_delay.select("k", F.when(known > 0, F.lit(1.0) + F.col("come") / known).otherwise(1.0).alias("_growth")).select(
        F.col("k").alias("_age"), F.coalesce(F.product("_growth").over(in_order.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0)).alias("_growth"))
    months = counted.groupBy("month", "_age").agg(F.sum("_n").alias("reported"))
    return months.join(growth, "_age").select("month", "reported", (F.col("reported") * F.col("_growth")).alias("expected"))


# --- DuckDB reference SQL.

_GIVEN = f"""
recalls AS ({RECALLS_FROM_RAW_SQL}),
given AS (
  SELECT r.*, (SELECT substr(pulled_at, 1, 10)::DATE FROM pulls WHERE pull_id = 1) AS pulled FROM recalls r
  WHERE classification IN ('Class I', 'Class II', 'Class III') AND recall_initiation_date IS NOT NULL
    AND (termination_date IS NOT NULL OR status IS DISTINCT FROM 'Terminated'))
"""

RESOLUTION_SURVIVAL_SQL = f"""
WITH {_GIVEN},
d AS (SELECT classification, coalesce(termination_date, pulled) - recall_initiation_date AS days, termination_date IS NOT NULL AS over FROM given),
e AS (SELECT classification, days, count(*) FILTER (WHERE over) AS ended FROM d WHERE days >= 0 GROUP BY ALL HAVING count(*) FILTER (WHERE over) > 0),
r AS (SELECT e.*, (SELECT count(*) FROM d WHERE d.classification = e.classification AND d.days >= e.days) AS at_risk FROM e)
SELECT classification, days::INTEGER AS days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY classification ORDER BY days) AS open_share FROM r
"""

OPEN_RECALLS_BY_MONTH_SQL = f"""
WITH {_GIVEN},
g AS (SELECT * FROM given WHERE termination_date IS NULL OR termination_date >= recall_initiation_date),
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(recall_initiation_date)) FROM g),
                                    (SELECT date_trunc('month', max(pulled)) - INTERVAL 1 MONTH FROM g), INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT unnest(['Class I', 'Class II', 'Class III']) AS classification)
SELECT c.classification, m.month,
       (SELECT count(*) FROM g WHERE g.classification = c.classification AND date_trunc('month', recall_initiation_date) = m.month) AS opened,
       (SELECT count(*) FROM g WHERE g.classification = c.classification AND date_trunc('month', termination_date) = m.month) AS closed,
       (SELECT count(*) FROM g WHERE g.classification = c.classification AND recall_initiation_date < m.month + INTERVAL 1 MONTH
          AND (termination_date IS NULL OR termination_date >= m.month + INTERVAL 1 MONTH)) AS open_at_end
FROM m CROSS JOIN c
"""

EXPECTED_RECALLS_BY_MONTH_SQL = f"""
WITH recalls AS ({RECALLS_FROM_RAW_SQL}),
l AS (SELECT date_trunc('month', substr(pulled_at, 1, 10)::DATE) - INTERVAL 1 MONTH AS last FROM pulls WHERE pull_id = 1),
g AS (SELECT date_trunc('month', recall_initiation_date)::DATE AS month, datediff('month', recall_initiation_date, report_date) AS delay, datediff('month', recall_initiation_date, last) AS age
      FROM recalls, l WHERE recall_initiation_date >= DATE '{FIRST_MONTH}' AND date_trunc('month', report_date) <= last AND datediff('month', recall_initiation_date, report_date) >= 0),
d AS (SELECT unnest(range(0, 600)) AS d),
w AS (SELECT d, count(*) FILTER (WHERE delay <= d + 1) AS above, count(*) FILTER (WHERE delay <= d) AS below FROM d JOIN g ON age >= d + 1 GROUP BY d),
m AS (SELECT month, age, count(*)::BIGINT AS reported FROM g GROUP BY ALL)
SELECT month, reported, reported * coalesce((SELECT product(CASE WHEN below = 0 THEN 1 ELSE above / below END) FROM w WHERE w.d >= m.age), 1) AS expected FROM m
"""
