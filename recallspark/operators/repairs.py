"""Repairs that the data themselves suggest: mistyped dates and spellings of one firm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallspark.functions import parse_ymd

#: Years in which recalls can have begun.
FIRST_DAY, LAST_DAY = "2004-01-01", "2026-12-31"
#: 29 February can be missing for eight years in a row, as around 1900.
LONGEST_GAP = 8


def latest_with_month_and_day(month_day: Column, bound: Column) -> Column:
    """The latest real date with this month and day (MMdd) that is not after ``bound``."""
    year = lambda back: F.lpad((F.year(bound) - back).cast("string"), 4, "0")
    dates = F.transform(F.sequence(F.lit(0), F.lit(LONGEST_GAP)), lambda back: F.try_to_date(F.concat(year(back), month_day), "yyyyMMdd"))
    return F.get(F.filter(dates, lambda d: d <= bound), F.lit(0))


def propose_date_repairs(raw: DataFrame) -> DataFrame:
    """Records whose initiation date can't be right, each with the date that its own later dates justify.

    Slips of the year are the common ones, so month and day are kept, and the
    year is the last in which the recall could have begun before it was
    classified and reported. Without both of these dates, or with a text that
    has no eight digits, the date stays open."""
    text = F.col("recall_initiation_date")
    digits = F.replace(text, F.lit("-"), F.lit(""))
    bound = F.when(F.col("center_classification_date").isNotNull() & F.col("report_date").isNotNull(), F.least("center_classification_date", "report_date"))
    suspect = raw.where(parse_ymd(text, FIRST_DAY, LAST_DAY).isNull()).select(
        "recall_number", "page_name", F.col("page_pos").cast("int"), text.alias("initiation_text"), parse_ymd("center_classification_date").alias("center_classification_date"),
        parse_ymd("report_date").alias("report_date"), F.when(digits.rlike(r"\A[0-9]{8}\z"), F.right(digits, F.lit(4))).alias("_month_day"))
    return suspect.withColumn("proposed_date", latest_with_month_and_day(F.col("_month_day"), bound)).drop("_month_day")


def firm_key(name: Column) -> Column:
    """What spellings of one firm have in common: full stops, commas, case and white space don't count."""
    return F.lower(F.trim(F.regexp_replace(F.translate(name, ".,", ""), r"(?U)\s+", " ")))


def standardise_firms(raw: DataFrame) -> DataFrame:
    """Each spelling of a firm with the firm's most frequent one.

    Rows are counted by spelling first; all further work is on distinct spellings."""
    spellings = raw.groupBy(F.col("recalling_firm").alias("spelling")).agg(F.count(F.lit(1)).alias("recalls")).withColumn("_key", firm_key(F.col("spelling"))).where(F.col("_key") != "")
    firms = spellings.groupBy("_key").agg(F.min(F.struct(-F.col("recalls"), "spelling"))["spelling"].alias("firm_name"), F.sum("recalls").alias("firm_recalls"))
    return spellings.join(firms, "_key").select("spelling", "firm_name", "recalls", "firm_recalls")


# --- DuckDB reference SQL.

_DATE = "CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') AND try_strptime({0}, '%Y%m%d')::DATE BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN try_strptime({0}, '%Y%m%d')::DATE END"

PROPOSE_DATE_REPAIRS_SQL = f"""
WITH suspect AS (
  SELECT recall_number, page_name, page_pos, recall_initiation_date AS initiation_text,
         {_DATE.format('center_classification_date')} AS center_classification_date, {_DATE.format('report_date')} AS report_date,
         CASE WHEN regexp_full_match(replace(recall_initiation_date, '-', ''), '[0-9]{{8}}') THEN right(replace(recall_initiation_date, '-', ''), 4) END AS md
  FROM recall_raw
  WHERE NOT coalesce(regexp_full_match(recall_initiation_date, '[0-9]{{8}}')
                     AND try_strptime(recall_initiation_date, '%Y%m%d')::DATE BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}', false))
SELECT recall_number, page_name, page_pos, initiation_text, center_classification_date, report_date,
       CASE WHEN center_classification_date IS NOT NULL AND report_date IS NOT NULL THEN
         (SELECT max(d) FROM (SELECT try_strptime(y::VARCHAR || md, '%Y%m%d')::DATE AS d FROM range(1600, 2300) t(y)) WHERE d <= least(center_classification_date, report_date)) END AS proposed_date
FROM suspect
"""

STANDARDISE_FIRMS_SQL = r"""
WITH s AS (
  SELECT recalling_firm AS spelling, count(*)::BIGINT AS recalls,
         lower(trim(regexp_replace(replace(replace(recalling_firm, '.', ''), ',', ''), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS k
  FROM recall_raw WHERE recalling_firm IS NOT NULL GROUP BY 1)
SELECT spelling, first_value(spelling) OVER (PARTITION BY k ORDER BY recalls DESC, spelling) AS firm_name, recalls,
       (sum(recalls) OVER (PARTITION BY k))::BIGINT AS firm_recalls
FROM s WHERE k != ''
"""
