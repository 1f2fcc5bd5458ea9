"""Where recalled products went, read from the free text on their distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.operators.cleaning import RECALLS_FROM_RAW_SQL

#: Codes that a nationwide distribution does not reach.
TERRITORIES = ("PR", "GU", "VI")
NATIONWIDE = "nationwide"


def named_codes(text: Column, codes: tuple[str, ...] = rules.US_STATE_CODES) -> Column:
    """The codes that stand in the text on their own, each once."""
    pattern = rf"(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(codes)})(?![\p{{L}}\p{{Nd}}])"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def distribution_reach(recalls: DataFrame) -> DataFrame:
    """For each state: recalls that reached it, those of Class I, and those of firms that sit there.

    Each text is searched once for all codes. A nationwide recall counts as one
    entry, which is added to every state at the end, not as 51."""
    text, named = F.col("distribution_pattern"), named_codes(F.col("distribution_pattern"))
    nationwide = F.contains(F.lower(text), F.lit(NATIONWIDE))
    reached = F.when(nationwide, F.concat(F.array(F.lit(NATIONWIDE)), F.array_intersect(named, F.array(*map(F.lit, TERRITORIES))))).otherwise(named)
    entry = lambda code, firm: F.struct(code.alias("code"), F.lit(firm).alias("firm"))
    entries = F.concat(F.coalesce(F.transform(reached, lambda c: entry(c, False)), F.array().cast("array<struct<code:string,firm:boolean>>")), F.array(entry(F.col("state"), True)))
    count = lambda when: F.count_if(when)
    counts = recalls.select("classification", F.explode(entries).alias("_e")).groupBy("_e.code").agg(
        count(~F.col("_e.firm")).alias("reached"), count(~F.col("_e.firm") & (F.col("classification") == F.lit("Class I"))).alias("class_i"), count(F.col("_e.firm")).alias("firm"))
    states = recalls.sparkSession.createDataFrame([(c, c not in TERRITORIES) for c in rules.US_STATE_CODES], "state string, inland boolean")
    # One row a code: 55 at most meet 54 states.
    met = (F.col("code") == F.col("state")) | F.col("inland") & (F.col("code") == F.lit(NATIONWIDE))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias
    return states.join(F.broadcast(counts), met, "left").groupBy("state").agg(total("reached")("reached_recalls"), total("class_i")("reached_class_i"), total("firm")("firm_recalls"))


# --- DuckDB reference SQL.

DISTRIBUTION_REACH_SQL = f"""
WITH recalls AS ({RECALLS_FROM_RAW_SQL}),
codes AS (SELECT unnest({list(rules.US_STATE_CODES)}) AS code),
r AS (SELECT state, classification, regexp_split_to_array(distribution_pattern, '[^\\p{{L}}\\p{{Nd}}]+') AS words,
             contains(lower(distribution_pattern), 'nationwide') AS everywhere FROM recalls)
SELECT code AS state, count(*) FILTER (WHERE hit) AS reached_recalls, count(*) FILTER (WHERE hit AND classification = 'Class I') AS reached_class_i,
       count(*) FILTER (WHERE firm = code) AS firm_recalls
FROM (SELECT code, state AS firm, classification, list_contains(words, code) OR everywhere AND code NOT IN ('PR', 'GU', 'VI') AS hit FROM codes CROSS JOIN r)
GROUP BY code
"""
