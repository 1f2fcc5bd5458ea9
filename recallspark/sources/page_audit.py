"""What landed pages lack, and what their records really carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark.schemas import RAW_RECORD_FIELDS
from recallspark.sources.pages import document, with_parsed
from recallspark.sources.pages_sql import READABLE_PAGES_SQL

PAGE_SIZE = 1000
_TOTAL = T.StructType().add("meta", T.StructType().add("results", T.StructType().add("total", T.LongType())))
_RECORDS = T.StructType().add("results", T.ArrayType(T.VariantType()))


def pull_gaps(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """For each pull and year: records the API reported, distinct recalls that landed, and the offsets still to fetch.

    A year that the manifest covers but nobody requested, or of which no
    response tells a total, lacks its first page at least. A year that the API
    doesn't know (404) lacks nothing."""
    parsed = with_parsed(pages.select("pull_id", "year", "skip", "http_status", "body"))
    readable = parsed.where("_readable")
    asked = parsed.groupBy("pull_id", "year").agg(
        F.max(F.when(F.col("_readable"), document(_TOTAL)["meta"]["results"]["total"])).alias("_total"),
        F.bool_or((F.col("http_status") == 404) & (F.col("skip") == 0)).alias("_unknown"),
        F.collect_set(F.when(F.col("_readable"), F.col("skip"))).alias("_skips"))
    landed = readable.select("pull_id", "year", F.explode("_results.recall_number").alias("_number")).groupBy("pull_id", "year").agg(F.count_distinct("_number").alias("_landed"))
    first, last = (F.element_at("years_covered", at) for at in (1, -1))
    covered = pulls.join(pages.select("pull_id").distinct(), "pull_id", "left_semi").where((F.size("years_covered") > 0) & (first <= last)).select("pull_id", F.explode(F.sequence(first, last)).alias("year"))
    years = covered.union(pages.select("pull_id", "year")).distinct()
    reported = F.coalesce("_total", F.when(F.col("_unknown"), F.lit(0)))
    offsets = F.sequence(F.lit(0).cast("long"), F.greatest(F.coalesce("reported", F.lit(1)) - 1, F.lit(0)).cast("long"), F.lit(PAGE_SIZE).cast("long"))
    none = F.array().cast("array<bigint>")
    return (
        years.join(asked, ["pull_id", "year"], "left").join(landed, ["pull_id", "year"], "left")
        .withColumn("reported", reported.cast("long"))
        .select(F.col("pull_id").cast("long"), F.col("year").cast("int"), "reported", F.coalesce("_landed", F.lit(0)).cast("long").alias("landed"),
                F.when(F.col("reported").eqNullSafe(0), none).otherwise(F.array_except(offsets, F.coalesce(F.col("_skips").cast("array<bigint>"), none))).alias("missing_skips"))
    )


def _json_type(value: Column) -> Column:
    found = F.schema_of_variant(value)
    named = F.when(found == "VOID", "null").when(found.isin("STRING", "BOOLEAN"), F.lower(found))
    return named.when(found.startswith("ARRAY"), "array").when(found.startswith("OBJECT"), "object").otherwise("number")


def field_types(pages: DataFrame) -> DataFrame:
    """How many records of each pull have a field with a JSON type. ``first`` counts
    each record at one of its fields only; one without fields has a NULL field."""
    records = with_parsed(pages.select("pull_id", "http_status", "body")).where("_readable").select(
        "pull_id", F.explode(document(_RECORDS)["results"]).alias("_r")).where(F.schema_of_variant("_r").startswith("OBJECT"))
    fields = records.lateralJoin(pages.sparkSession.tvf.variant_explode_outer(F.col("_r").outer()))
    return fields.groupBy(F.col("pull_id").cast("long").alias("pull_id"), F.col("key").alias("field"), F.when(F.col("key").isNotNull(), _json_type(F.col("value"))).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first"))


def page_field_drift(types: DataFrame) -> DataFrame:
    """The fields of each pull's records with their JSON types, 'absent' for records
    without one, from :func:`field_types`. Fields that ingestion keeps are listed in any case."""
    kept = list(RAW_RECORD_FIELDS)
    totals = types.groupBy("pull_id").agg(F.sum("first").alias("_all"))
    expected = totals.select("pull_id", F.explode(F.array(*map(F.lit, kept))).alias("field"), F.lit(None).cast("string").alias("json_type"), F.lit(0).cast("long").alias("records"))
    listed = types.where(F.col("field").isNotNull()).select("pull_id", "field", "json_type", "records").union(expected)
    shown = listed.groupBy("pull_id", "field").agg(F.sum("records").alias("_shown")).join(totals, "pull_id")
    absent = shown.select("pull_id", "field", F.lit("absent").alias("json_type"), (F.col("_all") - F.col("_shown")).alias("records"))
    return listed.union(absent).where(F.col("records") > 0).withColumn("kept", F.col("field").isin(kept))


# --- DuckDB reference SQL.

PULL_GAPS_SQL = f"""
WITH r AS (SELECT p.*, from_json(json_extract(body, '$.results'), '[{{"recall_number": "VARCHAR"}}]') AS results FROM recall_pages p
           WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'),
y AS (SELECT pull_id, year FROM recall_pages
      UNION SELECT pull_id, unnest(range(years_covered[1], years_covered[-1] + 1)) FROM pulls WHERE pull_id IN (SELECT pull_id FROM recall_pages)),
g AS (SELECT pull_id, year,
        coalesce((SELECT max(json_extract(body, '$.meta.results.total')::BIGINT) FROM r WHERE r.pull_id = y.pull_id AND r.year = y.year AND json_type(body, '$.meta.results.total') IN ('UBIGINT', 'BIGINT')),
                 (SELECT 0 FROM recall_pages p WHERE p.pull_id = y.pull_id AND p.year = y.year AND http_status = 404 AND skip = 0 LIMIT 1)) AS reported,
        (SELECT count(DISTINCT n.recall_number) FROM (SELECT unnest(results) AS n FROM r WHERE r.pull_id = y.pull_id AND r.year = y.year)) AS landed,
        coalesce((SELECT list(skip) FROM r WHERE r.pull_id = y.pull_id AND r.year = y.year), []) AS skips
      FROM y)
SELECT pull_id::BIGINT AS pull_id, year::INTEGER AS year, reported::BIGINT AS reported, landed::BIGINT AS landed,
       list_filter(range(0, coalesce(reported, 1), 1000), lambda s: NOT list_contains(skips, s)) AS missing_skips
FROM g
"""

PAGE_FIELD_DRIFT_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS n, pull_id, r FROM (SELECT pull_id, unnest(json_extract(body, '$.results[*]')) AS r FROM ({READABLE_PAGES_SQL})) WHERE json_type(r) = 'OBJECT'),
f AS (SELECT n, pull_id, k AS field, json_type(json_extract(r, '$."' || k || '"')) AS t FROM (SELECT *, unnest(json_keys(r)) AS k FROM r)),
names AS (SELECT DISTINCT pull_id, field FROM f UNION SELECT DISTINCT pull_id, unnest({list(RAW_RECORD_FIELDS)}) FROM r),
every AS (SELECT r.pull_id, names.field, f.t FROM r JOIN names USING (pull_id) LEFT JOIN f ON f.n = r.n AND f.field = names.field)
SELECT pull_id::BIGINT AS pull_id, field,
       CASE WHEN t IS NULL THEN 'absent' WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(t) ELSE 'number' END AS json_type,
       count(*)::BIGINT AS records, field IN {tuple(RAW_RECORD_FIELDS)} AS kept
FROM every GROUP BY ALL
"""
