"""Approximate aggregates with stated error bounds, for very large tables.

* quantiles: Greenwald-Khanna sketches (``percentile_approx``) merged across
  partitions; with accuracy ``A`` the rank error is at most ``n / A``;
* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a chosen
  relative standard deviation;
* heavy hitters: frequencies reduced by partial aggregation, then thresholded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark import rules
from recallspark.functions import days_between


def approx_resolution_quantiles(recalls: DataFrame, classes: Sequence[str] = rules.SEVERITY_CLASSES,
                                accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate quartiles of days to termination per class.

    Every returned quantile is an observed value whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    spark = recalls.sparkSession
    days = days_between("recall_initiation_date", "termination_date")
    stats = (
        recalls.where(F.col("classification").isin(list(classes)))
        .select("classification", days.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("classification")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
    )
    domain = spark.createDataFrame(
        [(c, i) for i, c in enumerate(classes)],
        T.StructType([T.StructField("classification", T.StringType()), T.StructField("_o", T.IntegerType())]),
    )
    return domain.join(stats, "classification", "left").orderBy("_o").select(
        "classification",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )


def approx_distinct_firms_by_year(recalls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct recalling firms (exact text) per initiation year."""
    return (
        recalls.where(F.col("recall_initiation_date").isNotNull() & F.col("recalling_firm").isNotNull())
        .groupBy(F.year("recall_initiation_date").cast("int").alias("year"))
        .agg(F.approx_count_distinct("recalling_firm", rsd).cast("long").alias("firms"))
    )


def approx_top_values(df: DataFrame, column: str, share: float = 0.015) -> DataFrame:
    """Values holding at least ``share`` of the non-NULL rows, with their counts.

    Counting uses map-side partial aggregation, so the shuffle carries one row
    per (partition, value); the threshold sits between the 1% exclusion and
    2% inclusion bounds, and counts are exact, well inside a 0.5% error bound.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_n"))
    return counts.crossJoin(total).where(F.col("_c") >= F.lit(share) * F.col("_n")).select(
        column, F.col("_c").cast("long").alias("recalls")
    )


def approx_top_states(recalls: DataFrame) -> DataFrame:
    """Heavy-hitter cleaned states: those holding at least 2% of recalls with a state."""
    return approx_top_values(recalls, "state")
