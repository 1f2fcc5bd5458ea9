"""Data-quality profiles of the raw records, before cleaning.

Each profile is one aggregate over the raw table, evaluated partially on every
partition: NULL counts of all columns share a single pass, and frequency
profiles unpivot the profiled columns inside the scan stage so only
(column, value, partial count) rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.functions import pct_half_even

VALUE_COUNT_COLUMNS: tuple[str, ...] = ("classification", "status", "product_type", "voluntary_mandated", "country")
KEY_COLUMNS: tuple[str, ...] = ("recall_number", "event_id")
CONSISTENCY_COLUMNS: tuple[str, ...] = (
    "recalling_firm", "state", "country", "voluntary_mandated", "classification", "reason_category",
)
# Raw date columns profiled for empty text and NULLs, in report order.
PROFILED_DATE_COLUMNS: tuple[str, ...] = (
    "recall_initiation_date", "center_classification_date", "termination_date", "report_date",
)


def profile_shape(raw: DataFrame) -> DataFrame:
    """Row count, column count and column names in table order."""
    return raw.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        "rows",
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.array(*[F.lit(c) for c in raw.columns]).alias("column_names"),
    )


def profile_null_counts(raw: DataFrame) -> DataFrame:
    """NULLs per column (empty text and 'N/A' are values), most missing first."""
    counts = raw.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in raw.columns])
    long = counts.unpivot([], [F.col(f"`{c}`") for c in raw.columns], "column_name", "null_count")
    return long.select("column_name", F.col("null_count").cast("long")).orderBy(F.desc("null_count"), "column_name")


def profile_duplicate_keys(raw: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows beyond the first per exact key text, NULL counted as one value."""
    parts = []
    for key in keys:
        c = F.col(key)
        distinct_values = raw.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            distinct_values.agg(
                (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows")
            ).select(F.lit(key).alias("key_column"), F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_value_counts(raw: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequency of every exact value (NULL included) of each profiled column."""
    long = raw.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("p")
    ).select("p.column_name", "p.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))


def profile_top_values(raw: DataFrame, column: str = "state", k: int = 20) -> DataFrame:
    """The ``k`` most common exact values, NULL included, ties by value with NULL first."""
    counts = raw.groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("n"))
    order = [F.desc("n"), F.asc_nulls_first(column)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "n")


def profile_odd_length_values(raw: DataFrame, column: str = "state", length: int = 2) -> DataFrame:
    """Values whose length is not ``length`` characters, plus NULL, with counts."""
    return (
        raw.where(~F.length(column).eqNullSafe(F.lit(length)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def profile_malformed_dates(raw: DataFrame, column: str = "recall_initiation_date") -> DataFrame:
    """Raw rows whose date text is NULL or not eight characters long."""
    return raw.where(~F.length(column).eqNullSafe(F.lit(8))).select(
        "recall_number", column, "recalling_firm", "product_description"
    )


def profile_empty_vs_null(raw: DataFrame, columns: Sequence[str] = PROFILED_DATE_COLUMNS) -> DataFrame:
    """Empty-text and NULL counts per date column, in one pass."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c) == F.lit("")).cast("long").alias(f"{c}__e"))
        aggs.append(F.count_if(F.col(c).isNull()).cast("long").alias(f"{c}__n"))
    wide = raw.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__e").alias("n_empty"), F.col(f"{c}__n").alias("n_null"))
        for c in columns
    ])).alias("r")).select("r.column_name", "r.n_empty", "r.n_null")


def profile_group_consistency(recalls: DataFrame, key: str = "event_id",
                              columns: Sequence[str] = CONSISTENCY_COLUMNS) -> DataFrame:
    """Per column, how many groups mix more than one distinct non-NULL value.

    One groupBy: a group mixes values exactly when its min and max differ,
    and min/max aggregate partially, so a huge group costs no more than a
    small one.
    """
    per_group = recalls.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[(F.min(c) != F.max(c)).alias(c) for c in columns]
    )
    totals = per_group.agg(
        F.count(F.lit(1)).cast("long").alias("_events"),
        *[F.count_if(F.col(c)).cast("long").alias(c) for c in columns],
    )
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_events").alias("events"), F.col(c).alias("mixed_events"))
        for c in columns
    ])).alias("r")).select(
        "r.column_name", "r.events", "r.mixed_events", pct_half_even("r.mixed_events", "r.events").alias("pct"),
    )


def profile_residual_sample(recalls: DataFrame, k: int = 25) -> DataFrame:
    """Up to ``k`` recalls whose reason fell into the residual category.

    A sampling operator: rows are chosen by a hash of their content, so the
    sample is spread over the table, stable across runs, and never repeats a
    row. The top-k runs per partition before a single small merge.
    """
    other = recalls.where(F.col("reason_category") == F.lit(rules.RESIDUAL_CATEGORY))
    key = F.xxhash64("recall_number", "reason_for_recall", "event_id", "status", "report_date", "termination_date")
    return other.select("recall_number", "reason_for_recall", key.alias("_h")).orderBy("_h", "recall_number").limit(k).select(
        "recall_number", "reason_for_recall"
    )
