"""Dashboard panels: KPIs, rankings, trends, box plots, size histograms and the
FAQ shares. Each is a small aggregate over the recalls fact or the event table.

Scale notes: every panel reduces with map-side partial aggregation before its
single shuffle. Box-plot statistics are computed from a (class, days)
frequency histogram, whose size is bounded by the number of distinct day
counts rather than the number of rows; the quartiles come from ``percentile``
with a frequency column, and the per-class statistics (at most one row per
class) are broadcast back onto the histogram to find whiskers and outliers.
Shares are computed in exact integer arithmetic (see ``pct_half_even``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark import rules
from recallspark.functions import (
    days_between,
    grouped_digits,
    is_class_i,
    pct_half_even,
    round_half_even,
    severity_score,
    size_bucket_domain,
    size_bucket_label,
    size_bucket_order,
)


# ---------------------------------------------------------------- per-row measures


def with_days_to_termination(recalls: DataFrame) -> DataFrame:
    return recalls.withColumn(
        "days_to_termination", days_between("recall_initiation_date", "termination_date")
    )


def days_to_termination(recalls: DataFrame) -> DataFrame:
    """Each recall's days from initiation to termination (NULL if a date is missing)."""
    return recalls.select(
        "recall_number",
        "classification",
        days_between("recall_initiation_date", "termination_date").alias("days_to_termination"),
    )


def severity_measures(recalls: DataFrame) -> DataFrame:
    """Numeric severity measures of each recall: is_class_i and severity_score."""
    return recalls.select(
        "recall_number",
        "classification",
        is_class_i("classification").alias("is_class_i"),
        severity_score("classification").alias("severity_score"),
    )


def event_size_bucket(events: DataFrame) -> DataFrame:
    """Each event's size bucket label and display order."""
    return events.select(
        "event_id",
        "num_recalls",
        size_bucket_label("num_recalls").alias("bucket"),
        size_bucket_order("num_recalls").alias("bucket_order"),
    )


def recalls_in_date_range(recalls: DataFrame, lo: str, hi: str) -> DataFrame:
    """Recalls initiated between ``lo`` and ``hi`` inclusive (ISO dates)."""
    d = F.col("recall_initiation_date")
    return recalls.where(d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).select(
        "recall_number", "event_id", "classification", "recall_initiation_date"
    )


# ---------------------------------------------------------------- KPIs and rankings


def kpis(recalls: DataFrame, events: DataFrame) -> DataFrame:
    """Headline figures: totals, share of Class I, date range, unclassified, largest event."""
    r = recalls.agg(
        F.count(F.lit(1)).cast("long").alias("total_recalls"),
        F.count_if(F.col("classification") == F.lit("Class I")).alias("_class_i"),
        F.min("recall_initiation_date").alias("date_min"),
        F.max("recall_initiation_date").alias("date_max"),
        F.count_if(F.col("classification") == F.lit(rules.NOT_YET_CLASSIFIED)).cast("long").alias("not_yet_classified_count"),
    )
    e = events.agg(
        F.count(F.lit(1)).cast("long").alias("total_events"),
        F.max("num_recalls").cast("long").alias("max_event_size"),
    )
    return r.crossJoin(e).select(
        "total_recalls",
        "total_events",
        pct_half_even("_class_i", "total_recalls").alias("pct_class_i"),
        "date_min",
        "date_max",
        "not_yet_classified_count",
        "max_event_size",
    )


def headline_texts(figures: DataFrame, pulls: DataFrame) -> DataFrame:
    """The headline figures as a page prints them, and the date of the base pull."""
    pulled = pulls.where(F.col("pull_id") == F.lit(1)).agg(F.max(F.substring("pulled_at", 1, 10)).alias("pull_date"))
    return figures.crossJoin(pulled).select(
        grouped_digits("total_recalls").alias("total_recalls"),
        grouped_digits("total_events").alias("total_events"),
        *(F.date_format(c, "yyyy-MM-dd").alias(c) for c in ("date_min", "date_max")),
        "pull_date",
        *(F.col(c).cast("string").alias(c) for c in ("not_yet_classified_count", "max_event_size")),
    )


def _ranked(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Top ``k`` rows of an already-aggregated (small) frame, with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (a per-partition
    top-k); the window then numbers only those ``k`` rows.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def state_counts(recalls: DataFrame) -> DataFrame:
    return recalls.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).cast("long").alias("recalls")
    )


def top_states(recalls: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` cleaned states with the most recalls, ties by state."""
    ranked = _ranked(state_counts(recalls), [F.desc("recalls"), F.asc("state")], k)
    return ranked.select("rank", "state", "recalls")


def reason_counts(recalls: DataFrame) -> DataFrame:
    """Recalls per reason category, most common first."""
    return (
        recalls.groupBy("reason_category")
        .agg(F.count(F.lit(1)).cast("long").alias("recalls"))
        .orderBy(F.desc("recalls"), F.asc("reason_category"))
    )


def yearly_severity_pivot(recalls: DataFrame, classes: Sequence[str] = rules.SEVERITY_CLASSES) -> DataFrame:
    """Recalls per initiation year for Class I, II and III side by side, zero-filled."""
    names = ["class_i", "class_ii", "class_iii"]
    base = recalls.where(
        F.col("classification").isin(list(classes)) & F.col("recall_initiation_date").isNotNull()
    ).select(F.year("recall_initiation_date").alias("year"), "classification")
    pivoted = base.groupBy("year").pivot("classification", list(classes)).count().na.fill(0, subset=list(classes))
    return pivoted.select(
        F.col("year").cast("int"), *[F.col(f"`{c}`").cast("long").alias(n) for c, n in zip(classes, names)]
    ).orderBy("year")


# ---------------------------------------------------------------- box plots


def _days_histogram(recalls: DataFrame, keys: Sequence[str], classes: Sequence[str]) -> DataFrame:
    """Frequency of each days_to_termination value per key, over rows of the given
    classes with both dates present."""
    days = days_between("recall_initiation_date", "termination_date")
    return (
        recalls.where(F.col("classification").isin(list(classes)))
        .select(*keys, days.alias("days"))
        .where(F.col("days").isNotNull())
        .groupBy(*keys, "days")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def box_stats(hist: DataFrame, keys: Sequence[str], whisker: float = rules.WHISKER_IQR) -> DataFrame:
    """Box-plot statistics from a (keys..., days, freq) histogram.

    Quartiles interpolate linearly between order statistics; fences use the
    unrounded quartiles and are inclusive; whiskers are observed values.
    """
    stats = hist.groupBy(*keys).agg(
        F.sum("freq").cast("long").alias("n"),
        F.percentile(F.col("days"), [0.25, 0.5, 0.75], F.col("freq")).alias("_q"),
        F.max("days").alias("_max"),
    ).select(
        *keys,
        "n",
        F.col("_q")[0].alias("_q1"),
        F.col("_q")[1].alias("_q2"),
        F.col("_q")[2].alias("_q3"),
        "_max",
    ).withColumns({
        "_lo": F.col("_q1") - F.lit(whisker) * (F.col("_q3") - F.col("_q1")),
        "_hi": F.col("_q3") + F.lit(whisker) * (F.col("_q3") - F.col("_q1")),
    })
    # One stats row per key; keys are bounded label sets (classes, cleaned states).
    inside = F.col("days").between(F.col("_lo"), F.col("_hi"))
    fenced = hist.join(F.broadcast(stats), list(keys)).groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("_q1").alias("_q1"),
        F.first("_q2").alias("_q2"),
        F.first("_q3").alias("_q3"),
        F.first("_max").alias("_max"),
        F.min(F.when(inside, F.col("days"))).alias("_wlo"),
        F.max(F.when(inside, F.col("days"))).alias("_whi"),
        F.sum(F.when(~inside, F.col("freq")).otherwise(F.lit(0))).cast("long").alias("outlier_count"),
    )
    return fenced.select(
        *keys,
        "n",
        round_half_even("_q1").alias("q1"),
        round_half_even("_q2").alias("median"),
        round_half_even("_q3").alias("q3"),
        F.col("_wlo").cast("double").alias("whisker_lo"),
        F.col("_whi").cast("double").alias("whisker_hi"),
        F.col("_max").cast("double").alias("true_max"),
        "outlier_count",
        pct_half_even("outlier_count", "n").alias("outlier_pct"),
    )


_BOX_COLUMNS = (
    "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "true_max", "outlier_count", "outlier_pct",
)


def resolution_box_stats(recalls: DataFrame, classes: Sequence[str] = rules.SEVERITY_CLASSES) -> DataFrame:
    """Box-plot statistics of days to termination for each severity class.

    Always one row per class; a class without durations has n = 0 and NULLs.
    """
    spark = recalls.sparkSession
    stats = box_stats(_days_histogram(recalls, ["classification"], classes), ["classification"])
    domain = spark.createDataFrame(
        [(c, i) for i, c in enumerate(classes)],
        T.StructType([T.StructField("classification", T.StringType()), T.StructField("_ord", T.IntegerType())]),
    )
    out = domain.join(stats, "classification", "left").orderBy("_ord")
    return out.select(
        "classification",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[c for c in _BOX_COLUMNS if c != "n"],
    )


def state_resolution_box_stats(recalls: DataFrame, classes: Sequence[str] = rules.SEVERITY_CLASSES) -> DataFrame:
    """Box-plot statistics per cleaned state and class (rows with data only)."""
    hist = _days_histogram(recalls.where(F.col("state").isNotNull()), ["state", "classification"], classes)
    return box_stats(hist, ["state", "classification"]).select("state", "classification", *_BOX_COLUMNS)


# ---------------------------------------------------------------- event size panels


def bucket_counts(events: DataFrame) -> DataFrame:
    return event_size_bucket(events).groupBy("bucket", "bucket_order").agg(
        F.count(F.lit(1)).cast("long").alias("events")
    )


def event_size_histogram(events: DataFrame) -> DataFrame:
    """Events per size bucket: always all five buckets, in order, zeros included."""
    spark = events.sparkSession
    counts = bucket_counts(events).drop("bucket_order")
    return (
        size_bucket_domain(spark)
        .join(counts, "bucket", "left")
        .select("bucket", "bucket_order", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
        .orderBy("bucket_order")
    )


# ---------------------------------------------------------------- FAQ facts


def faq_top_state(recalls: DataFrame) -> DataFrame:
    """The state with most recalls, its count and share of all recalls."""
    total = recalls.agg(F.count(F.lit(1)).alias("_total"))
    top = top_states(recalls, 1)
    return top.crossJoin(total).select(
        "state", "recalls", pct_half_even("recalls", "_total").alias("pct")
    )


def faq_top_reason(recalls: DataFrame) -> DataFrame:
    """The most common named reason category (not 'Other'), its count and share."""
    total = recalls.agg(F.count(F.lit(1)).alias("_total"))
    named = (
        recalls.where(F.col("reason_category") != F.lit(rules.RESIDUAL_CATEGORY))
        .groupBy("reason_category")
        .agg(F.count(F.lit(1)).cast("long").alias("recalls"))
        .orderBy(F.desc("recalls"), F.asc("reason_category"))
        .limit(1)
    )
    return named.crossJoin(total).select(
        "reason_category", "recalls", pct_half_even("recalls", "_total").alias("pct")
    )


def faq_other_share(recalls: DataFrame) -> DataFrame:
    """Share of recalls in the residual category; 0.0 when there are none."""
    agg = recalls.agg(
        F.count_if(F.col("reason_category") == F.lit(rules.RESIDUAL_CATEGORY)).alias("_other"),
        F.count(F.lit(1)).alias("_total"),
    )
    return agg.select(F.coalesce(pct_half_even("_other", "_total"), F.lit(0.0)).alias("other_pct"))


def faq_mega_events(recalls: DataFrame, events: DataFrame, threshold: int = rules.MEGA_EVENT_SIZE) -> DataFrame:
    """Events above ``threshold`` recalls and their share of all recall rows."""
    big = F.col("num_recalls") > F.lit(threshold)
    e = events.agg(
        F.count_if(big).cast("long").alias("mega_event_count"),
        F.coalesce(F.sum(F.when(big, F.col("num_recalls"))), F.lit(0)).alias("_mega_recalls"),
    )
    total = recalls.agg(F.count(F.lit(1)).alias("_total"))
    return e.crossJoin(total).select(
        "mega_event_count",
        F.coalesce(pct_half_even("_mega_recalls", "_total"), F.lit(0.0)).alias("mega_event_recalls_pct"),
    )


def faq_voluntary_share(recalls: DataFrame) -> DataFrame:
    """Shares of firm-initiated and agency-mandated recalls (need not sum to 100)."""
    agg = recalls.agg(
        F.count_if(F.col("voluntary_mandated") == F.lit(rules.VOLUNTARY_FIRM)).alias("_vol"),
        F.count_if(F.col("voluntary_mandated") == F.lit(rules.VOLUNTARY_MANDATED)).alias("_man"),
        F.count(F.lit(1)).alias("_total"),
    )
    return agg.select(
        F.coalesce(pct_half_even("_vol", "_total"), F.lit(0.0)).alias("voluntary_pct"),
        F.coalesce(pct_half_even("_man", "_total"), F.lit(0.0)).alias("mandated_pct"),
    )


def dashboard_payload(recalls: DataFrame, events: DataFrame, pulls: DataFrame | None = None) -> DataFrame:
    """The dashboard's one nested document: every panel as a struct or array of
    structs, plus the pull date. It holds aggregates only, no raw rows.

    Each panel is a small aggregate; they are folded into one row by
    collecting each panel's (bounded) rows with ``collect_list`` and joining
    the one-row results.
    """

    def panel(df: DataFrame, name: str, order: str) -> DataFrame:
        cols = [c for c in df.columns if c != order]
        return df.agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col(order).alias("_k"), *cols))),
                lambda s: F.struct(*[s[c].alias(c) for c in cols]),
            ).alias(name)
        )

    k = kpis(recalls, events)
    kpi = k.select(
        F.struct(
            "total_recalls", "total_events", "pct_class_i",
            F.date_format("date_min", "yyyy-MM-dd").alias("date_min"),
            F.date_format("date_max", "yyyy-MM-dd").alias("date_max"),
        ).alias("kpis"),
        "not_yet_classified_count",
        F.col("max_event_size"),
    )
    states = panel(top_states(recalls), "states_top15", "rank")
    yearly = panel(yearly_severity_pivot(recalls), "yearly_trend", "year")
    reasons = panel(
        reason_counts(recalls).withColumn(
            "_o", F.row_number().over(Window.orderBy(F.desc("recalls"), F.asc("reason_category")))
        ).select("_o", F.col("reason_category").alias("category"), F.col("recalls").alias("count")),
        "reason_counts",
        "_o",
    )
    box = panel(
        resolution_box_stats(recalls).withColumn(
            "_o", F.when(F.col("classification") == "Class I", 1).when(F.col("classification") == "Class II", 2).otherwise(3)
        ),
        "resolution_time",
        "_o",
    )
    buckets = panel(event_size_histogram(events), "event_buckets", "bucket_order")
    faq = (
        faq_top_state(recalls)
        .agg(F.first(F.struct(F.col("state").alias("name"), F.col("recalls").alias("count"), "pct")).alias("top_state"))
        .crossJoin(
            faq_top_reason(recalls).agg(
                F.first(F.struct(F.col("reason_category").alias("category"), F.col("recalls").alias("count"), "pct")).alias("top_reason")
            )
        )
        .crossJoin(faq_other_share(recalls))
        .crossJoin(faq_mega_events(recalls, events))
        .crossJoin(faq_voluntary_share(recalls))
        .select(
            F.struct(
                "top_state", "top_reason", F.col("other_pct").alias("other_reason_pct"),
                "mega_event_count", "mega_event_recalls_pct", "voluntary_pct", "mandated_pct",
            ).alias("faq_facts")
        )
    )
    doc = kpi.crossJoin(states).crossJoin(yearly).crossJoin(reasons).crossJoin(box).crossJoin(buckets).crossJoin(faq)
    if pulls is not None:
        pull_date = pulls.agg(
            F.max_by(F.substring("pulled_at", 1, 10), F.col("pull_id")).alias("pull_date")
        )
        doc = doc.crossJoin(pull_date)
    return doc
