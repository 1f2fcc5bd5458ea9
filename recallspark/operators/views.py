"""BI views over the recalls fact and the event table: map measures, trends,
severity mixes, size buckets, cross-filters and drill-downs.

Event-grain measures are never computed from a recall-grain join: selections
are aggregates of the event rollup, so an event's ``num_recalls`` stays its
full, unfiltered size. Where recalls do meet their events, adaptive execution
broadcasts the event side if its measured size is under the session's
threshold. Otherwise it can split a hot event's partition, but only if the event
table is read from storage: a rollup in the same plan is already dealt by event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.functions import (
    days_between,
    is_class_i,
    pct_half_even,
    severity_score,
    size_bucket_domain,
    size_bucket_label,
    size_bucket_order,
)
from recallspark.operators.ordering import with_positions
from recallspark.operators.rollup import build_recall_events

METRIC_COUNT = "Recall Count"
METRIC_CLASS_I = "% Class I (Most Severe)"
METRIC_SEVERITY = "Avg Severity Score"

CALLOUT_PREFIX = "⚠ Largest recall event in the dataset — "
CALLOUT_SUFFIX = " recalls"
BUCKET_LABEL_PREFIX = "Largest event in this bucket: up to "


def _year() -> F.Column:
    return F.year("recall_initiation_date").cast("int").alias("year")


def _count(name: str = "recalls") -> F.Column:
    return F.count(F.lit(1)).cast("long").alias(name)


def state_metric(recalls: DataFrame) -> DataFrame:
    """Per state, the map's three measures in long form (metric, value)."""
    per_state = recalls.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).cast("double").alias("c"),
        F.avg(is_class_i("classification")).alias("i"),
        F.avg(severity_score("classification")).alias("s"),
    )
    return per_state.select(
        "state",
        F.explode(F.array(
            F.struct(F.lit(METRIC_COUNT).alias("metric"), F.col("c").alias("value")),
            F.struct(F.lit(METRIC_CLASS_I).alias("metric"), F.col("i").alias("value")),
            F.struct(F.lit(METRIC_SEVERITY).alias("metric"), F.col("s").alias("value")),
        )).alias("m"),
    ).select("state", "m.metric", F.col("m.value").cast("double").alias("value"))


def yearly_trend_by_class(recalls: DataFrame) -> DataFrame:
    """Recalls per initiation year and classification, all classes kept."""
    return recalls.where(F.col("recall_initiation_date").isNotNull()).groupBy(_year(), "classification").agg(_count())


def state_yearly_trend(recalls: DataFrame) -> DataFrame:
    """The yearly class trend within every cleaned state at once."""
    return (
        recalls.where(F.col("state").isNotNull() & F.col("recall_initiation_date").isNotNull())
        .groupBy("state", _year(), "classification")
        .agg(_count())
    )


def reason_yearly_trend(recalls: DataFrame) -> DataFrame:
    """Recalls per initiation year and category, with the category's share of the year."""
    counts = recalls.where(F.col("recall_initiation_date").isNotNull()).groupBy(_year(), "reason_category").agg(_count())
    # The window runs over the grouped counts (years x categories), not over recalls.
    year_total = F.sum("recalls").over(Window.partitionBy("year"))
    return counts.select("year", "reason_category", "recalls", pct_half_even(F.col("recalls"), year_total).alias("share"))


def reason_by_class(recalls: DataFrame) -> DataFrame:
    """Severity mix within each reason category, with the category total."""
    counts = recalls.groupBy("reason_category", "classification").agg(_count())
    total = F.sum("recalls").over(Window.partitionBy("reason_category")).cast("long")
    return counts.withColumn("category_total", total).orderBy(
        F.desc("category_total"), F.asc("reason_category"), F.desc("recalls")
    )


def bucket_summary(events: DataFrame) -> DataFrame:
    """Per size bucket with events: count, largest event and the tooltip label."""
    return (
        events.select(
            size_bucket_label("num_recalls").alias("bucket"),
            size_bucket_order("num_recalls").alias("bucket_order"),
            "num_recalls",
        )
        .groupBy("bucket", "bucket_order")
        .agg(_count("events"), F.max("num_recalls").cast("long").alias("max_num_recalls"))
        .withColumn(
            "label",
            F.concat(F.lit(BUCKET_LABEL_PREFIX), F.col("max_num_recalls").cast("string"), F.lit(" recalls")),
        )
        .orderBy("bucket_order")
    )


def resolution_histogram(recalls: DataFrame, width: int = 30) -> DataFrame:
    """Rows per (classification, bin of days to termination); bins start at width * floor(days / width)."""
    days = days_between("recall_initiation_date", "termination_date")
    return (
        recalls.select("classification", days.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("classification", (F.floor(F.col("d") / F.lit(width)) * F.lit(width)).cast("int").alias("bin_start"))
        .agg(_count())
    )


def relate_recalls_events(recalls: DataFrame, events: DataFrame) -> DataFrame:
    """Recall grain with its event's measures; never duplicates or drops a recall."""
    ev = events.select(
        "event_id",
        F.col("num_recalls").alias("event_num_recalls"),
        F.col("status").alias("event_status"),
        F.col("classification_primary").alias("event_classification_primary"),
    )
    return recalls.select("recall_number", "event_id", "classification").join(ev, "event_id", "left").select(
        "recall_number", "event_id", "classification", "event_num_recalls", "event_status", "event_classification_primary"
    )


def selection(state: str | None = None, lo: str | None = None, hi: str | None = None,
              reason_category: str | None = None) -> F.Column:
    """The dashboard's selection predicate; an empty selection keeps every row."""
    cond = F.lit(True)
    if state is not None:
        cond = cond & (F.col("state") == F.lit(state))
    if reason_category is not None:
        cond = cond & (F.col("reason_category") == F.lit(reason_category))
    if lo is not None or hi is not None:
        d = F.col("recall_initiation_date")
        if lo is not None:
            cond = cond & (d >= F.lit(lo).cast("date"))
        if hi is not None:
            cond = cond & (d <= F.lit(hi).cast("date"))
    return F.coalesce(cond, F.lit(False))


def cross_filter_recalls(recalls: DataFrame, predicate: F.Column) -> DataFrame:
    """Recalls remaining after a selection, repeats kept."""
    return recalls.where(predicate).select("recall_number", "event_id", "state", "reason_category", "recall_initiation_date")


def cross_filter_events(recalls: DataFrame, predicate: F.Column) -> DataFrame:
    """Events with at least one selected recall, at their full size.

    The selection is one more aggregate of the rollup, so no recall is joined."""
    events = build_recall_events(recalls, F.bool_or(predicate).alias("_selected"))
    return events.where("_selected").select(
        "event_id", "num_recalls", "status", size_bucket_label("num_recalls").alias("bucket")
    )


DRILL_DOWN_COLUMNS = (
    "recall_number", "recalling_firm", "state", "classification", "reason_category",
    "product_description", "recall_initiation_date", "status",
)


def drill_down(recalls: DataFrame, predicate: F.Column | None) -> DataFrame:
    """Detail rows of a selection, newest first, with a 1-based position.

    With no selection the table is empty.
    """
    chosen = recalls.where(predicate if predicate is not None else F.lit(False)).select(*DRILL_DOWN_COLUMNS)
    # Newest first, then recall_number; the remaining columns only make the
    # order of otherwise tied rows repeatable.
    order = [F.desc_nulls_last("recall_initiation_date"), F.asc_nulls_first("recall_number")] + [
        F.asc_nulls_first(c) for c in ("status", "classification", "recalling_firm", "state", "product_description")
    ]
    positioned = with_positions(chosen, order)
    return positioned.select("position", *DRILL_DOWN_COLUMNS)


def state_top_reason(recalls: DataFrame) -> DataFrame:
    """Each state's recall count and most common category (ties to the smallest)."""
    counts = recalls.where(F.col("state").isNotNull()).groupBy("state", "reason_category").agg(_count("n"))
    return counts.groupBy("state").agg(
        F.sum("n").cast("long").alias("recalls"),
        F.min_by(F.struct(F.col("reason_category").alias("c"), F.col("n").alias("n")),
                 F.struct((-F.col("n")).alias("k"), F.col("reason_category").alias("c"))).alias("top"),
    ).select("state", "recalls", F.col("top.c").alias("top_category"), F.col("top.n").alias("top_category_recalls"))


def largest_event_callout(events: DataFrame) -> DataFrame:
    """Flags every event whose size equals the largest over all events."""
    biggest = events.agg(F.max("num_recalls").alias("_max"))
    return events.crossJoin(F.broadcast(biggest)).select(
        "event_id",
        "num_recalls",
        F.when(
            F.col("num_recalls") == F.col("_max"),
            F.concat(F.lit(CALLOUT_PREFIX), F.col("num_recalls").cast("string"), F.lit(CALLOUT_SUFFIX)),
        ).alias("callout"),
    )


def event_yearly_counts(events: DataFrame) -> DataFrame:
    """Distinct events per year of their first initiation date."""
    return (
        events.where(F.col("first_recall_initiation_date").isNotNull())
        .groupBy(F.year("first_recall_initiation_date").cast("int").alias("year"))
        .agg(
            _count("events"),
            F.sum("num_recalls").cast("long").alias("recalls"),
            F.count_if(F.col("classification_primary") == F.lit("Class I")).cast("long").alias("class_i_events"),
            F.count_if(~F.col("status").eqNullSafe(F.lit(rules.TERMINATED))).cast("long").alias("open_events"),
        )
    )


def _selection_size_histogram(recalls: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Event size histogram as seen under each value of ``key``, all at once.

    An event counts under every value it has a recall of; sizes are the full
    event sizes. Every selected value gets all five buckets, zeros included.
    """
    spark = recalls.sparkSession
    pairs = recalls.where(F.col(key).isNotNull() & F.col("event_id").isNotNull()).select(key, "event_id").distinct()
    sized = pairs.join(events.select("event_id", size_bucket_label("num_recalls").alias("bucket")), "event_id")
    counts = sized.groupBy(key, "bucket").agg(_count("events"))
    values = recalls.where(F.col(key).isNotNull()).select(key).distinct()
    # values x five buckets: bounded by the number of distinct labels (states or categories).
    grid = values.crossJoin(F.broadcast(size_bucket_domain(spark)))
    return grid.join(counts, [key, "bucket"], "left").select(
        key, "bucket", "bucket_order", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")
    )


def state_event_size_histogram(recalls: DataFrame, events: DataFrame) -> DataFrame:
    return _selection_size_histogram(recalls, events, "state")


def category_event_size_histogram(recalls: DataFrame, events: DataFrame) -> DataFrame:
    return _selection_size_histogram(recalls, events, "reason_category")


def mixed_events_detail(recalls: DataFrame) -> DataFrame:
    """Events whose filings disagree on class or reason, with the values involved."""
    events = build_recall_events(
        recalls,
        F.sort_array(F.collect_set("classification")).alias("classifications"),
        F.sort_array(F.collect_set("reason_category")).alias("reason_categories"),
    )
    return events.where((F.size("classifications") > 1) | (F.size("reason_categories") > 1)).select(
        "event_id", "num_recalls", "classifications", "reason_categories", "classification_primary"
    )


def resolution_by_year(recalls: DataFrame, classes: Sequence[str] = rules.SEVERITY_CLASSES) -> DataFrame:
    """Median (interpolated) and mean days to termination per year and class.

    Computed from a (year, class, days) frequency histogram, so the exact
    median never holds more than the distinct day values of a group.
    """
    days = days_between("recall_initiation_date", "termination_date")
    hist = (
        recalls.where(F.col("classification").isin(list(classes)))
        .select(_year(), "classification", days.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("year", "classification", "d")
        .agg(F.count(F.lit(1)).alias("f"))
    )
    return hist.groupBy("year", "classification").agg(
        F.sum("f").cast("long").alias("n"),
        F.percentile(F.col("d"), F.lit(0.5), F.col("f")).cast("double").alias("median_days"),
        (F.sum(F.col("d") * F.col("f")) / F.sum("f")).cast("double").alias("mean_days"),
    )
