"""Audits: reconciliation of counts across stages, duplicate filings, state
cleaning outcomes, and vocabulary left uncategorised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.operators.cleaning import state_is_kept
from recallspark.operators.summaries import event_size_histogram


def _check(name: str, expected: F.Column, actual: F.Column) -> F.Column:
    return F.struct(
        F.lit(name).alias("check"),
        expected.cast("long").alias("expected"),
        actual.cast("long").alias("actual"),
    )


def reconcile_counts(raw: DataFrame, recalls: DataFrame, events: DataFrame, pulls: DataFrame,
                     base_pull_id: int = 1) -> DataFrame:
    """Five checks (check, expected, actual, ok) linking the API total, landed
    rows, cleaned rows, events and the size histogram."""
    raw_side = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("recall_number").alias("raw_distinct"),
    )
    clean_side = recalls.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("event_id").isNotNull()).alias("keyed_rows"),
        F.count_if(F.col("state").isNotNull() & ~F.col("state").isin(list(rules.US_STATE_CODES))).alias("bad_states"),
    )
    event_side = events.agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.coalesce(F.sum("num_recalls"), F.lit(0)).alias("event_recalls"),
    )
    hist_side = event_size_histogram(events).agg(F.coalesce(F.sum("events"), F.lit(0)).alias("hist_events"))
    api = pulls.where(F.col("pull_id") == F.lit(base_pull_id)).agg(F.max("total_reported_by_api").alias("api_total"))
    one = raw_side.crossJoin(clean_side).crossJoin(event_side).crossJoin(hist_side).crossJoin(api)
    checks = F.array(
        _check("api_total_vs_landed", F.col("api_total"), F.col("raw_distinct")),
        _check("clean_rows_vs_raw", F.col("raw_rows"), F.col("clean_rows")),
        _check("event_rows_vs_keyed_recalls", F.col("keyed_rows"), F.col("event_recalls")),
        _check("bucket_counts_vs_events", F.col("event_rows"), F.col("hist_events")),
        _check("invalid_states_left", F.lit(0), F.col("bad_states")),
    )
    return one.select(F.explode(checks).alias("c")).select(
        "c.check", "c.expected", "c.actual", F.col("c.expected").eqNullSafe(F.col("c.actual")).alias("ok")
    )


def duplicate_recall_numbers(raw: DataFrame) -> DataFrame:
    """Recall numbers landed more than once: copies, distinct versions, pages.

    A version is the content of every column but the page lineage. Contents
    are compared through a SHA-256 digest of their JSON form (NULL fields
    omitted, so NULL and '' stay distinct), so only (key, digest, page) rows
    are shuffled, not whole records.
    """
    content = [c for c in raw.columns if c not in ("page_name", "page_pos")]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in content])), 256)
    return (
        raw.select("recall_number", "page_name", digest.alias("_v"))
        .groupBy("recall_number")
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.count_distinct("_v").cast("long").alias("versions"),
            F.count_distinct("page_name").cast("long").alias("pages"),
        )
        .where(F.col("copies") > 1)
    )


def state_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows per raw (state, country) pair and whether cleaning keeps the state."""
    return raw.groupBy(F.col("state").alias("state_raw"), "country").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    ).withColumn("kept", state_is_kept("state_raw", "country"))


def residual_reason_terms(recalls: DataFrame, k: int = 50, min_letters: int = 3) -> DataFrame:
    """The ``k`` words found in the most residual-category reasons.

    Words are maximal runs of Unicode letters, then lower-cased; each
    reason counts a word once. Counting runs as a partially aggregated
    groupBy on the word, so frequent words never gather their rows in one task.
    """
    words = F.array_distinct(
        F.filter(
            F.transform(F.regexp_extract_all("reason_for_recall", F.lit(r"(\p{L}+)"), 1), F.lower),
            lambda w: F.length(w) >= F.lit(min_letters),
        )
    )
    counts = (
        recalls.where(
            (F.col("reason_category") == F.lit(rules.RESIDUAL_CATEGORY)) & F.col("reason_for_recall").isNotNull()
        )
        .select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    order = [F.desc("rows"), F.asc("word")]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "rows"
    )
