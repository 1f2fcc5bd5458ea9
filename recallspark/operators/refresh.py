"""Refresh pulls: upserting newer record versions into the cleaned recalls and
listing what changed.

A recall number can arrive many times: whole pages landed twice, records seen
again at another position, and revised copies. The current copy of a recall
is chosen by one ordering key, highest wins:

``(tier, fetched_at, page_name, page_pos, content)``

where the tier puts every refresh-page copy above every base copy. Choosing is
a single ``groupBy('recall_number')`` with ``max`` over that key and the row,
partially aggregated map-side; no window sorts whole partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallspark.operators.cleaning import clean_recalls
from recallspark.operators.rollup import build_recall_events
from recallspark.schemas import RECALLS_COLUMNS

_BASE, _REFRESH = 0, 1


def _versions(base_raw: DataFrame, page_records: DataFrame) -> DataFrame:
    base = clean_recalls(base_raw, keep=("page_name", "page_pos")).select(
        *RECALLS_COLUMNS,
        F.lit(_BASE).alias("_tier"),
        F.lit(None).cast("timestamp").alias("_fetched"),
        F.col("page_name").alias("_page"),
        F.col("page_pos").cast("int").alias("_pos"),
    )
    refresh = clean_recalls(page_records, keep=("page_name", "page_pos", "fetched_at")).select(
        *RECALLS_COLUMNS,
        F.lit(_REFRESH).alias("_tier"),
        F.col("fetched_at").alias("_fetched"),
        F.col("page_name").alias("_page"),
        F.col("page_pos").cast("int").alias("_pos"),
    )
    return base.unionByName(refresh)


def _version() -> Column:
    """A copy as one value that orders by the key. Copies tied on the lineage are
    told apart by their content, so the choice never depends on the order rows
    arrive in."""
    return F.struct("_tier", "_fetched", "_page", "_pos", *RECALLS_COLUMNS)


def merge_refresh_pull(base_raw: DataFrame, page_records: DataFrame) -> DataFrame:
    """One current cleaned row per recall_number over the base and refresh pulls,
    with ``source`` 'refresh' or 'base'. Nothing is deleted; the result depends
    only on the inputs, so rerunning it rebuilds the same table."""
    newest = _versions(base_raw, page_records).groupBy("recall_number").agg(F.max(_version()).alias("_c"))
    return newest.select("_c.*").select(
        *RECALLS_COLUMNS,
        F.when(F.col("_tier") == F.lit(_REFRESH), F.lit("refresh")).otherwise(F.lit("base")).alias("source"),
    )


def refresh_status_changes(base_raw: DataFrame, page_records: DataFrame) -> DataFrame:
    """Recalls present in both pulls whose status or termination date changed
    (NULL equals NULL only)."""
    newest = lambda tier: F.max(F.when(F.col("_tier") == F.lit(tier), _version()))
    both = (
        _versions(base_raw, page_records).where(F.col("recall_number").isNotNull())
        .groupBy("recall_number").agg(newest(_BASE).alias("old"), newest(_REFRESH).alias("new"))
        .where(F.col("old").isNotNull() & F.col("new").isNotNull())
    )
    same = F.col("old.status").eqNullSafe(F.col("new.status")) & F.col("old.termination_date").eqNullSafe(F.col("new.termination_date"))
    return both.where(~same).select(
        "recall_number", "new.event_id",
        F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"),
        F.col("old.termination_date").alias("old_termination_date"), F.col("new.termination_date").alias("new_termination_date"),
    )


def events_with_source(recalls: DataFrame) -> DataFrame:
    """The event rollup of merged recalls, and whether a refresh brought any of an event's recalls."""
    return build_recall_events(recalls, F.bool_or(F.col("source") == F.lit("refresh")).alias("refreshed"))


def apply_refresh(recalls: DataFrame, events: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged recalls and their events after newer copies came in.

    Only events that a replaced or an incoming recall belongs to are rolled up
    again, so a refresh costs what it touches. An event that all its recalls
    have left is gone. Applying the same copies again changes nothing.
    """
    newer = incoming.select(F.col("recall_number").alias("_number"))
    same = F.col("recall_number").eqNullSafe(F.col("_number"))
    touched = (
        recalls.join(newer, same, "left_semi").select("event_id").union(incoming.select("event_id"))
        .where(F.col("event_id").isNotNull()).distinct()
    )
    current = recalls.join(newer, same, "left_anti").unionByName(incoming)
    rolled = events_with_source(current.join(touched, "event_id", "left_semi"))
    return current, events.join(touched, "event_id", "left_anti").unionByName(rolled)


def version_history(base_raw: DataFrame, page_records: DataFrame, pulls: DataFrame) -> DataFrame:
    """Every state of a recall (status, classification, termination date) and when it was current.

    A recall is observed once in the base pull, at the time its manifest gives,
    and once at each fetch of a page that holds it. A state holds until the next
    observation that differs; one that comes back is a new version.
    """
    observed = _versions(base_raw, page_records).groupBy("recall_number", "_tier", "_fetched").agg(F.max(_version()).alias("_c"))
    base_time = pulls.where(F.col("pull_id") == F.lit(1)).agg(F.max(F.col("pulled_at").try_cast("timestamp")).alias("_pulled"))
    state = ("status", "classification", "termination_date")
    in_time = Window.partitionBy("recall_number").orderBy("_tier", "_fetched")
    seen = observed.crossJoin(F.broadcast(base_time)).select(
        "recall_number", "_tier", "_fetched", *(F.col("_c")[c].alias(c) for c in state), F.coalesce("_fetched", "_pulled").alias("valid_from"))
    before = F.lag(F.struct(*state)).over(in_time)
    changes = seen.withColumn("_same", before.isNotNull() & before.eqNullSafe(F.struct(*state))).where(~F.col("_same"))
    return changes.select(
        "recall_number", F.row_number().over(in_time).alias("version"), *state, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
