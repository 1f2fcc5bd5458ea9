"""Publishing jobs: typed tables for BI tools, CSV exports, and the restartable
end-to-end rebuild.

All writes go to folders under a caller-given base (by default a fresh folder
under the session's shared checkpoint root). Each stage reads the previous
stage's *written* table, so lineage is cut at every stage and a restart never
recomputes finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.operators import cleaning, refresh, rollup, summaries
from recallspark.plans import tables
from recallspark.plans.workspace import new_run_dir
from recallspark.schemas import RECALL_EVENTS, RECALLS
from recallspark.sources.committed import commit_version, read_committed, write_committed
from recallspark.sources.files import empty_as_null, read_csv, write_csv
from recallspark.sources.pages import page_records


def _counts(named: list[tuple[str, DataFrame]]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_typed_tables(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Write recalls and recall_events with types intact, register both as
    views for SQL, and report each table's row count."""
    recalls = write_committed(tables.recalls(spark, folder), base, "recalls")
    events = write_committed(rollup.build_recall_events(recalls), base, "recall_events")
    recalls.createOrReplaceTempView("recalls")
    events.createOrReplaceTempView("recall_events")
    return _counts([("recalls", recalls), ("recall_events", events)])


def export_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publish_typed_tables(spark, folder, new_run_dir(spark, "typed_tables"))


def _csv_round_trip(name: str, written: DataFrame, path: str, schema) -> DataFrame:
    spark = written.sparkSession
    read = read_csv(spark, write_csv(written, path), schema)
    mismatched = empty_as_null(read).exceptAll(empty_as_null(written))
    return (
        written.agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
        .crossJoin(read.agg(F.count(F.lit(1)).cast("long").alias("rows_read")))
        .crossJoin(mismatched.agg(F.count(F.lit(1)).cast("long").alias("mismatched_rows")))
        .select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "mismatched_rows")
    )


def publish_csv_tables(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Write both tables as headered CSV folders and verify the round trip."""
    recalls = write_committed(tables.recalls(spark, folder), base, "recalls_parquet")
    events = write_committed(rollup.build_recall_events(recalls), base, "recall_events_parquet")
    return _csv_round_trip("recalls", recalls, f"{base}/recalls_csv", RECALLS).unionByName(
        _csv_round_trip("recall_events", events, f"{base}/recall_events_csv", RECALL_EVENTS)
    )


def export_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publish_csv_tables(spark, folder, new_run_dir(spark, "csv_tables"))


def rebuild(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Clean, roll up and audit, each stage committed atomically under ``base``.

    A stage whose table is already committed is skipped, so a run stopped
    anywhere and started again with the same ``base`` ends with exactly the
    tables of one uninterrupted run.
    """

    def stage(name: str, build) -> DataFrame:
        done = read_committed(spark, base, name)
        return done if done is not None else write_committed(build(), base, name)

    raw = tables.recall_raw(spark, folder)
    recalls = stage("recalls", lambda: cleaning.clean_recalls(raw))
    events = stage("recall_events", lambda: rollup.build_recall_events(recalls))
    clean_rep = stage("cleaning_report", lambda: cleaning.cleaning_report(raw, recalls))
    events_rep = stage("events_report", lambda: rollup.events_report(recalls, events))
    return _counts([
        ("recalls", recalls), ("recall_events", events), ("cleaning_report", clean_rep), ("events_report", events_rep),
    ])


def rebuild_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rebuild(spark, folder, new_run_dir(spark, "rebuild"))


def headline_figures(recalls: DataFrame, events: DataFrame, value: str) -> DataFrame:
    """The dashboard's headline figures, a row each: ``figure`` and its value."""
    figures = summaries.kpis(recalls, events).drop("date_min", "date_max")
    for more in (summaries.faq_other_share(recalls), summaries.faq_mega_events(recalls, events), summaries.faq_voluntary_share(recalls)):
        figures = figures.crossJoin(more)
    return figures.select(*(F.col(c).cast("double") for c in figures.columns)).unpivot([], figures.columns, "figure", value)


def check_tables(recalls: DataFrame, events: DataFrame) -> None:
    """Raise ValueError unless events count every recall with an event, and all states are known codes."""
    strange = ~F.col("state").isin(list(rules.US_STATE_CODES))
    found = recalls.agg(F.count("event_id").alias("recalls"), F.count_if(strange).alias("strange")).crossJoin(
        events.agg(F.coalesce(F.sum("num_recalls"), F.lit(0)).alias("rolled"))).first()
    if found["recalls"] != found["rolled"]:
        raise ValueError(f"events count {found['rolled']} recalls, but {found['recalls']} have an event")
    if found["strange"]:
        raise ValueError(f"{found['strange']} recalls have an unknown state")


def publish_release(recalls: DataFrame, before: DataFrame, base: str) -> DataFrame:
    """Publish recalls, their events and the headline figures as one version of
    ``release`` under ``base``, once they pass their checks; return the figures beside those of ``before``.

    Until then, and if a check fails or the run stops, readers see the previous version."""
    spark = recalls.sparkSession

    def fill(path: str) -> None:
        recalls.write.parquet(f"{path}/recalls")
        written = spark.read.parquet(f"{path}/recalls")
        rollup.build_recall_events(written).write.parquet(f"{path}/recall_events")
        events = spark.read.parquet(f"{path}/recall_events")
        check_tables(written, events)
        previous = headline_figures(before, rollup.build_recall_events(before), "previous")
        headline_figures(written, events, "refreshed").join(previous, "figure").coalesce(1).write.parquet(f"{path}/figures")

    return spark.read.parquet(f"{commit_version(spark, base, 'release', fill)}/figures")


def publish_refresh(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Publish the tables that a refresh pull brings up to date, and tell how the headline figures moved."""
    base, raw, records = base or new_run_dir(spark, "publish_refresh"), tables.recall_raw(spark, folder), page_records(tables.recall_pages(spark, folder))
    before = write_committed(refresh.merge_refresh_pull(raw, records.limit(0)), base, "recalls_before")
    return publish_release(refresh.merge_refresh_pull(raw, records), before, base)
