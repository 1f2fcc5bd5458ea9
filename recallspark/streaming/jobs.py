"""Structured Streaming jobs over landed files.

* ``stream_ingest_pages``: landed API responses are parsed into raw records as
  they arrive. Records and quarantined responses go to Spark's file sink, whose
  commit log makes appends exactly-once across restarts.
* ``stream_event_rollup`` and ``stream_recall_counts_by_report_week``: rows
  are cleaned as they arrive and aggregated by a stateful streaming
  ``groupBy`` (no watermark, so rows of any age update their group and none is
  dropped as late). Each micro-batch appends only the groups it changed, under
  its batch number, and readers take the newest row of each group. A batch
  replayed after a restart appends the same rows again, so none counts twice.

Progress and aggregation state live under ``<out_dir>/_checkpoints``, which
must be on storage shared by the cluster.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recallspark.operators.cleaning import clean_recalls
from recallspark.operators.rollup import build_recall_events
from recallspark.sources.pages import page_records, quarantined_pages


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet file or a folder of them, with the schema of the files already there."""
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take a single file only by a pattern; this one matches the path alone.
    path = path.rstrip("/")
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _maintain(updates: DataFrame, key: str, out_dir: str, table: str) -> DataFrame:
    """Append the groups that each micro-batch changes; return the newest row of every group."""
    spark, path = updates.sparkSession, f"{out_dir}/{table}"

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    _run(
        updates.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{table}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        written = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], updates.schema)
    rest = [c for c in updates.columns if c != key]
    newest = written.groupBy(key).agg(F.max(F.struct("_batch", *rest)).alias("_newest"))
    return newest.select(key, "_newest.*").select(*updates.columns)


def stream_ingest_pages(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every landed response available now; return all records ingested so far."""
    pages = read_stream(spark, source, max_files_per_trigger)
    sinks = {
        "records": page_records(pages),
        "quarantine": quarantined_pages(pages),
    }
    queries = [
        df.writeStream.format("parquet")
        .option("path", f"{out_dir}/{name}")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
        for name, df in sinks.items()
    ]
    for q in queries:
        _run(q)
    return spark.read.parquet(f"{out_dir}/records")


def stream_event_rollup(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the event table from raw records as they arrive; return it."""
    recalls = clean_recalls(read_stream(spark, source, max_files_per_trigger))
    return _maintain(build_recall_events(recalls), "event_id", out_dir, "recall_events")


def stream_recall_counts_by_report_week(spark: SparkSession, source: str, out_dir: str,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly (Monday-start) counts of reported recalls, maintained as rows arrive."""
    recalls = clean_recalls(read_stream(spark, source, max_files_per_trigger))
    updates = (
        recalls.where(F.col("report_date").isNotNull())
        .groupBy(F.date_trunc("week", F.col("report_date")).cast("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("recalls"),
            F.count_if(F.col("classification") == F.lit("Class I")).cast("long").alias("class_i"),
        )
    )
    return _maintain(updates, "week_start", out_dir, "weekly_counts")
