"""Modelling jobs: clean, roll up and audit, writing the tables and reports.

``clean_recalls`` and ``build_recall_events`` write their table (and a JSON
report side output, NULL fields kept) into a fresh folder under the session's
shared checkpoint root, then return the written table, so the result a caller
reads is exactly what was persisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallspark.operators import cleaning, documents, rollup
from recallspark.plans import tables
from recallspark.plans.workspace import new_run_dir
from recallspark.sources.files import read_json_report, write_json_report, write_table


def clean_recalls(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the recalls table and the cleaning report; return the written table."""
    out = out_dir or new_run_dir(spark, "clean_recalls")
    raw = tables.recall_raw(spark, folder)
    recalls = cleaning.clean_recalls(raw)
    written = write_table(recalls, f"{out}/recalls")
    write_json_report(cleaning.cleaning_report(raw, written), f"{out}/cleaning_report")
    return written


def build_recall_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the recall_events table and the events report; return the written table."""
    out = out_dir or new_run_dir(spark, "build_recall_events")
    recalls = tables.recalls(spark, folder)
    events = write_table(rollup.build_recall_events(recalls), f"{out}/recall_events")
    write_json_report(rollup.events_report(recalls, events), f"{out}/events_report")
    return events


def _written(report: DataFrame, name: str) -> DataFrame:
    path = write_json_report(report, f"{new_run_dir(report.sparkSession, name)}/{name}")
    return read_json_report(report.sparkSession, path, report.schema)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of the cleaning step, written as a JSON document and read back."""
    raw = tables.recall_raw(spark, folder)
    return _written(cleaning.cleaning_report(raw, cleaning.clean_recalls(raw)), "cleaning_report")


def events_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of the event rollup, written as a JSON document and read back."""
    recalls = tables.recalls(spark, folder)
    return _written(rollup.events_report(recalls, rollup.build_recall_events(recalls)), "events_report")


def terminated_without_date(spark: SparkSession, folder: str) -> DataFrame:
    """Events marked Terminated that have no termination date."""
    return rollup.terminated_without_date(tables.recall_events(spark, folder))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write both reports as complete JSON documents, with counts by reason
    category and the rollup's rules in words, and return these parts as read back."""
    raw, recalls = tables.recall_raw(spark, folder), tables.recalls(spark, folder)
    figures = documents.with_category_counts(cleaning.cleaning_report(raw, recalls), recalls)
    rules = documents.with_rules(rollup.events_report(recalls, tables.recall_events(spark, folder)))
    return documents.document_entries(_written(figures, "cleaning_report"), _written(rules, "events_report"))
