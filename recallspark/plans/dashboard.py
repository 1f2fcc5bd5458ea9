"""Dashboard jobs: each reads a folder of landed tables and returns one panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallspark.operators import summaries as S
from recallspark.operators.cleaning import landed_selection
from recallspark.operators.rollup import build_recall_events
from recallspark.plans import tables
from recallspark.plans.workspace import shared_root

# Inclusive initiation-date range used by the date-range selection job.
DATE_RANGE_LO = "2015-01-01"
DATE_RANGE_HI = "2019-12-31"


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for the dashboard."""
    return S.kpis(tables.recalls(spark, folder), tables.recall_events(spark, folder))


def dashboard_headline_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures as printed texts."""
    return S.headline_texts(kpis(spark, folder), tables.pulls(spark, folder))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen cleaned states with the most recalls."""
    return S.top_states(tables.recalls(spark, folder), 15)


def yearly_severity_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls per initiation year for Class I, II and III, zero-filled."""
    return S.yearly_severity_pivot(tables.recalls(spark, folder))


def reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls per reason category, Other included."""
    return S.reason_counts(tables.recalls(spark, folder))


def resolution_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of days to termination per severity class."""
    return S.resolution_box_stats(tables.recalls(spark, folder))


def event_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Events per size bucket, all five buckets."""
    return S.event_size_histogram(tables.recall_events(spark, folder))


def faq_top_state(spark: SparkSession, folder: str) -> DataFrame:
    return S.faq_top_state(tables.recalls(spark, folder))


def faq_top_reason(spark: SparkSession, folder: str) -> DataFrame:
    return S.faq_top_reason(tables.recalls(spark, folder))


def faq_other_share(spark: SparkSession, folder: str) -> DataFrame:
    return S.faq_other_share(tables.recalls(spark, folder))


def faq_mega_events(spark: SparkSession, folder: str) -> DataFrame:
    return S.faq_mega_events(tables.recalls(spark, folder), tables.recall_events(spark, folder))


def faq_voluntary_share(spark: SparkSession, folder: str) -> DataFrame:
    return S.faq_voluntary_share(tables.recalls(spark, folder))


def days_to_termination(spark: SparkSession, folder: str) -> DataFrame:
    return S.days_to_termination(tables.recalls(spark, folder))


def severity_measures(spark: SparkSession, folder: str) -> DataFrame:
    return S.severity_measures(tables.recalls(spark, folder))


def event_size_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return S.event_size_bucket(tables.recall_events(spark, folder))


def recalls_in_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls initiated from 2015-01-01 to 2019-12-31 inclusive."""
    landed = landed_selection(lo=DATE_RANGE_LO, hi=DATE_RANGE_HI)
    return S.recalls_in_date_range(tables.recalls(spark, folder, landed), DATE_RANGE_LO, DATE_RANGE_HI)


def state_resolution_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.state_resolution_box_stats(tables.recalls(spark, folder))


# Columns of the recalls fact that the dashboard panels read.
PANEL_COLUMNS = (
    "recall_number", "event_id", "status", "classification", "voluntary_mandated", "reason_category",
    "recalling_firm", "state", "country", "recall_initiation_date", "report_date", "termination_date",
)


def build_dashboard_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's single nested document, with the latest pull's date.

    A dozen panels read the same facts, so the narrow projection they need is
    cleaned once and checkpointed to the shared folder (a reliable checkpoint:
    lost executors re-read it rather than recompute), then every panel and the
    event rollup fan out from it.
    """
    shared_root(spark)
    recalls = tables.recalls(spark, folder).select(*PANEL_COLUMNS).checkpoint(eager=True)
    events = build_recall_events(recalls).checkpoint(eager=True)
    return S.dashboard_payload(recalls, events, tables.pulls(spark, folder))
