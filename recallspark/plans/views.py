"""BI view jobs: each reads a folder of landed tables and returns one view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallspark.operators import approx, audit, views
from recallspark.operators.cleaning import landed_selection
from recallspark.plans import tables
from recallspark.plans.workspace import new_run_dir
from recallspark.sources.files import write_table

# The dashboard selection used by the cross-filter jobs.
SELECTED_STATE = "CA"
SELECTED_FROM = "2010-01-01"
SELECTED_TO = "2020-12-31"
# The reason category selected for the drill-down table.
DRILL_DOWN_CATEGORY = "Listeria"
# Bin width, in days, of the resolution-time histogram.
HISTOGRAM_WIDTH = 30


def state_metric(spark: SparkSession, folder: str) -> DataFrame:
    return views.state_metric(tables.recalls(spark, folder))


def yearly_trend_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return views.yearly_trend_by_class(tables.recalls(spark, folder))


def reason_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return views.reason_by_class(tables.recalls(spark, folder))


def bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.bucket_summary(tables.recall_events(spark, folder))


def resolution_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return views.resolution_histogram(tables.recalls(spark, folder), HISTOGRAM_WIDTH)


def relate_recalls_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every recall with its event's measures. The events are written first, so
    that the join can split an event with very many recalls."""
    events = write_table(tables.recall_events(spark, folder), f"{new_run_dir(spark, 'relate_events')}/recall_events")
    return views.relate_recalls_events(tables.recalls(spark, folder), events)


def _selection():
    return views.selection(state=SELECTED_STATE, lo=SELECTED_FROM, hi=SELECTED_TO)


def cross_filter_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls of California initiated 2010-2020."""
    landed = landed_selection(SELECTED_STATE, SELECTED_FROM, SELECTED_TO)
    return views.cross_filter_recalls(tables.recalls(spark, folder, landed), _selection())


def cross_filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events touched by that selection, at their full size."""
    return views.cross_filter_events(tables.recalls(spark, folder), _selection())


def drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows of Listeria recalls, newest first."""
    return views.drill_down(tables.recalls(spark, folder), views.selection(reason_category=DRILL_DOWN_CATEGORY))


def state_top_reason(spark: SparkSession, folder: str) -> DataFrame:
    return views.state_top_reason(tables.recalls(spark, folder))


def largest_event_callout(spark: SparkSession, folder: str) -> DataFrame:
    return views.largest_event_callout(tables.recall_events(spark, folder))


def state_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return views.state_yearly_trend(tables.recalls(spark, folder))


def reason_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return views.reason_yearly_trend(tables.recalls(spark, folder))


def event_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return views.event_yearly_counts(tables.recall_events(spark, folder))


def state_event_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return views.state_event_size_histogram(tables.recalls(spark, folder), tables.recall_events(spark, folder))


def category_event_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return views.category_event_size_histogram(tables.recalls(spark, folder), tables.recall_events(spark, folder))


def mixed_events_detail(spark: SparkSession, folder: str) -> DataFrame:
    return views.mixed_events_detail(tables.recalls(spark, folder))


def resolution_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return views.resolution_by_year(tables.recalls(spark, folder))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    recalls = tables.recalls(spark, folder)
    return audit.reconcile_counts(
        tables.recall_raw(spark, folder), recalls, tables.recall_events(spark, folder), tables.pulls(spark, folder)
    )


def duplicate_recall_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_recall_numbers(tables.recall_raw(spark, folder))


def state_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.state_cleaning_audit(tables.recall_raw(spark, folder))


def residual_reason_terms(spark: SparkSession, folder: str) -> DataFrame:
    return audit.residual_reason_terms(tables.recalls(spark, folder))


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_resolution_quantiles(tables.recalls(spark, folder))


def approx_distinct_firms_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_firms_by_year(tables.recalls(spark, folder))


def approx_top_states(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_states(tables.recalls(spark, folder))
