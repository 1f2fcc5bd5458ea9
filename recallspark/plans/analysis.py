"""Analysis jobs: firm clusters and learned models over the recalls fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallspark.operators import clusters, lifetimes, models, reach, recurrence, repairs, selections
from recallspark.plans import tables


def firm_event_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.firm_event_clusters(tables.recalls(spark, folder))


def reason_category_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.reason_category_model(tables.recalls(spark, folder))


def reason_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the reason classifier agrees with the rules on held-out recalls."""
    return models.reason_model_accuracy(tables.recalls(spark, folder))


def resolution_time_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.resolution_time_model(tables.recalls(spark, folder))


def resolution_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the resolution-time model on held-out recalls, next to that of the mean."""
    return models.resolution_model_error(tables.recalls(spark, folder))


def resolution_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recalls still open after each number of days, by severity class."""
    return lifetimes.resolution_survival(tables.recalls(spark, folder), tables.pulls(spark, folder))


def open_recalls_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls that stood open at each month's end, by severity class."""
    return lifetimes.open_recalls_by_month(tables.recalls(spark, folder), tables.pulls(spark, folder))


def distribution_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls that reached each state, beside those of firms that sit there."""
    return reach.distribution_reach(tables.recalls(spark, folder))


def propose_date_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Initiation dates that can't be right, with the dates that the records justify."""
    return repairs.propose_date_repairs(tables.recall_raw(spark, folder))


def standardise_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Each spelling of a firm under the firm's most frequent one."""
    return repairs.standardise_firms(tables.recall_raw(spark, folder))


def firm_repeat_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Events that repeat an earlier cause of the same firm."""
    return recurrence.firm_repeat_causes(tables.recall_events(spark, folder), standardise_firms(spark, folder))


def selection_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Figures for every selection of state, cause, class and year."""
    return selections.selection_cube(tables.recalls(spark, folder))


def expected_recalls_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls by month, and how many to expect once late reports are in."""
    return lifetimes.expected_recalls_by_month(tables.recalls(spark, folder), tables.pulls(spark, folder))
