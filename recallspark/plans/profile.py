"""Profiling jobs over the raw records of a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallspark.operators import profiling as P
from recallspark.plans import tables

RESIDUAL_SAMPLE_SIZE = 25


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_shape(tables.recall_raw(spark, folder))


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_null_counts(tables.recall_raw(spark, folder))


def profile_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_duplicate_keys(tables.recall_raw(spark, folder))


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_value_counts(tables.recall_raw(spark, folder))


def profile_top_states(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_top_values(tables.recall_raw(spark, folder), "state", 20)


def profile_odd_length_states(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_odd_length_values(tables.recall_raw(spark, folder), "state", 2)


def profile_malformed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_malformed_dates(tables.recall_raw(spark, folder))


def profile_empty_vs_null(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_empty_vs_null(tables.recall_raw(spark, folder))


def profile_group_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_group_consistency(tables.recalls(spark, folder))


def profile_residual_sample(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_residual_sample(tables.recalls(spark, folder), RESIDUAL_SAMPLE_SIZE)
