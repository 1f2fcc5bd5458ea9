"""Builders of small raw-record tables for tests. All rows are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recallspark.schemas import RAW_RECORD_FIELDS

RAW_COLUMNS = ("recall_number", "page_name", "page_pos", *[f for f in RAW_RECORD_FIELDS if f != "recall_number"], "openfda")

RAW_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c == "page_pos" else T.StringType()) for c in RAW_COLUMNS
])

DEFAULTS = {
    "page_name": "pull-0001/s000/2020_page_000000.json",
    "page_pos": 0,
    "status": "Terminated",
    "classification": "Class II",
    "product_type": "Food",
    "voluntary_mandated": "Voluntary: Firm initiated",
    "reason_for_recall": "Undeclared milk",
    "recalling_firm": "Acme Foods",
    "state": "CA",
    "country": "United States",
    "recall_initiation_date": "20200105",
    "center_classification_date": "20200110",
    "report_date": "20200115",
    "termination_date": "20200301",
    "openfda": "{}",
}


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw table from partial dicts; unspecified columns take DEFAULTS."""
    out = []
    for i, r in enumerate(rows):
        full = {c: None for c in RAW_COLUMNS}
        full.update(DEFAULTS)
        full["recall_number"] = f"F-{i:04d}-2020"
        full["event_id"] = "1"
        full["page_pos"] = i
        full.update(r)
        out.append(tuple(full[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(out, RAW_SCHEMA)
