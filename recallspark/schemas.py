"""Declared schemas at every boundary: raw records, landed pages, the recalls
fact and the recall_events dimension."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one raw recall record as the enforcement API delivers it (all text).
RAW_RECORD_FIELDS: tuple[str, ...] = (
    "recall_number",
    "event_id",
    "status",
    "classification",
    "product_type",
    "voluntary_mandated",
    "initial_firm_notification",
    "reason_for_recall",
    "recalling_firm",
    "address_1",
    "city",
    "state",
    "postal_code",
    "country",
    "product_description",
    "product_quantity",
    "code_info",
    "distribution_pattern",
    "recall_initiation_date",
    "center_classification_date",
    "report_date",
    "termination_date",
)

RAW_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in RAW_RECORD_FIELDS])

# A landed API response body. Only the fields the pipeline reads are declared;
# openfda and unknown keys are skipped by the parser.
PAGE_BODY = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("results", T.StructType([
            T.StructField("skip", T.LongType()),
            T.StructField("limit", T.LongType()),
            T.StructField("total", T.LongType()),
        ])),
    ])),
    T.StructField("results", T.ArrayType(RAW_RECORD)),
])

# Raw records with page lineage, as produced by page ingestion.
LANDED_RECORD = T.StructType(
    [
        T.StructField("page_name", T.StringType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_pos", T.IntegerType()),
    ]
    + list(RAW_RECORD.fields)
)

RECALLS_COLUMNS: tuple[str, ...] = (
    "recall_number",
    "event_id",
    "status",
    "classification",
    "voluntary_mandated",
    "initial_firm_notification",
    "reason_category",
    "reason_for_recall",
    "recalling_firm",
    "city",
    "state",
    "state_raw",
    "country",
    "product_description",
    "product_quantity",
    "distribution_pattern",
    "recall_initiation_date",
    "center_classification_date",
    "report_date",
    "termination_date",
)

_DATE_COLUMNS = {"recall_initiation_date", "center_classification_date", "report_date", "termination_date"}

RECALLS = T.StructType([
    T.StructField(
        name,
        T.LongType() if name == "event_id" else T.DateType() if name in _DATE_COLUMNS else T.StringType(),
    )
    for name in RECALLS_COLUMNS
])

RECALL_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("num_recalls", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("classification_primary", T.StringType()),
    T.StructField("distinct_classifications", T.LongType()),
    T.StructField("reason_category_primary", T.StringType()),
    T.StructField("distinct_reason_categories", T.LongType()),
    T.StructField("voluntary_mandated", T.StringType()),
    T.StructField("recalling_firm", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("first_recall_initiation_date", T.DateType()),
    T.StructField("last_recall_initiation_date", T.DateType()),
    T.StructField("earliest_report_date", T.DateType()),
    T.StructField("event_termination_date", T.DateType()),
])

RECALL_EVENTS_COLUMNS: tuple[str, ...] = tuple(f.name for f in RECALL_EVENTS.fields)

PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("pulled_at", T.StringType()),
    T.StructField("total_reported_by_api", T.LongType()),
    T.StructField("years_covered", T.ArrayType(T.IntegerType())),
])
