"""Selections, expected counts, repeated causes, bar codes and releases, on made-up records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recallspark.operators.barcodes import named_upcs
from recallspark.operators.cleaning import clean_recalls
from recallspark.operators.lifetimes import expected_recalls_by_month
from recallspark.operators.recurrence import firm_repeat_causes
from recallspark.operators.refresh import merge_refresh_pull
from recallspark.operators.repairs import standardise_firms
from recallspark.operators.rollup import build_recall_events
from recallspark.operators.selections import selection_cube
from tests.rows import raw_rows


def test_selections_count_whole_events_and_skip_missing_values(spark):
    recalls = clean_recalls(raw_rows(spark, [
        {"event_id": "1", "state": "CA", "termination_date": "20200106"},
        {"event_id": "1", "state": "TX", "termination_date": "20200108"},
        {"event_id": None, "state": "CA", "termination_date": None, "classification": None},
        {"event_id": "2", "state": "N/A", "termination_date": "20200115"},
    ]))
    got = {(r.state, r.reason_category, r.classification, r.year): (r.recalls, r.events, r.largest_event, r.median_days) for r in selection_cube(recalls).collect()}
    assert got[None, None, None, None] == (4, 2, 2, 3.0)
    assert got["CA", None, None, None] == (2, 1, 2, 1.0)
    assert got["TX", None, "Class II", 2020] == (1, 1, 2, 3.0)
    assert got[None, None, "Class II", None] == (3, 2, 2, 3.0)
    assert len(got) == len(selection_cube(recalls).collect()) == 8 + 8 + 8


def test_late_reports_are_expected_again(spark):
    dates = [("20200105", "20200120")] * 2 + [("20200105", "20200220")] + [("20200205", "20200207")] * 4 + [("20200205", "20200301"), ("20200205", "20200105")]
    recalls = clean_recalls(raw_rows(spark, [{"recall_initiation_date": a, "report_date": b} for a, b in dates]))
    pulls = spark.createDataFrame([(1, "2020-03-31T00:00:00+00:00")], "pull_id long, pulled_at string")
    got = {r.month: (r.reported, r.expected) for r in expected_recalls_by_month(recalls, pulls).collect()}
    # Of January's recalls two were known at once and one more a month later.
    assert got == {dt.date(2020, 1, 1): (3, 3.0), dt.date(2020, 2, 1): (4, 6.0)}


def test_spellings_of_a_firm_share_a_series(spark):
    raw = raw_rows(spark, [{"event_id": str(n), "recalling_firm": firm, "recall_initiation_date": day, "reason_for_recall": reason} for n, firm, day, reason in (
        (7, "Acme Foods, Inc.", "20200101", "Undeclared milk"), (3, "ACME  foods Inc", "20200111", "undeclared egg"), (4, "Acme Foods, Inc.", "20200111", "Undeclared soy"),
        (5, "Acme Foods, Inc.", "20200112", "Listeria"), (6, "Bravo", "20200112", "Undeclared soy"), (8, "Acme Foods, Inc.", None, "Undeclared soy"))])
    got = sorted((r.event_id, r.firm_name, r.repeat_number, r.previous_event_id, r.days_since_previous) for r in firm_repeat_causes(build_recall_events(clean_recalls(raw)), standardise_firms(raw)).collect())
    assert got == [(3, "Acme Foods, Inc.", 1, 7, 10), (4, "Acme Foods, Inc.", 2, 3, 0)]


@pytest.mark.parametrize(("text", "codes"), [
    ("UPC: 0 12345-67890 5, upc#12345678", ["012345678905", "12345678"]),
    ("UPC 1234567 and UPC 123456789012345", []),
    ("UPC :- 12345678  9 UPC 1234-5678", ["12345678"]),
    ("UPC codes 12345678", []),
    ("UPC " + "1 " * 200_000 + "UPC 87654321", ["87654321"]),
    (None, None),
])
def test_bar_codes_are_taken_whole(spark, text, codes):
    assert spark.createDataFrame([(text,)], "t string").select(named_upcs(F.col("t"))).first()[0] == codes
