from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recallspark.operators.cleaning import clean_recalls, cleaning_report
from recallspark.schemas import RECALLS, RECALLS_COLUMNS
from tests.rows import raw_rows

# Reason texts and the category each must get, in rule priority order.
REASONS = [
    ("Undeclared milk in the glaze", "Undeclared Allergen"),
    ("May be contaminated with Listeria", "Listeria"),
    ("Positive for SALMONELLA", "Salmonella"),
    ("E. coli O157:H7 detected", "E. coli"),
    ("Pieces of plastic in the jar", "Foreign Material"),
    ("Elevated lead levels", "Heavy Metal Contamination"),
    ("Pesticide above tolerance", "Pesticide/Chemical"),
    ("Swollen cans", "Temperature Abuse/Spoilage"),
    ("Mislabeled net weight", "Labeling/Misbranding"),
    ("Not made under GMP rules", "Insanitary/Processing"),
    ("Visible mold", "Other Pathogen/Contamination"),
    ("Off odor reported", "Other"),
    ("Heavy metal (arsenic) found", "Foreign Material"),
    ("Label fails to declare soy; Salmonella risk", "Undeclared Allergen"),
    ("The coliform count was high", "E. coli"),
    ("May lead to illness", "Heavy Metal Contamination"),
    ("Misleading claim", "Other"),
    ("cGMP deviations", "Other"),
    ("Leaking plastic cups", "Foreign Material"),
    ("Contaminated with a cleaning chemical", "Pesticide/Chemical"),
    ("Chemical contamination", "Other Pathogen/Contamination"),
    ("e. coli in water", "E. coli"),
    ("fails to declare egg", "Undeclared Allergen"),
    ("contaminated\rwith chemical", "Pesticide/Chemical"),
    ("contaminated\nwith chemical", "Other Pathogen/Contamination"),
    ("élead", "Other"),
    ("", "Other"),
    (None, "Other"),
]


def test_reason_categories_follow_rule_order(spark):
    raw = raw_rows(spark, [{"reason_for_recall": text} for text, _ in REASONS])
    got = [r["reason_category"] for r in clean_recalls(raw).orderBy("recall_number").collect()]
    assert got == [label for _, label in REASONS]


def test_schema_and_row_count_preserved(spark):
    raw = raw_rows(spark, [{}, {}, {"event_id": None}])
    recalls = clean_recalls(raw.unionByName(raw))
    assert tuple(recalls.columns) == RECALLS_COLUMNS
    assert recalls.schema == RECALLS or [f.dataType for f in recalls.schema] == [f.dataType for f in RECALLS]
    assert recalls.count() == 6


def test_dates_parse_strictly(spark):
    cases = [
        ("20121207", dt.date(2012, 12, 7)),
        ("20130230", None),
        ("", None),
        (None, None),
        ("2012-12-07", None),
        ("2012120", None),
        (" 20121207", None),
        ("01300514", None),
        ("16770921", None),
        ("16770922", dt.date(1677, 9, 22)),
        ("22620411", dt.date(2262, 4, 11)),
        ("22620412", None),
    ]
    raw = raw_rows(spark, [{"report_date": d} for d, _ in cases])
    got = [r["report_date"] for r in clean_recalls(raw).orderBy("recall_number").collect()]
    assert got == [want for _, want in cases]


def test_known_fix_runs_before_parsing_and_is_counted(spark):
    raw = raw_rows(spark, [
        {"recall_number": "F-0880-2013", "recall_initiation_date": "02121207"},
        {"recall_number": "F-0881-2013", "recall_initiation_date": "02121207"},
    ])
    recalls = clean_recalls(raw)
    got = dict((r["recall_number"], r["recall_initiation_date"]) for r in recalls.collect())
    assert got == {"F-0880-2013": dt.date(2012, 12, 7), "F-0881-2013": None}
    report = cleaning_report(raw, recalls).collect()[0]
    assert report["known_fixes_applied"] == 1
    assert report["null_initiation"] == 1
    assert report["dropped_columns"] == ["openfda", "product_type"]


def test_known_fix_not_counted_when_text_already_right(spark):
    raw = raw_rows(spark, [{"recall_number": "F-0880-2013", "recall_initiation_date": "20121207"}])
    assert cleaning_report(raw, clean_recalls(raw)).collect()[0]["known_fixes_applied"] == 0


def test_state_normalisation(spark):
    cases = [
        ("CA", "United States", "CA"),
        ("PR", "United States", "PR"),
        ("CA", "Canada", None),
        ("CA", None, None),
        ("AS", "United States", None),
        ("ca", "United States", None),
        ("N/A", "United States", None),
        ("", "United States", None),
        (" TX", "United States", None),
        (None, "United States", None),
    ]
    raw = raw_rows(spark, [{"state": s, "country": c} for s, c, _ in cases])
    rows = clean_recalls(raw).orderBy("recall_number").collect()
    assert [r["state"] for r in rows] == [w for _, _, w in cases]
    assert [r["state_raw"] for r in rows] == [s for s, _, _ in cases]
    report = cleaning_report(raw, clean_recalls(raw)).collect()[0]
    assert report["state_nulled_count"] == 8


def test_voluntary_sentinels_and_event_ids(spark):
    raw = raw_rows(spark, [
        {"voluntary_mandated": "N/A", "event_id": " 0123 "},
        {"voluntary_mandated": "", "event_id": ""},
        {"voluntary_mandated": None, "event_id": None},
        {"voluntary_mandated": "FDA Mandated", "event_id": "12a"},
        {"voluntary_mandated": "n/a", "event_id": "99999999999999999999"},
    ])
    rows = clean_recalls(raw).orderBy("recall_number").select("voluntary_mandated", "event_id").collect()
    assert [tuple(r) for r in rows] == [
        ("Unknown", 123), ("Unknown", None), (None, None), ("FDA Mandated", None), ("n/a", None),
    ]


def test_cleaning_is_narrow(spark):
    raw = raw_rows(spark, [{}])
    plan = clean_recalls(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_whole_text_is_searched(spark):
    long_reason = "x" * 50_000 + " listeria"
    raw = raw_rows(spark, [{"reason_for_recall": long_reason}])
    assert clean_recalls(raw).select(F.col("reason_category")).collect()[0][0] == "Listeria"


def test_event_id_with_a_line_break_is_no_number(spark):
    from recallspark.operators.cleaning import event_id_as_long

    rows = spark.createDataFrame([("123",), (" 0123 ",), ("123\n",)], "event_id string")
    assert [r[0] for r in rows.select(event_id_as_long("event_id")).collect()] == [123, 123, None]
