"""Gaps of a pull and the fields of its records, on made-up pages."""

from __future__ import annotations

import json

from recallspark.sources.page_audit import field_types, page_field_drift, pull_gaps

LAYOUT = "pull_id long, year int, skip long, http_status int, body string"


def body(total, *records):
    return json.dumps({"meta": {"results": {"total": total}}, "results": list(records)})


def test_gaps_are_offsets_without_a_readable_response(spark):
    pages = spark.createDataFrame([
        (3, 2024, 0, 200, body(3001, {"recall_number": "F-1"}, {"recall_number": "F-2"})),
        (3, 2024, 0, 200, body(3001, {"recall_number": "F-1"}, {"recall_number": "F-2"})),
        (3, 2024, 1000, 200, body(2999, {"recall_number": "F-2"}, {"recall_number": None}, 5)),
        (3, 2024, 2000, 200, body(9000, {"recall_number": "F-9"})[:-2]),
        (3, 2025, 0, 404, "{}"),
        (3, 2026, 0, 500, "<html>"),
        (2, 2024, 0, 200, body("many")),
    ], LAYOUT)
    pulls = spark.createDataFrame([(3, [2023, 2026]), (9, [2024, 2024])], "pull_id long, years_covered array<int>")
    got = {(r.pull_id, r.year): (r.reported, r.landed, r.missing_skips) for r in pull_gaps(pages, pulls).collect()}
    assert got == {(3, 2023): (None, 0, [0]), (3, 2024): (3001, 2, [2000, 3000]), (3, 2025): (0, 0, []), (3, 2026): (None, 0, [0]), (2, 2024): (None, 0, [])}


def test_fields_are_found_with_their_types(spark):
    records = [{"recall_number": "F-1", "New.Field": 1, "openfda": {}}, {"recall_number": None, "New.Field": 1.5, "openfda": []}, {"New.Field": "1", "flag": True}, {}, "text", None]
    pages = spark.createDataFrame([(2, 2024, 0, 200, body(6, *records)), (2, 2024, 0, 500, body(1, {"lost": 1})), (3, 2024, 0, 200, body(0))], LAYOUT)
    got = {(r.pull_id, r.field, r.json_type): (r.records, r.kept) for r in page_field_drift(field_types(pages)).collect()}
    assert {k[1:]: v for k, v in got.items() if k[1] in ("recall_number", "New.Field", "openfda", "flag", "city")} == {
        ("recall_number", "string"): (1, True), ("recall_number", "null"): (1, True), ("recall_number", "absent"): (2, True),
        ("New.Field", "number"): (2, False), ("New.Field", "string"): (1, False), ("New.Field", "absent"): (1, False),
        ("openfda", "object"): (1, False), ("openfda", "array"): (1, False), ("openfda", "absent"): (2, False),
        ("flag", "boolean"): (1, False), ("flag", "absent"): (3, False), ("city", "absent"): (4, True)}
    assert {k[0] for k in got} == {2} and "lost" not in {k[1] for k in got}
