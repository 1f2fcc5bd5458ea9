from __future__ import annotations

import datetime as dt

from recallspark.operators.cleaning import clean_recalls
from recallspark.operators.rollup import build_recall_events, events_report, terminated_without_date
from recallspark.schemas import RECALL_EVENTS_COLUMNS
from tests.rows import raw_rows


def _events(spark, rows):
    recalls = clean_recalls(raw_rows(spark, rows))
    return recalls, {r["event_id"]: r for r in build_recall_events(recalls).collect()}


def test_completed_rows_keep_event_open(spark):
    rows = [{"event_id": "7", "status": "Terminated"} for _ in range(404)] + [
        {"event_id": "7", "status": "Completed"} for _ in range(5)
    ]
    _, ev = _events(spark, rows)
    assert ev[7]["num_recalls"] == 409
    assert ev[7]["status"] == "Completed"
    assert ev[7]["event_termination_date"] is None


def test_most_severe_class_and_distinct_counts(spark):
    _, ev = _events(spark, [
        {"classification": "Class III"}, {"classification": "Class I"}, {"classification": "Not Yet Classified"},
        {"classification": None},
    ])
    assert ev[1]["classification_primary"] == "Class I"
    assert ev[1]["distinct_classifications"] == 3


def test_mode_ties_go_to_smallest_label(spark):
    _, ev = _events(spark, [{"reason_for_recall": "salmonella"}, {"reason_for_recall": "listeria"}])
    assert ev[1]["reason_category_primary"] == "Listeria"
    assert ev[1]["distinct_reason_categories"] == 2


def test_termination_date_needs_every_row_terminated(spark):
    _, ev = _events(spark, [
        {"termination_date": "20200105"}, {"termination_date": None}, {"termination_date": "20200301"},
    ])
    assert ev[1]["event_termination_date"] == dt.date(2020, 3, 1)
    recalls, ev = _events(spark, [{"termination_date": None}, {"termination_date": None}])
    assert ev[1]["status"] == "Terminated" and ev[1]["event_termination_date"] is None
    events = build_recall_events(recalls)
    assert [tuple(r) for r in terminated_without_date(events).collect()] == [(1, 2)]


def test_unknown_status_blocks_date_but_not_label(spark):
    for other in ("Pending", None, "terminated"):
        recalls, ev = _events(spark, [{"termination_date": "20200105"}, {"status": other}])
        assert ev[1]["status"] == "Terminated"
        assert ev[1]["event_termination_date"] is None
        report = events_report(recalls, build_recall_events(recalls)).collect()[0]
        assert report["terminated_missing_date_ids"] == [1]


def test_first_values_skip_nulls_by_recall_number(spark):
    _, ev = _events(spark, [
        {"recall_number": "F-0001-2020", "state": None, "recalling_firm": None},
        {"recall_number": "F-0002-2020", "state": "TX", "recalling_firm": "Zeta"},
        {"recall_number": "F-0003-2020", "state": "CA", "recalling_firm": "Alpha"},
    ])
    assert ev[1]["state"] == "TX"
    assert ev[1]["recalling_firm"] == "Zeta"


def test_equal_rank_ties_go_to_smallest_recall_number(spark):
    _, ev = _events(spark, [
        {"recall_number": "F-0002-2020", "status": "Pending"},
        {"recall_number": "F-0001-2020", "status": "weird"},
    ])
    assert ev[1]["status"] == "weird"


def test_null_event_ids_are_skipped_and_columns_ordered(spark):
    recalls, ev = _events(spark, [{"event_id": None}, {"event_id": "  042"}, {"event_id": "x"}])
    assert set(ev) == {42}
    assert tuple(build_recall_events(recalls).columns) == RECALL_EVENTS_COLUMNS
    report = events_report(recalls, build_recall_events(recalls)).collect()[0]
    assert report["input_recall_rows"] == 3 and report["output_event_rows"] == 1


def test_rollup_uses_one_shuffle(spark):
    recalls = clean_recalls(raw_rows(spark, [{}]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = build_recall_events(recalls)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan


def test_hot_event_rolls_up_like_small_ones(spark):
    rows = [{"event_id": "96483", "state": "GA" if i % 2 else "FL", "recall_number": f"F-{i:06d}-2009"} for i in range(3000)]
    rows += [{"event_id": str(i), "recall_number": f"G-{i:06d}-2009"} for i in range(50)]
    recalls = clean_recalls(raw_rows(spark, rows)).repartition(16)
    ev = {r["event_id"]: r for r in build_recall_events(recalls).collect()}
    assert ev[96483]["num_recalls"] == 3000
    assert ev[96483]["state"] == "FL"
    assert sum(r["num_recalls"] for r in ev.values()) == 3050
