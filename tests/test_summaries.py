from __future__ import annotations

import datetime as dt

from recallspark.functions import pct_half_even
from recallspark.operators import summaries as S
from recallspark.operators.cleaning import clean_recalls
from recallspark.operators.rollup import build_recall_events
from tests.rows import raw_rows

START = dt.date(2020, 1, 1)


def _with_days(spark, per_class: dict[str, list[int]]):
    rows = []
    for cls, days in per_class.items():
        for d in days:
            end = START + dt.timedelta(days=d)
            rows.append({
                "classification": cls,
                "recall_initiation_date": START.strftime("%Y%m%d"),
                "termination_date": end.strftime("%Y%m%d"),
            })
    return clean_recalls(raw_rows(spark, rows))


def test_box_stats_match_hand_values(spark):
    recalls = _with_days(spark, {"Class I": [1, 2, 3, 4, 5, 100], "Class II": [7]})
    got = {r["classification"]: r for r in S.resolution_box_stats(recalls).collect()}
    one = got["Class I"]
    assert (one["n"], one["q1"], one["median"], one["q3"]) == (6, 2.2, 3.5, 4.8)
    assert (one["whisker_lo"], one["whisker_hi"], one["true_max"]) == (1.0, 5.0, 100.0)
    assert (one["outlier_count"], one["outlier_pct"]) == (1, 16.7)
    two = got["Class II"]
    assert (two["q1"], two["median"], two["q3"], two["whisker_lo"], two["whisker_hi"]) == (7.0,) * 5
    assert two["outlier_count"] == 0
    three = got["Class III"]
    assert three["n"] == 0 and three["q1"] is None and three["outlier_pct"] is None
    assert [r["classification"] for r in S.resolution_box_stats(recalls).collect()] == ["Class I", "Class II", "Class III"]


def test_box_stats_keep_negative_durations(spark):
    recalls = _with_days(spark, {"Class I": [-10, 5, 6, 7]})
    one = {r["classification"]: r for r in S.resolution_box_stats(recalls).collect()}["Class I"]
    assert one["n"] == 4 and one["true_max"] == 7.0


def test_event_size_histogram_has_five_buckets(spark):
    sizes = [1, 2, 5, 6, 20, 21, 100, 101]
    rows = [{"event_id": str(i)} for i, s in enumerate(sizes) for _ in range(s)]
    events = build_recall_events(clean_recalls(raw_rows(spark, rows)))
    got = [(r["bucket"], r["bucket_order"], r["events"]) for r in S.event_size_histogram(events).collect()]
    assert got == [("1 (single recall)", 1, 1), ("2–5", 2, 2), ("6–20", 3, 2), ("21–100", 4, 2), ("100+", 5, 1)]
    single = build_recall_events(clean_recalls(raw_rows(spark, [{}])))
    assert [r["events"] for r in S.event_size_histogram(single).collect()] == [1, 0, 0, 0, 0]


def test_percentages_round_half_even_exactly(spark):
    df = spark.createDataFrame([(7, 2000), (1, 16), (3, 16), (1, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct_half_even("n", "d")).collect()]
    assert got == [0.4, 6.2, 18.8, 33.3, 0.0, None]


def test_faq_shares_count_every_row_in_denominator(spark):
    rows = [{"state": "CA"}, {"state": "CA"}, {"state": None}, {"state": "TX", "classification": None},
            {"voluntary_mandated": "FDA Mandated", "state": None}, {"voluntary_mandated": "N/A", "state": None}]
    recalls = clean_recalls(raw_rows(spark, rows))
    top = S.faq_top_state(recalls).collect()[0]
    assert (top["state"], top["recalls"], top["pct"]) == ("CA", 2, 33.3)
    vol = S.faq_voluntary_share(recalls).collect()[0]
    assert (vol["voluntary_pct"], vol["mandated_pct"]) == (66.7, 16.7)


def test_top_states_ties_by_state(spark):
    rows = [{"state": s} for s in ["TX", "CA", "NY", "NY"]]
    got = [(r["rank"], r["state"], r["recalls"]) for r in S.top_states(clean_recalls(raw_rows(spark, rows))).collect()]
    assert got == [(1, "NY", 2), (2, "CA", 1), (3, "TX", 1)]


def test_yearly_pivot_zero_fills_and_skips_other_classes(spark):
    rows = [
        {"classification": "Class I", "recall_initiation_date": "20190101"},
        {"classification": "Class III", "recall_initiation_date": "20200101"},
        {"classification": "Not Yet Classified", "recall_initiation_date": "20210101"},
    ]
    got = [tuple(r) for r in S.yearly_severity_pivot(clean_recalls(raw_rows(spark, rows))).collect()]
    assert got == [(2019, 1, 0, 0), (2020, 0, 0, 1)]


def test_payload_is_one_row(spark):
    recalls = clean_recalls(raw_rows(spark, [{}, {"state": "TX"}]))
    doc = S.dashboard_payload(recalls, build_recall_events(recalls))
    rows = doc.collect()
    assert len(rows) == 1
    assert rows[0]["kpis"]["total_recalls"] == 2
