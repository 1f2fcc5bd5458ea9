"""Lifetimes, reach, repairs and report documents on hand-worked, made-up records."""

from __future__ import annotations

import datetime as dt

from recallspark.functions import grouped_digits
from recallspark.operators import documents, lifetimes, reach, repairs
from recallspark.operators.cleaning import clean_recalls, landed_selection
from recallspark.plans import dashboard, model, views
from tests.rows import raw_rows


def recalls(spark, rows):
    return clean_recalls(raw_rows(spark, rows))


def pulled(spark, day="2020-03-10"):
    return spark.createDataFrame([(1, f"{day}T01:00:00+00:00"), (3, "2021-01-01T00:00:00+00:00")], "pull_id long, pulled_at string")


def open_since(day, **more):
    return {"status": "Ongoing", "termination_date": None, "recall_initiation_date": day} | more


def test_survival_counts_open_recalls_among_those_at_risk(spark):
    ended = lambda start, end: {"recall_initiation_date": start, "termination_date": end}
    given = [ended("20200101", "20200106"), ended("20200101", "20200106"), ended("20200101", "20200111"), open_since("20200301"), open_since("20200229"),
             ended("20200110", "20200101"), {"termination_date": None}, open_since("20200311"), open_since("20200101", classification="Class III"), open_since("20200101", classification="Other")]
    got = lifetimes.resolution_survival(recalls(spark, given), pulled(spark)).orderBy("days").collect()
    # Five recalls: two end after 5 days, one is open after 9, one ends after 10 and one is open after 10.
    assert [tuple(r)[:4] for r in got] == [("Class II", 5, 5, 2), ("Class II", 10, 2, 1)]
    assert [round(r.open_share, 9) for r in got] == [0.6, 0.3]


def test_open_recalls_fill_months_without_changes(spark):
    given = [{"recall_initiation_date": "20191205", "termination_date": "20200201"}, open_since("20191231"), open_since("20200310"), {"recall_initiation_date": "20200110", "termination_date": "20200101"}]
    got = lifetimes.open_recalls_by_month(recalls(spark, given), pulled(spark))
    assert [tuple(r)[1:] for r in got.where("classification = 'Class II'").orderBy("month").collect()] == [
        (dt.date(2019, 12, 1), 2, 0, 2), (dt.date(2020, 1, 1), 0, 0, 2), (dt.date(2020, 2, 1), 0, 1, 1)]
    assert got.count() == 9 and got.where("classification != 'Class II'").selectExpr("sum(open_at_end)").first()[0] == 0


def test_reach_counts_a_recall_once_a_state(spark):
    texts = ["CA, NV and CA", "Nationwide, PR", "NATIONWIDE", "CAT IN a hat; éOR OR2", "ca", None]
    given = [{"distribution_pattern": t, "classification": "Class I" if k == 0 else "Class II", "state": "NV"} for k, t in enumerate(texts)]
    got = {r.state: tuple(r)[1:] for r in reach.distribution_reach(recalls(spark, given)).collect()}
    assert len(got) == 54
    assert [got[s] for s in ("CA", "NV", "IN", "OR", "TX", "PR", "GU")] == [(3, 1, 0), (3, 1, 6), (3, 0, 0), (2, 0, 0), (2, 0, 0), (1, 0, 0), (0, 0, 0)]


def test_date_repairs_keep_month_and_day(spark):
    cases = [("02121207", "20130114", "20130123", "2012-12-07"), ("0212-0229", "20130114", "20130123", "2012-02-29"), ("19000229", "19040228", "20130123", "1896-02-29"),
             ("20300115", "20130115", "20130123", "2013-01-15"), ("02120230", "20130114", "20130123", None), ("2012120", "20130114", "20130123", None), (None, "20130114", "20130123", None),
             ("02121207", None, "20130123", None), ("20031231", "20130114", "20130123", "2012-12-31")]
    given = [{"recall_initiation_date": a, "center_classification_date": b, "report_date": c} for a, b, c, _ in cases] + [{"recall_initiation_date": "20040101"}, {"recall_initiation_date": "20261231"}]
    got = repairs.propose_date_repairs(raw_rows(spark, given)).orderBy("page_pos").collect()
    assert [r.proposed_date and r.proposed_date.isoformat() for r in got] == [c[3] for c in cases]


def test_spellings_of_a_firm_share_the_most_frequent_one(spark):
    names = ["Acme Inc."] * 2 + ["ACME, Inc", "acme  inc", "Zed", "zed", None, " ., "]
    got = repairs.standardise_firms(raw_rows(spark, [{"recalling_firm": n} for n in names])).collect()
    assert {tuple(r) for r in got} == {("Acme Inc.", "Acme Inc.", 2, 4), ("ACME, Inc", "Acme Inc.", 1, 4), ("acme  inc", "Acme Inc.", 1, 4), ("Zed", "Zed", 1, 2), ("zed", "Zed", 1, 2)}


def test_written_documents_read_back_with_all_parts(spark, data_root):
    got = model.audit_documents(spark, f"{data_root}/sf0.001").collect()
    counts = {r.entry: r.recalls for r in got if r.report == "cleaning_report"}
    assert "Other" in counts and sum(counts.values()) == spark.read.parquet(f"{data_root}/sf0.001/recall_raw.parquet").count()
    assert {r.entry: r.description for r in got if r.report == "events_report"} == documents.ROLLUP_RULES


def test_digits_are_grouped_in_threes(spark):
    numbers = [0, 999, 1000, -1234567, 12345678901, None]
    got = spark.createDataFrame([(n,) for n in numbers], "n long").select(grouped_digits("n")).collect()
    assert [r[0] for r in got] == ["0", "999", "1,000", "-1,234,567", "12,345,678,901", None]


def test_selections_reach_the_scan_and_keep_corrected_recalls(spark, data_root, capsys):
    for job in (dashboard.recalls_in_date_range, views.cross_filter_recalls):
        job(spark, f"{data_root}/sf0.001").explain("formatted")
        pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
        assert "GreaterThanOrEqual(recall_initiation_date,20" in pushed and "F-0880-2013" in pushed
    fixed = raw_rows(spark, [{"recall_number": "F-0880-2013", "recall_initiation_date": "02121207"}, {"recall_initiation_date": "20121206"}, {"recall_initiation_date": "20121208"}])
    assert [r.recall_number for r in fixed.where(landed_selection("CA", "2012-12-07", "2012-12-07")).collect()] == ["F-0880-2013"]
