from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from recallspark.sources.api import RESPONSE, halves, pull_pages
from recallspark.sources.committed import read_committed

URL = "https://api.recalls.example/enforcement.json"


class Api:
    """A made-up API with records by date. ``cut`` holds pages whose next answers
    are cut off, ``broken`` those that fail with an HTTP error."""

    def __init__(self, spark, dates, cut=None, broken=()):
        self.spark, self.dates, self.cut, self.broken, self.asked = spark, dates, Counter(cut or {}), set(broken), Counter()

    def __call__(self, requests):
        answers = []
        for start, end, skip, limit in requests.collect():
            hits = [k for k, d in enumerate(self.dates) if start is None or d is not None and len(d) == 8 and start <= d <= end]
            meta = {"results": {"skip": skip, "limit": limit, "total": len(hits)}}
            status, body = 200, json.dumps({"meta": meta, "results": [{"recall_number": f"F-{k}"} for k in hits[skip : skip + limit]]})
            if not hits:
                status, body = 404, '{"error": {"code": "NOT_FOUND"}}'
            if limit > 1:
                assert skip <= 4
                self.asked[start, skip] += 1
                if self.cut[start, skip] > 0:
                    self.cut[start, skip] -= 1
                    body = body[:-1]
                if (start, skip) in self.broken:
                    status, body = 500, "<html>"
            answers.append((start, end, skip, limit, status, body, dt.datetime(2026, 1, 1)))
        return self.spark.createDataFrame(answers, RESPONSE)


def pull(spark, folder, api, **more):
    pages = pull_pages(spark, folder, api, URL, 2020, 2022, "2026-01-01T00:00:00+00:00", page_size=2, offset_cap=4, **more)
    return Counter(r["recall_number"] for p in pages.collect() for r in json.loads(p["body"])["results"])


def test_every_dated_record_lands_once_also_beyond_the_offset_cap(spark, scratch):
    # Reach is 6: 2020 has just as many, 2021 more, on neighbouring days.
    dates = ["20200101"] * 6 + ["20210228"] * 5 + ["20210301"] * 6 + ["20211231", "02121207", "20510101", None, "2021-01-01", "2020123"]
    api = Api(spark, dates)
    assert pull(spark, scratch, api) == Counter(f"F-{k}" for k, d in enumerate(dates) if d and len(d) == 8)
    assert set(api.asked.values()) == {1}
    manifest = read_committed(spark, scratch, "manifest").first()
    listed = read_committed(spark, scratch, "manifest_pages").collect()
    assert manifest.asDict() == {"source_url": URL, "pulled_at": "2026-01-01T00:00:00+00:00", "total_reported_by_api": len(dates), "years_covered": [2020, 2022], "pages": len(listed)}
    assert sum(r["records"] for r in listed) == 20 and all(r["records"] <= 2 for r in listed)


def test_a_day_beyond_reach_ends_the_pull(spark, scratch):
    with pytest.raises(ValueError, match="20210301"):
        pull(spark, scratch, Api(spark, ["20210301"] * 7))


def test_cut_off_pages_are_fetched_again(spark, scratch):
    dates = ["20200101"] * 5
    api = Api(spark, dates, cut={("20200101", 2): 2})
    assert pull(spark, scratch, api) == Counter(f"F-{k}" for k in range(5))
    assert api.asked == {("20200101", 0): 1, ("20200101", 2): 3, ("20200101", 4): 1}
    with pytest.raises(RuntimeError, match="unreadable"):
        pull(spark, f"{scratch}/never", Api(spark, dates, cut={("20200101", 2): 99}))


def test_a_stopped_pull_goes_on_without_fetching_landed_pages_again(spark, scratch):
    dates = ["20200101"] * 5 + ["20220101"] * 3
    with pytest.raises(RuntimeError, match="HTTP 500"):
        pull(spark, scratch, Api(spark, dates, broken=[("20200101", 4)]))
    api = Api(spark, dates)
    assert pull(spark, scratch, api) == Counter(f"F-{k}" for k in range(8))
    assert api.asked == {("20200101", 4): 1}
    assert pull(spark, scratch, Api(spark, [])) == Counter(f"F-{k}" for k in range(8))


def test_a_stop_before_the_manifest_leaves_a_pull_that_can_go_on(spark, scratch, monkeypatch):
    import recallspark.sources.api as api_module

    dates, write = ["20200101"] * 3, api_module.write_committed

    def stop(df, base, name):
        if name == "manifest":
            raise KeyboardInterrupt
        return write(df, base, name)

    monkeypatch.setattr(api_module, "write_committed", stop)
    with pytest.raises(KeyboardInterrupt):
        pull(spark, scratch, Api(spark, dates), wave=1)
    monkeypatch.undo()
    api = Api(spark, dates)
    assert sum(pull(spark, scratch, api).values()) == 3 and not api.asked
    assert read_committed(spark, scratch, "manifest").first()["pages"] == 2


def test_landed_pages_are_not_read_again_for_each_wave(spark, scratch, monkeypatch):
    import recallspark.sources.api as api_module

    reads, read = [], api_module.landed_pages
    monkeypatch.setattr(api_module, "landed_pages", lambda *a: reads.append(a) or read(*a))
    assert sum(pull(spark, scratch, Api(spark, ["20200101"] * 6), wave=1).values()) == 6
    assert len(reads) == 2


def test_halves_leave_no_gap():
    assert halves("20200101", "20200102") == [("20200101", "20200101"), ("20200102", "20200102")]
    assert halves("20200228", "20200301") == [("20200228", "20200229"), ("20200301", "20200301")]
    assert halves("00010101", "99991231")[0][0] == "00010101"
