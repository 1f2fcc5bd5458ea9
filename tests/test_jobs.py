"""Behaviour of the stateful and iterative jobs: stream restarts, clusters,
restartable rebuilds, exports, approximations and models."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recallspark.operators import approx, clusters, models
from recallspark.operators.cleaning import clean_recalls
from recallspark.operators.rollup import build_recall_events
from recallspark.plans import publish, tables
from recallspark.sources.committed import read_committed
from recallspark.streaming import jobs
from tests.rows import raw_rows


def _split_parquet(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_rollup_survives_restarts(spark, data_root, scratch):
    landing = f"{scratch}/landing"
    staged = f"{scratch}/staged"
    os.makedirs(landing)
    os.makedirs(staged)
    parts = _split_parquet(f"{data_root}/odd/recall_raw.parquet", staged, 6)
    out = f"{scratch}/out"
    for i, part in enumerate(parts):
        os.link(part, f"{landing}/{os.path.basename(part)}")
        if i % 2 == 1:
            jobs.stream_event_rollup(spark, landing, out, max_files_per_trigger=1)
    streamed = jobs.stream_event_rollup(spark, landing, out, max_files_per_trigger=1)
    batch = build_recall_events(tables.recalls(spark, f"{data_root}/odd"))
    assert _rows(streamed) == _rows(batch)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_firm_clusters_match_union_find(spark):
    # A chain of events linked through firms, a hub firm, spelling drift and unlinked events.
    rows = []
    for e in range(1, 40):
        rows.append({"event_id": str(e), "recalling_firm": f"Firm {e // 2}"})
    for e in range(100, 130):
        rows.append({"event_id": str(e), "recalling_firm": "Hub Foods"})
    rows += [
        {"event_id": "200", "recalling_firm": "  hub foods "},
        {"event_id": "201", "recalling_firm": ""},
        {"event_id": "202", "recalling_firm": None},
        {"event_id": "39", "recalling_firm": "Hub Foods"},
    ]
    recalls = clean_recalls(raw_rows(spark, rows))
    got = {r["event_id"]: (r["cluster_id"], r["cluster_events"]) for r in clusters.firm_event_clusters(recalls).collect()}
    by_firm = {}
    for r in rows:
        firm = (r["recalling_firm"] or "").strip().lower()
        if firm:
            by_firm.setdefault(firm, []).append(int(r["event_id"]))
    pairs = [(ids[0], x) for ids in by_firm.values() for x in ids]
    roots = _union_find(pairs + [(int(r["event_id"]), int(r["event_id"])) for r in rows])
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {e: (root, sizes[root]) for e, root in roots.items()}


def test_rebuild_is_restartable_and_never_doubles(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    base = f"{scratch}/rebuild"
    first = dict((r["table_name"], r["rows"]) for r in publish.rebuild(spark, folder, base).collect())
    again = dict((r["table_name"], r["rows"]) for r in publish.rebuild(spark, folder, base).collect())
    raw_rows_n = tables.recall_raw(spark, folder).count()
    events_n = tables.recalls(spark, folder).where("event_id IS NOT NULL").select("event_id").distinct().count()
    assert first == again == {"recalls": raw_rows_n, "recall_events": events_n, "cleaning_report": 1, "events_report": 1}
    assert read_committed(spark, base, "recalls").count() == raw_rows_n


def test_csv_export_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up text with commas, quotes, line breaks, spaces and non-ASCII.
    rows = [
        {"product_description": 'Jar, "glass"\nline two', "city": "  Crème ", "state": ""},
        {"product_description": "", "city": None},
        {"product_description": "plain\r\nwindows"},
    ]
    recalls = clean_recalls(raw_rows(spark, rows))
    summary = publish._csv_round_trip("recalls", recalls, f"{scratch}/csv", recalls.schema).collect()[0]
    assert (summary["rows_written"], summary["rows_read"], summary["mismatched_rows"]) == (3, 3, 0)


def test_approximations_stay_in_bounds(spark, data_root):
    recalls = tables.recalls(spark, f"{data_root}/sf0.01")
    firms = {r["year"]: r["firms"] for r in approx.approx_distinct_firms_by_year(recalls).collect()}
    exact = {
        r["year"]: r["n"]
        for r in recalls.where("recall_initiation_date IS NOT NULL AND recalling_firm IS NOT NULL")
        .groupBy(F.year("recall_initiation_date").alias("year"))
        .agg(F.count_distinct("recalling_firm").alias("n"))
        .collect()
    }
    assert set(firms) == set(exact)
    assert all(abs(firms[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    days = recalls.select(
        "classification", F.datediff("termination_date", "recall_initiation_date").alias("d")
    ).where("d IS NOT NULL").collect()
    for row in approx.approx_resolution_quantiles(recalls).collect():
        values = sorted(r["d"] for r in days if r["classification"] == row["classification"])
        n = len(values)
        assert row["n"] == n
        for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)
    states = {r["state"]: r["recalls"] for r in approx.approx_top_states(recalls).collect()}
    counts = {r["state"]: r["count"] for r in recalls.where("state IS NOT NULL").groupBy("state").count().collect()}
    total = sum(counts.values())
    assert all(s in states for s, c in counts.items() if c >= 0.02 * total)
    assert all(counts[s] >= 0.01 * total and abs(states[s] - counts[s]) <= 0.005 * total for s in states)


def test_firm_history_knows_only_other_recalls_that_had_ended(spark):
    rows = [("A", "20200101", "20200111"), ("A", "20200101", "20200111"), ("B", "20200105", "20200125"), ("C", "20200112", None), ("D", "20200201", "20200101"), ("E", None, None)]
    recalls = clean_recalls(raw_rows(spark, [{"recall_number": n, "recalling_firm": "Firm", "recall_initiation_date": a, "termination_date": b} for n, a, b in rows]))
    found = {r["recall_number"]: (r["firm_known"], r["firm_mean_days"]) for r in models.resolution_features(recalls).collect()}
    # D ended, by its dates, 31 days before it began; the others may count it, D itself not.
    assert found == {"A": (0, 0), "B": (1, -31), "C": (1, -10.5), "D": (1, 15), "E": (0, 0)}


def test_resolution_model_beats_the_mean_where_firms_differ(spark):
    # Made-up recalls: each firm always takes about as long as before.
    rows = [{"recall_number": f"R-{k}", "recalling_firm": f"Firm {k % 3}", "recall_initiation_date": f"{2000 + k // 12}{k % 12 + 1:02d}01",
             "termination_date": f"{2000 + k // 12 + k % 3}{k % 12 + 1:02d}{5 + k % 7:02d}"} for k in range(240)]
    error = models.resolution_model_error(clean_recalls(raw_rows(spark, rows))).collect()[0]
    assert error["train_rows"] + error["test_rows"] == 240 and error["model_rmse"] < 0.6 * error["mean_rmse"]


@pytest.mark.parametrize("sample", ["sf0.01"])
def test_models_hold_out(spark, data_root, sample):
    recalls = tables.recalls(spark, f"{data_root}/{sample}")
    accuracy = models.reason_model_accuracy(recalls).collect()[0]
    assert accuracy["test_rows"] > 100 and accuracy["accuracy"] >= max(0.8, accuracy["majority_accuracy"])
    predictions = models.reason_category_model(recalls)
    others = recalls.where("reason_category = 'Other'").count()
    assert predictions.count() == others
    assert predictions.where("predicted_category = 'Other' OR predicted_category IS NULL").count() == 0
    error = models.resolution_model_error(recalls).collect()[0]
    assert error["test_rows"] > 100 and error["model_rmse"] <= error["mean_rmse"] * 1.05
    assert models.resolution_time_model(recalls).count() == recalls.count()
