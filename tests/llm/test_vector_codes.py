from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from recallspark.llm.vector_codes import coded_vectors, compress, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def by_hand(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    cut = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(int).reshape(len(rows), 8, -1)
    books = cut[:16].transpose(1, 0, 2).copy()
    distances = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(6):
        code = distances().argmin(-1)
        for p in range(8):
            for e in set(code[:, p]):
                books[p, e] = cut[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    code, error = distances().argmin(-1), distances().min(-1).sum(-1)
    labels = Counter()
    for row, e in zip(rows, error):
        labels[row[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(r[0], bytes(c.astype(np.uint8)).hex(), int(e), labels[r[2]], digest) for r, c, e in zip(rows, code, error)]


def test_codes_equal_those_found_by_comparing_all_entries(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.2, (5, 24))
    rows = [(k, (centres[k % 5] + rng.normal(0, 0.05, 24)).tolist(), None if k % 7 == 0 else k % 3, "own") for k in range(400)]
    rows += [(400 + k, rows[k][1], 9, "own") for k in range(40)] + [(440, [0.0] * 24, 1, "own"), (441, [-0.1] * 24, 1, "own")]
    # Made up: vectors that take no part.
    unsound = [(500, None, 1, ""), (501, [None] * 24, 1, ""), (502, [float("nan")] * 24, 1, ""), (503, [float("inf")] + [0.0] * 23, 1, ""), (504, [], 1, ""), (505, [0.5] * 5, 1, ""),
               (506, [0.5] * 16, 1, ""), (None, [0.5] * 24, 1, "")]
    got = coded_vectors(spark.createDataFrame(unsound + rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(rows))


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.1] * 8, 1, "a"), (1, [0.1] * 8, 1, "a"), (2, [0.2] * 8, None, "a")]
    assert sorted(map(tuple, coded_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == sorted(by_hand(rows))
    assert coded_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_other_columns_stay_and_huge_numbers_are_held(spark):
    rows = [(1, [3e38] * 8, 1, "a"), (2, [-3e38] * 8, 2, "b")]
    coded, books = compress(spark.createDataFrame(rows, SCHEMA))
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert [r["error"] for r in coded.collect()] == [0, 0] and books.max() == 2**30


def test_search_outward_from_the_sum_finds_the_nearest_entry():
    rng = np.random.default_rng(2)
    for spread in (2, 5, 1000):
        parts, book = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (16, 3))
        distances = ((parts[:, None] - book[None]) ** 2).sum(-1)
        code, best = nearest(parts, book)
        assert np.array_equal(code, distances.argmin(1)) and np.array_equal(best, distances.min(1))
