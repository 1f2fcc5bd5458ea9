"""Repeat removal and groups of near copies against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recallspark.llm.similar import LOW, least_shared, may_link, may_meet, similar_groups
from recallspark.llm.substrings import remove_repeated_words
from recallspark.llm.suffixes import remove_repeated_bytes, suffix_array
from tests.llm.rows import SCHEMA, documents


def covered(sequences: dict[int, list | bytes], size: int) -> dict[int, list[bool]]:
    """Which tokens stand in a window that an earlier document has."""
    first: dict = {}
    for doc in sorted(sequences):
        for i in range(len(sequences[doc]) - size + 1):
            first.setdefault(tuple(sequences[doc][i : i + size]), doc)
    out = {}
    for doc, tokens in sequences.items():
        out[doc] = [False] * len(tokens)
        for i in range(len(tokens) - size + 1):
            if first[tuple(tokens[i : i + size])] < doc:
                out[doc][i : i + size] = [True] * size
    return out


@pytest.mark.parametrize("size", [20, 50])
def test_repeated_words(spark, size):
    rows = documents()
    words = {r[0]: (r[1] or "").split() for r in rows}
    gone = covered(words, size)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_words(spark.createDataFrame(rows, SCHEMA), size=size).collect()}
    assert found == {d: (" ".join(x for x, g in zip(w, gone[d], strict=True) if not g), len(w), sum(gone[d])) for d, w in words.items()}
    assert sum(map(sum, gone.values())) > 300


def test_repeated_bytes(spark):
    rows = documents()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    gone = covered(texts, 50)
    found = {r.doc_id: (bytes(r.kept), r.n_removed) for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {d: (bytes(x for x, g in zip(t, gone[d], strict=True) if not g), sum(gone[d])) for d, t in texts.items()}


def test_repeated_bytes_beside_a_long_rule(spark):
    rng = np.random.default_rng(2)
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    edges = [letters(25) for _ in range(40)]
    texts = {0: "-" * 70_000} | {k + 1: letters(30) + edges[k % 40] + "-" * 30 + letters(30) for k in range(80)}
    gone = covered({d: t.encode() for d, t in texts.items()}, 50)
    found = {r.doc_id: r.n_removed for r in remove_repeated_bytes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {d: sum(g) for d, g in gone.items()}


def test_suffixes_too_many_to_rank():
    with pytest.raises(ValueError, match="21 bits"):
        suffix_array(np.ones(2**21, np.int64), 50)


def test_repeated_rows_and_missing_ids_are_kept_whole(spark):
    text = " ".join(map(str, range(60)))
    rows = remove_repeated_words(spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 60)]


def test_suffix_order():
    rng = np.random.default_rng(1)
    for n in range(3, 60):
        s = rng.integers(1, 3, n)
        assert suffix_array(s, n).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def test_groups_of_similar_documents(spark):
    rows = documents()
    sets = {}
    for r in rows:
        words = (r[1] or "").translate({k: k + 32 for k in range(65, 91)}).split()
        sets[r[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}
    # Three copies and three near copies; title case also changes letters beyond A-Z.
    assert max(Counter(group.values()).values()) == 6


def test_copies_among_many_texts_with_the_same_beginning(spark):
    n = 1500
    short = [(k, f"a b c d e w{k % n}") for k in range(2 * n)]
    # Twelve words, of which the near copy changes the last one: 7 of 9 shingles are shared.
    longer = [(2 * n + k, f"f g h i j k l m x{k % n} y{k % n} z{k % n} {k}") for k in range(2 * n)]
    found = {r.doc_id: r.component_id for r in similar_groups(spark.createDataFrame(short + longer, "doc_id long, text string").repartition(4, "doc_id")).collect()}
    assert found == {d: d - n if d // n % 2 else d for d, _ in short + longer}


@pytest.mark.parametrize("job", [remove_repeated_words, remove_repeated_bytes, similar_groups])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sets_of_bordering_sizes_link(spark):
    # Each second text is the beginning of the first; 701 and 526 shingles lie on either side of the bitmaps' widths.
    sizes = [(701, 526), (701, 525), (933, 700), (934, 700), (700, 525)]
    text = lambda pair, shingles: " ".join(f"w{pair}x{k}" for k in range(shingles + 4))
    rows = [(2 * pair + second, text(pair, size)) for pair, both in enumerate(sizes) for second, size in enumerate(both)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    linked = [100 * b >= 75 * a for a, b in sizes]
    assert found == {2 * pair + second: (size, 2 * pair + (second and not linked[pair])) for pair, both in enumerate(sizes) for second, size in enumerate(both)}
    assert linked == [True, False, True, False, True]


def test_linked_sets_share_enough_low_hashes():
    rng = np.random.default_rng(2)
    seen = 0
    for _ in range(2000):
        hashes = rng.integers(0, 2**64, rng.integers(2, 60), np.uint64)
        a, b = (set(hashes[rng.random(len(hashes)) < rng.choice([0.8, 0.9, 1])].tolist()) for _ in range(2))
        low = lambda x: sum(h < int(LOW) for h in x)
        if a and b and may_link(np.array(len(a)), np.array(len(b)), np.array(len(a & b))):
            seen += 1
            assert low(a & b) >= least_shared(low(a), len(a), len(b))
    assert seen > 500


def test_documents_with_one_line_in_common_do_not_meet():
    n = 100
    crowd = lambda held: pa.table({"id": range(n), "size": [300] * n, "tile": range(n), "own": [0] * n, "low": [0] * n, "high": [0] * n, "below": [75] * n, "held": [held] * n})
    assert may_meet(crowd(5)).num_rows == 0
    assert may_meet(crowd(60))["id"].to_pylist() == list(range(n))


def test_links_among_texts_made_of_the_same_passages(spark):
    rng = np.random.default_rng(3)
    # Made-up passages: each stands in far more texts than are compared pair by pair.
    passages = [" ".join(f"p{k}w{i}" for i in range(rng.integers(5, 30))) for k in range(24)]
    rows = [(d, " ".join(passages[k] for k in np.flatnonzero(rng.random(24) < rng.choice([0.5, 0.8, 0.9])))) for d in range(400)]
    words = [r[1].split() for r in rows]
    names = {}
    held = np.zeros((len(rows), 20000), np.float32)
    for d, own in enumerate(words):
        held[d, [names.setdefault(tuple(own[i : i + 5]), len(names)) for i in range(len(own) - 4)]] = 1
    common, size = held @ held.T, held.sum(axis=1)
    link = 100 * common >= 75 * (size[:, None] + size - common)
    group = np.arange(len(rows))
    while (least := np.where(link, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = least
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    assert found == {d: (size[d], group[d]) for d in range(len(rows))}
    assert 20 < len(set(group.tolist())) < 390
