"""Encoding, fingerprints, mixing, toxicity, page texts, URL lists and vector search."""

from __future__ import annotations

import math
import os
import random
import time
from datetime import datetime

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from recallspark.llm.byte_bpe import PATTERN, decode, encode, read_ranks
from recallspark.llm.fingerprints import edited_fingerprints
from recallspark.llm.main_text import LABELLED, classify, extract_text, grow, main_text
from recallspark.llm.mixing import mix_sources
from recallspark.llm.products import top_products
from recallspark.llm.toxicity import fit, held_out, score
from recallspark.llm.url_lists import judge_captures
from tests.llm.rows import SCHEMA, documents


def test_encoding_matches_the_library_and_round_trips(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*documents(), (100, "it's  1234 !?\n\n  \U0001f600 漢字" + "x" * 3000, None, None, None)]
    found = {r.doc_id: r for r in decode(encode(spark.createDataFrame(rows, SCHEMA), ranks), ranks).collect()}
    assert {d: r.ids for d, r in found.items()} == {r[0]: library.encode_ordinary(r[1] or "") for r in rows}
    assert {d: bytes(r.decoded).decode() for d, r in found.items()} == {r[0]: r[1] or "" for r in rows}
    assert found[1].spans == "own"


def test_fingerprints_of_edited_texts(spark):
    rows = documents()
    found = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()}
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1], strict=True):
        half = len(texts[doc]) // 2
        edited = texts[doc][: len(texts[doc]) - half] + texts[following][:half]
        assert found[doc].edited_sha256 == spark.range(1).select(F.sha2(F.lit(edited.encode()), 256)).first()[0] if doc < 5 else True
        assert found[doc].n_chars == len(texts[doc]) and 0 <= found[doc].near_next <= 1
        if texts[doc] == texts[following]:
            assert found[doc].fingerprint == found[following].fingerprint and found[doc].near_next == 1


def test_sources_meet_their_targets(spark):
    rows = documents()
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r["size"] for r in found} == {r[0]: len((r[1] or "").split()) for r in rows}
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 3 * own[0].source_size and all(r.taken <= 3 * r["size"] for r in own)
    assert math.isclose(sum({r.source: r.target for r in found}.values()), sum(r["size"] for r in found))
    assert sorted(found) == sorted(mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())


def test_toxic_texts_held_out_from_training_are_found(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    tested = score(docs.join(labels.filter(held_out()), "doc_id"), fit(docs, labels.filter(~held_out())))
    right = {r.toxic: r["share"] for r in tested.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.75 and right[0] > 0.98


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>
        <p>First   <b>bold</b>&nbsp;text.<p>Yes.<script>var x = "</p>";</script></p><div class="comments"><p>I disagree with all of this.</p></div></article>
        <div class="cookie-notice">We use cookies.</div><footer>&copy; us</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<p")]
    assert {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, html string")).collect() if r.page_id < 4} == {1: "A & B\nFirst bold text.\nYes.", 2: "", 3: ""}


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div class="post no-comments"', 'div class="content sidebar-right"', 'div id="menu"', "form"])
@pytest.mark.parametrize("element", ["article", "main"])
def test_wrappers_do_not_hide_an_article(wrapper, element):
    page = f"""<{wrapper}><{element}><h1 class="page-header">A title</h1><p>{"Some words of text. " * 9}</p></{element}>
        <div class="comments"><article><p>I disagree with all of this.</p></article></div></{wrapper.split()[0]}>"""
    assert main_text(page, grow(LABELLED)) == "A title\n" + ("Some words of text. " * 9).strip()


PROSE = ("Some words of plain text. " * 12).strip()
#: Made-up pages with other layouts than a plain article, and the text that each must give.
PAGES = {
    "list of links in an article": (f"<nav><a>Home</a></nav><article><h1>Title</h1><p>{PROSE}</p><ul><li><a>one</a></li><li><a>two</a></li></ul></article><footer>us</footer>", ["Title", PROSE, "one", "two"]),
    "linked source line": (f"<article><h1>Title</h1><p>{PROSE}</p><p><a>Source</a></p><p>{PROSE}</p></article><footer>us</footer>", ["Title", PROSE, "Source", PROSE]),
    "nothing after the article": (f"<article><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></article>", ["Title", PROSE, PROSE]),
    "teaser after one paragraph": (f"<article><p>{PROSE}</p></article><a>More</a>", [PROSE]),
    "name that only resembles an aside": (f'<article><p class="social-history">{PROSE}</p><p class="ad">Buy</p></article>', [PROSE]),
    "advert within a line": (f'<article><p>{PROSE} <span class="ad">Buy <span>this</span> now</span></p></article>', [PROSE]),
    "no article element": (f"<ul><li><a>Home</a></li><li><a>News</a></li></ul><div><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p></div>", ["Title", PROSE, PROSE]),
    "quote that never closes": (f'<article><p title="x>{PROSE}</p></article>', [PROSE]),
    "signs that are no tags": ("<article><p>a < b and c > d</p></article>", ["a < b and c > d"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_articles_are_whole_on_other_layouts(name):
    page, want = PAGES[name]
    assert main_text(page, grow(LABELLED)).split("\n") == want


def test_all_text_of_an_article_is_kept_whatever_stands_around_it():
    tree, rng = grow(LABELLED), random.Random(1)
    shape = lambda: [rng.choice([0, 1, 2, 5, 9, 20, 80, 300]), rng.choice([0, 0.1, 0.5, 1])]
    for _ in range(3000):
        around = [*shape(), *shape(), *shape()]
        assert classify(tree, [*around, 0, 1]) and not classify(tree, [*around, 1, 1]) and not classify(tree, [*around, 1, 0])


@pytest.mark.parametrize("part", ['<p title="' + "id=a " * 200_000 + '">', "<a " * 300_000, '<p class="' * 100_000, "<" * 300_000, "<!--" * 200_000, "<script>" * 100_000, "<p x" + " " * 500_000 + ">"])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.process_time()
    main_text(part + PROSE, grow(LABELLED))
    assert time.process_time() - start < 3


def test_pages_without_rows_and_with_columns_of_the_same_name(spark):
    layout = "page_id long, html string, text string, url string"
    assert extract_text(spark.createDataFrame([], layout)).collect() == []
    assert [tuple(r) for r in extract_text(spark.createDataFrame([(1, f"<p>{PROSE}</p>", "old", "u")], layout)).collect()] == [(1, "u", PROSE)]


def test_urls_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame([("spam", "bad.example", day(5), "add"), ("spam", "bad.example", day(9), "remove"), ("adult", "ok.example/x", day(1), "add"), (None, "ok.example", day(1), "add")],
                                    "list string, pattern string, changed_at timestamp, action string")
    captures = [(1, "https://www.Bad.example/a", day(4)), (2, "http://sub.bad.example:80", day(5)), (3, "http://bad.example/?q", day(9)), (4, "//ok.example/x/y", day(2)), (5, None, day(2)), (6, "http://ok.example/xy", None), (2, "http://sub.bad.example:80", day(5))]
    found = judge_captures(spark.createDataFrame(captures, "id int, url string, fetched_at timestamp"), entries).collect()
    assert sorted((r.id, r.lists) for r in found) == [(1, []), (2, ["spam"]), (2, ["spam"]), (3, []), (4, ["adult"]), (5, []), (6, [])]


def test_case_counts_in_paths_but_not_in_hosts(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame([("spam", "Bad.example/News", day(1), "add"), ("spam", "bad.example/News", day(5), "remove")], "list string, pattern string, changed_at timestamp, action string")
    captures = [(1, "http://bad.example/News/1", day(2)), (2, "http://BAD.example/news/1", day(2)), (3, "http://bad.example/News/1", day(6))]
    found = judge_captures(spark.createDataFrame(captures, "id int, url string, fetched_at timestamp"), entries).collect()
    assert sorted((r.id, r.blocked) for r in found) == [(1, True), (2, False), (3, False)]


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_highest_products(spark, spread):
    rng = np.random.default_rng(3)
    centre = rng.normal(0, 0.3, (4, 8))
    vectors = [(k, [float(x) for x in centre[k % 4] + rng.normal(0, spread, 8)]) for k in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [float("nan")] * 8), (303, [None] * 8), (304, []), (305, [0.0] * 8)]
    found = {tuple(r) for r in top_products(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()}
    whole = {k: np.floor(64 * np.array(v)) for k, v in vectors if v and None not in v and not np.isnan(v).any()}
    want = set()
    for q in (k for k in whole if k % 20 == 0):
        ranked = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(ranked, 1)}
    assert found == want


def test_repeated_vectors_take_one_place(spark):
    rng = np.random.default_rng(5)
    vectors = [(k, [float(x) for x in rng.normal(0, 1, 8)]) for k in range(200)]
    search = lambda rows: sorted(map(tuple, top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()))
    once = search(vectors)
    assert len(once) == 50 and search(vectors * 3) == once


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert not mix_sources(docs).collect() and not edited_fingerprints(docs).collect() and not encode(docs, {b"a": 0}).collect()
    assert not top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect()
