"""Documents with repeated rows and missing ids on their way through the corpus stages."""

from __future__ import annotations

import os
import random
from collections import Counter

from corpus_pipeline import drop_repeated_passages, drop_toxic, keep_one_of_similar, mix, tokenize
from recallspark.llm.byte_bpe import decode, read_ranks

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_repeated_rows_and_missing_ids(spark, scratch):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    shared = prose(60)
    texts = {"first": f"{prose(40)} {shared}", "second": f"{shared} {prose(40)}", "no id": prose(90), "no id either": prose(80)}
    rows = [(1, texts["first"])] + [(2, texts["second"])] * 3 + [(None, texts["no id"])] * 2 + [(None, texts["no id either"])]
    docs = spark.createDataFrame([(d, t, "en", "web", len(t)) for d, t in rows], COLUMNS)
    want = {(1, texts["first"]), (2, texts["second"].removeprefix(shared + " ")), (None, texts["no id"]), (None, texts["no id either"])}
    for k, stage in enumerate([keep_one_of_similar, drop_repeated_passages, mix]):
        stage(spark, docs, "").write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        if stage is keep_one_of_similar:
            assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(set(rows))
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(want)


def test_toxic_documents_go_and_others_stay_as_they_are(spark, scratch):
    rng = random.Random(5)
    prose = lambda: " ".join(f"{rng.choice('bcdfgh')}a{rng.choice('lmnprs')}o" for _ in range(30))
    # "zzgrumpf" is an insult made up for this test.
    rows = [(k, f"{prose()} zzgrumpf {prose()}" if k % 2 else prose(), "en", "web", 1) for k in range(200)] + [(None, None, None, None, None), (200, "", "en", "web", 0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    spark.createDataFrame([(k, k % 2) for k in range(150)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert Counter(map(tuple, drop_toxic(spark, docs, scratch).collect())) == Counter(r for r in rows if "zzgrumpf" not in (r[1] or ""))
    assert drop_toxic(spark, docs.limit(0), scratch).collect() == []


def test_token_ids_give_the_texts_back(spark):
    rows = [(1, "Two words,  and\n more 12345", "en", "web", 1), (1, "Two words", "en", "web", 1), (2, "", "en", None, 0), (None, None, None, None, None), (3, "naïve 日本 " * 500, "fr", "web", 1)]
    docs = spark.createDataFrame(rows, COLUMNS)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = decode(tokenize(spark, docs, ""), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in found) == Counter((r[0], r[1] or "") for r in rows)
    assert tokenize(spark, docs.limit(0), "").collect() == []
