from __future__ import annotations

import re
from collections import Counter

from recallspark.llm.quality_rules import POLICIES, RULES, ablation, apply_policy, judged_documents, ledger
from tests.llm.rows import SCHEMA, documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_hand(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def rows():
    given = documents()
    # Made up: lines, symbols, shouting, wide letters and text that repeats itself.
    odd = ["a b c\na b c\n \n\nA b c\r\n", "x | y # " * 40, "STOP NOW " * 60, " wide space 🙂 é", "a a a", "a a a a", "a b a b a", "\n".join(["same line of words here"] * 30), "\x0b\x0c", " lead and trail "]
    return given + [(100 + k, t, "s", "own", "own") for k, t in enumerate(odd)] + [(100, odd[0], "s", "own", "own"), (None, "no id", None, "own", "own")]


def test_measurements_equal_counts_by_hand(spark):
    given = rows()
    got = judged_documents(spark.createDataFrame(given, SCHEMA)).collect()
    want = [(doc, *by_hand(text)) for doc, text, *_ in given]
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == Counter(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_policies_and_ablations_follow_from_the_ledger(spark):
    judged = ledger(spark.createDataFrame(rows(), SCHEMA)).cache()
    bits = [r.failures for r in judged.collect()]
    assert set(judged.columns) == {"doc_id", "source", "spans", "id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouted", "failures"}
    for policy, rules in POLICIES.items():
        own = {r: 1 << list(RULES).index(r) for r in rules}
        assert apply_policy(judged, policy).filter("kept").count() == sum(not any(b & bit for bit in own.values()) for b in bits)
        want = {(r, sum(bool(b & bit) for b in bits), sum(b & sum(own.values()) == bit for b in bits)) for r, bit in own.items()}
        assert {tuple(r) for r in ablation(judged, policy).collect()} == want


def test_plain_prose_is_kept_and_each_rule_rejects(spark):
    prose = " ".join(f"word{k} of some{k % 17}" for k in range(40))
    texts = {"too_few_words": "few words", "repeated_windows": "again and again " * 40, "many_symbols": prose + " #" * 30, "repeated_lines": "\n".join(f"{prose}{k % 3}" for k in range(9)),
             "odd_word_length": " ".join(f"{k:030d}" for k in range(80)), "shouting": prose.replace("word", "WORD")}
    found = {r.id: r.failures for r in ledger(spark.createDataFrame([(1, t, "", "", k) for k, t in texts.items()] + [(1, prose, "", "", "prose")], SCHEMA)).collect()}
    assert found["prose"] == 0 and all(found[r] & 1 << k for k, r in enumerate(RULES))


def test_empty_table_and_clashing_columns(spark):
    assert judged_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    clash = spark.createDataFrame([(1, "a b", 7, True, 3)], "doc_id long, text string, n_words int, kept boolean, _words int")
    assert [(r.n_words, r.kept) for r in apply_policy(ledger(clash)).collect()] == [(2, False)]
