from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recallspark.llm.alignment import aligned_tokens, byte_letters, byte_level_encoder, byte_level_tokens, merged_by_id, overlaps
from tests.llm.rows import SCHEMA, documents


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(docs):
    """Align by going through both token lists side by side."""
    a, b = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    letters = byte_letters()
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    found = []
    for doc, text in docs:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        raw_a, raw_b = [bytes(letters[c] for c in a.id_to_token(k)) for k in ids_a], [piece(k) for k in ids_b]
        if not text or b"".join(raw_a) != f" {text}".encode() or b"".join(raw_b) != f" {text}".encode():
            ids_a = ids_b = []
        i = j = at_a = at_b = 0
        links, groups, group = [], [], ([], [])
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            end_a, end_b = at_a + len(raw_a[i]), at_b + len(raw_b[j])
            if end_a <= end_b:
                group[0].append(str(ids_a[i]))
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                group[1].append(str(ids_b[j]))
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append(f"{','.join(group[0])}|{','.join(group[1])}")
                group = ([], [])
        found.append((doc, len(ids_a), len(ids_b), links, groups))
    counts = Counter(pair for row in found for pair in set(row[3]))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    return [(doc, n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc, n_a, n_b, links, groups in found]


def test_alignment_equals_a_walk_along_both_token_lists(spark):
    rows = documents()
    # Made up: special tokens as plain text, letters that a model may change, white space, and a repeated and a nameless row.
    odd = ["<|endoftext|> and </s> <s>", "▁ low", "ﬁne ａｂ é", "  two  spaces\n\n\tend ", "日本語 🙂‍🙂", "\x00\x01 \x7f", "a" * 5000, " " * 60000 + "x", "one"]
    rows += [(100 + k, t, "s", "own", "own") for k, t in enumerate(odd)] + [(108, "one", "s", "own", "own"), (None, "no id", "s", "own", "own")]
    got = aligned_tokens(spark.createDataFrame(rows, SCHEMA), *files()).collect()
    assert sorted(map(tuple, got), key=str) == sorted(walk([r[:2] for r in rows]), key=str)


def test_no_documents(spark):
    assert aligned_tokens(spark.createDataFrame([], SCHEMA), *files()).collect() == []


def test_cuts_of_the_merge_change_nothing():
    rng = np.random.default_rng(0)
    for _ in range(200):
        size = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(size - 1) < rng.random()) + 1, size) for _ in range(2))
        i, j, end_a, end_b = overlaps(a, b)
        start_a, start_b = np.append(0, a), np.append(0, b)
        assert sorted(zip(i, j)) == [(x, y) for x in range(len(a)) for y in range(len(b)) if start_a[x] < b[y] and start_b[y] < a[x]]
        assert list(a[end_a - 1]) == list(b[end_b - 1]) == sorted(set(a) & set(b))
        for piece in (1, 2, 3, 7):
            cut = overlaps(a, b, piece)
            assert sorted(zip(*cut[:2])) == sorted(zip(i, j)) and all(map(np.array_equal, cut[2:], (end_a, end_b)))


def test_both_libraries_give_the_same_ids():
    with open(files()[0], encoding="utf-8") as file:
        vocabulary = file.read()
    ranks = {t: k for k, t in enumerate(byte_level_tokens(vocabulary)) if t}
    slow, fast = byte_level_encoder(vocabulary, None), byte_level_encoder(vocabulary, ranks)
    assert merged_by_id(vocabulary)
    for _, text, *_ in documents():
        assert slow(text or "") == fast(text or "")
    letters = "".join(f" a{chr(c)}b {chr(c)}{chr(c)}1" for c in range(1, 0x3000))
    assert slow(letters) == fast(letters)
