"""Invented documents with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, spans string, id string"


def documents(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    shared, base = prose(70), prose(120)
    texts = [" ".join(prose(rng.randint(1, 90))) for _ in range(12)]
    texts += [" ".join(prose(20) + shared + prose(9)) for _ in range(5)]
    texts += [" ".join(base)] * 3 + [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 40, 77)] + [" ".join(base).title()]
    texts += [None, "", " \n\t", "one", "one two", "One  TWO", " ".join(shared * 3), " ".join(["same"] * 300), " ".join(["same"] * 200), " ".join(prose(9000) + shared)]
    rng.shuffle(texts)
    return [(k, t, None if k % 7 == 0 else f"s{k % 4}", "own", "own") for k, t in enumerate(texts)]
