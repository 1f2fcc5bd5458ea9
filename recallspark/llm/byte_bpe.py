"""Byte-level BPE encoding and decoding with a given vocabulary.

Words are the matches of the vocabulary's split pattern. Each distinct frequent
word is encoded once: a higher-order function folds over its bytes, merging at
each step the neighbours whose joint rank is least, with the ranks as a literal
lookup. Documents then look their words up; words outside the bounded table of
frequent ones are merged by the same rule in the task that meets them, all of a
batch side by side, so every text is encoded whole.
Decoding puts the byte strings of the ids together.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from recallspark.llm.packed import slots
from recallspark.plans.workspace import new_run_dir

#: Contractions, then runs of letters, numbers or other signs with at most one
#: space before them, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words that are encoded ahead, a table of some 10 MB.
FREQUENT = 100_000
#: Distinct words that a task remembers, some 150 MB.
REMEMBERED = 500_000
#: Maps that the literal rank table is spread over, so that a lookup scans a few entries.
BUCKETS = 2**13


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def bucket(text: Column) -> Column:
    return (F.pmod(F.crc32(text), F.lit(BUCKETS)) + 1).cast("int")


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks by hex bytes as one literal, spread over many small maps."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        key = token.hex().upper()
        buckets[zlib.crc32(key.encode()) % BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string,int>>")


def fold_merges(word: Column, table: Column) -> Column:
    """Token ids of a word (string column) by a literal ``rank_table``."""
    # Bound as an item, the literal stands in the plan once.
    return F.transform(F.array(table), lambda t: folded(word, lambda key: F.try_element_at(F.element_at(t, bucket(key)), key)))[0]


def folded(word: Column, rank: Callable[[Column], Column]) -> Column:
    """Token ids of a word; ``rank`` gives the rank of hex bytes, or null.

    The state holds the tokens as hex bytes and the rank of each with the next
    one; a merge changes one token and two ranks."""
    none = F.lit(2**31 - 1)
    pair = lambda a, b: F.coalesce(rank(F.concat(a, b)), none)
    tokens = F.regexp_extract_all(F.hex(F.encode(word, "UTF-8")), F.lit(".."), F.lit(0))

    def start(t: Column) -> Column:
        pairs = F.when(F.size(t) > 1, F.transform(F.sequence(F.lit(1), F.size(t) - 1), lambda i: pair(F.element_at(t, i), F.element_at(t, i + 1))))
        return F.struct(t.alias("t"), F.coalesce(pairs, F.array().cast("array<int>")).alias("r"))

    def merge(s: Column, i: Column) -> Column:
        t, r = s["t"], s["r"]
        joined = F.concat(F.element_at(t, i), F.element_at(t, i + 1))
        before = F.when(i > 1, F.array(pair(F.try_element_at(t, F.greatest(i - 1, F.lit(1))), joined))).otherwise(F.array().cast("array<int>"))
        after = F.when(i + 1 < F.size(t), F.array(pair(joined, F.try_element_at(t, i + 2)))).otherwise(F.array().cast("array<int>"))
        return F.struct(
            F.concat(F.slice(t, F.lit(1), i - 1), F.array(joined), F.slice(t, i + 2, F.size(t))).alias("t"),
            F.concat(F.slice(r, F.lit(1), F.greatest(i - 2, F.lit(0))), before, after, F.slice(r, i + 2, F.size(t))).alias("r"))

    def step(s: Column, _: Column) -> Column:
        least = F.array_min(s["r"])
        return F.when(least < none, merge(s, F.array_position(s["r"], least).cast("int"))).otherwise(s)

    whole = rank(F.hex(F.encode(word, "UTF-8")))
    last = F.transform(F.transform(F.array(tokens), start), lambda s: F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(s["t"]), F.lit(1))), s, step))
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(last[0]["t"], rank))


def pair_ranks(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that merge (as left * 2**32 + right, sorted) and the id that each pair makes."""
    found = {ranks[t[:k]] << 32 | ranks[t[k:]]: r for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
    pairs = np.array(sorted(found), np.int64)
    return pairs, np.array([found[p] for p in pairs.tolist()], np.int64)


def merge_words(words: list[str], ranks: dict[bytes, int], pairs: np.ndarray, made: np.ndarray) -> Iterator[tuple[str, bytes]]:
    """The words with their token ids (as int32 bytes), in the order in which they are done.

    All words take their next merge together: of each, the leftmost pair of least rank."""
    none = np.int64(2**31 - 1)
    raw = [w.encode() for w in words]
    single = np.array([ranks[bytes((b,))] for b in range(256)], np.int64)

    def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where(pairs[at] == key, made[at], none) if len(pairs) else np.full(len(key), none)

    whole = [ranks.get(r) for r in raw]
    yield from ((w, np.int32(k).tobytes()) for w, k in zip(words, whole, strict=True) if k is not None)
    open_ = [k for k, known in enumerate(whole) if known is None and raw[k]]
    token = single[np.frombuffer(b"".join(raw[k] for k in open_), np.uint8)]
    size, number = np.array([len(raw[k]) for k in open_], np.int64), np.array(open_, np.int64)
    start = np.cumsum(size) - size
    joint = np.full(len(token), none)
    joint[:-1] = rank(token[:-1], token[1:])
    joint[start + size - 1] = none
    while len(number):
        least = np.minimum.reduceat(joint << 32 | np.arange(len(token)), start)
        done = least >> 32 == none
        if done.any():
            for k, a, n in zip(number[done].tolist(), start[done].tolist(), size[done].tolist(), strict=True):
                yield words[k], token[a : a + n].astype(np.int32).tobytes()
            stay = np.repeat(~done, size)
            token, joint, number, size = token[stay], joint[stay], number[~done], size[~done]
            start = np.cumsum(size) - size
            continue
        at = least & 0xFFFFFFFF
        token[at] = least >> 32
        last = at + 2 == start + size
        joint[at] = np.where(last, none, rank(token[at], token[np.minimum(at + 2, len(token) - 1)]))
        before = at[at > start] - 1
        joint[before] = rank(token[before], token[before + 1])
        stay = np.ones(len(token), bool)
        stay[at + 1] = False
        token, joint, size = token[stay], joint[stay], size - 1
        start = np.cumsum(size) - size


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    Null and empty texts have no ids. Other columns stay."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = regex.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(find(text.as_py() or ""))
            if len(counts) > REMEMBERED:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    out = new_run_dir(docs.sparkSession, "words")
    docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{out}/counts")
    counts = docs.sparkSession.read.parquet(f"{out}/counts")
    # From a small table of counts: the least count from which on there are no more than FREQUENT words.
    above = F.sum("words").over(Window.orderBy(F.desc("n")))
    enough = counts.groupBy("n").agg(F.count("*").alias("words")).select("n", above.alias("above")).filter(F.col("above") <= FREQUENT).agg(F.min("n")).first()[0]
    counts.filter(F.col("n") >= F.lit(enough)).select("word").repartition(slots(docs.sparkSession), "word").write.parquet(f"{out}/frequent")
    # Read back first: Spark describes a plan with a shuffle anew at every stage, each time with the whole literal.
    frequent = docs.sparkSession.read.parquet(f"{out}/frequent").select("word", fold_merges(F.col("word"), rank_table(ranks)).alias("ids")).toArrow()
    known = {w.as_py(): np.array(ids.values, np.int32).tobytes() for w, ids in zip(frequent["word"], frequent["ids"], strict=True)}
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "ids")]
    pairs, made = pair_ranks(ranks)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, ids = regex.compile(pattern).findall, dict(known)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                words = [find(t.as_py() or "") for t in part.column(text_col)]
                ids.update(merge_words(list(set(chain.from_iterable(words)).difference(ids)), ranks, pairs, made))
                found = [b"".join(map(ids.__getitem__, w)) for w in words]
                ends = np.cumsum([0, *map(len, found)]) // 4
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))],
                                                 [*(f.name for f in kept), "ids"])
                if len(ids) > REMEMBERED:
                    ids = dict(known)

    return docs.select(*(f.name for f in kept), text_col).mapInArrow(look_up, StructType(list(kept)).add("ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the byte strings of the ids, put together (binary)."""
    tokens = sorted(ranks, key=ranks.get)
    pieces = pa.array(tokens, pa.binary())
    places = np.full(max(ranks.values(), default=0) + 1, -1)
    places[[ranks[t] for t in tokens]] = np.arange(len(tokens))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids_col)
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            found = pieces.take(pa.array(places[lists.flatten().to_numpy()])) if len(lists.flatten()) else pa.array([], pa.binary())
            # The pieces lie end to end already; a text is the stretch of its ids.
            ends = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1] if len(found) else np.zeros(1, np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(np.ascontiguousarray(ends[offsets])), found.buffers()[2] or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(join, StructType(list(encoded.schema.fields)).add("decoded", BinaryType()))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(ranks_path)
    return decode(encode(docs.select("doc_id", "text"), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
