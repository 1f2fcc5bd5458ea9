"""Find every window of tokens that also starts in an earlier document.

The steps shared by the word and the byte version of repeat removal:

1. Each document's windows are grouped into passages by their anchor (see
   ``anchors``); only passages with equal anchors can hold equal windows.
   Identical passages are folded in each batch before anything is shuffled.
2. Per anchor, copies of a passage of an earlier document are removed whole.
   Passages of an anchor that differ are open: part of them may repeat.
3. The tokens of open passages meet by anchor, where ``compare`` finds the
   repeated stretches exactly.
4. The stretches go back to their documents.

No group is gathered without bound: an anchor with more than ``CROWD``
different passages (a phrase that a great many documents share), or with more
than ``LONG`` tokens in them (a long run of one character), is dealt out further, window by window, so that a task gets a bounded share of it.

Ids are whole numbers and name one text each; repeated equal rows get equal
results. Rows without an id take no part and keep their whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.llm.anchors import passages
from recallspark.llm.hashing import BASE, SpanHash, mix, text_batches
from recallspark.llm.packed import dealt, gather, gather_ragged, runs, scatter, schema, slot_of, slots, whole

#: Different passages of one anchor that are compared in one piece.
CROWD = 256
#: Tokens of one anchor's passages that are compared in one piece.
LONG = 500_000
#: Bits kept of an anchor: enough to tell apart those of 100 TB, and two bytes less to shuffle.
ANCHOR_BITS = np.uint64(2**48 - 1)

PASSAGE = {"doc": np.int64, "anchor": np.uint64, "content": np.uint64, "start": np.uint32, "length": np.uint32}
SPAN = {"doc": np.int64, "start": np.uint32, "end": np.uint32}
OPEN = SPAN | {"anchor": np.uint64, "crowd": np.uint8}
CUT = SPAN | {"anchor": np.uint64}
#: Kinds of packed rows.
REMOVED, PLACES, WINDOWS = 0, 1, 2

#: Reads texts laid end to end: tokens, and the first token of each text and the end.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Takes tokens, lengths, documents and anchors of passages sorted by anchor and
#: document; returns passage numbers, starts and ends of stretches that repeat.
Comparer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def spread(tokens: np.ndarray) -> np.ndarray:
    """64-bit values to hash for tokens of any width."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[tokens] if tokens.dtype == np.uint8 else tokens


def heads(*keys: np.ndarray) -> np.ndarray:
    """Where a new group begins in sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def earliest(found: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Passages sorted by anchor and content, the heads of equal ones, and each
    one's earliest document."""
    order = np.lexsort((found["content"], found["anchor"]))
    found = {k: v[order] for k, v in found.items()}
    at = heads(found["anchor"], found["content"])
    first = np.minimum.reduceat(found["doc"], at) if len(at) else found["doc"]
    return found, at, np.repeat(first, np.diff(np.append(at, len(order))))


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches sorted, with those of a document that touch or overlap joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    if not len(doc):
        return doc, start, end
    # Offsetting each document by more than any end lets one running maximum do.
    base = (np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1])))) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(base + end)
    new = np.flatnonzero(np.concatenate(([True], base[1:] + start[1:] > reach[:-1])))
    return doc[new], start[new], np.append(reach[new[1:] - 1], reach[-1]) - base[new]


def repeated_spans(docs: DataFrame, size: int, gram: int, read: Reader, compare: Comparer) -> DataFrame:
    """``docs`` has id and text; returns id, text and ``spans``, the packed starts
    and ends (32 bits each) of its repeated stretches, in tokens."""
    n = slots(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches):
            tokens, first = read(data, offsets)
            known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column("id").fill_null(0).to_numpy()
            p = passages(spread(tokens), first, size, gram)
            mine = known[p.text]
            found, at, first_doc = earliest({"doc": ids[p.text][mine], "anchor": p.anchor[mine] & ANCHOR_BITS, "content": p.content[mine],
                                             "start": p.start[mine].astype(np.uint32), "end": p.end[mine].astype(np.uint32)})
            later = found["doc"] > first_doc
            rest = found | {"length": found["end"] - found["start"]}
            keep = np.flatnonzero(~later)
            keep = keep[np.argsort(found["doc"][keep], kind="stable")]
            rest = {k: rest[k][keep] for k in PASSAGE}
            yield scatter(slot_of(rest["anchor"], n), rest, PLACES)
            gone = dict(zip(SPAN, merged(*(found[k][later] for k in SPAN)), strict=True))
            yield scatter(slot_of(gone["doc"], n), {"doc": gone["doc"], "start": gone["start"].astype(np.uint32), "length": (gone["end"] - gone["start"]).astype(np.uint32)},
                          REMOVED, names=PASSAGE)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := whole(batches)) is None:
            return
        known, found = (rows | {"end": rows["start"] + rows["length"]} for rows in
                        (gather(table, REMOVED, {k: PASSAGE[k] for k in ("doc", "start", "length")}), gather(table, PLACES, PASSAGE)))
        found, at, first_doc = earliest(found)
        later = found["doc"] > first_doc
        gone = {k: np.concatenate((known[k], found[k][later])) for k in SPAN}
        yield scatter(slot_of(gone["doc"], n), gone, REMOVED, names=OPEN)
        group = heads(found["anchor"])
        kinds = np.add.reduceat(np.isin(np.arange(len(later)), at), group) if len(group) else group
        sizes = np.diff(np.append(group, len(later)))
        low, high = ((f.reduceat(first_doc, group) if len(group) else group) for f in (np.minimum, np.maximum))
        stay = np.repeat(low < high, sizes) & ~later
        tokens = np.add.reduceat(found["length"] * stay.astype(np.int64), group) if len(group) else group
        rest = {k: found[k][stay] for k in (*SPAN, "anchor")} | {"crowd": np.repeat((kinds > CROWD) | (tokens > LONG), sizes)[stay].astype(np.uint8)}
        yield scatter(slot_of(rest["doc"], n), rest, PLACES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document: what is removed, and what is open."""
        if (table := whole(batches)) is None:
            return
        doc, start, end = merged(*gather(table, REMOVED, SPAN).values())
        places = gather(table, PLACES, OPEN) if "anchor" in table.column_names else {k: np.zeros(0, t) for k, t in OPEN.items()}
        order = np.argsort(places["doc"], kind="stable")
        places = {k: v[order] for k, v in places.items()}
        ids = np.unique(np.concatenate((doc, places["doc"])))
        parts = {"spans": (doc, np.column_stack((start, end)).astype(np.uint32)), "places": (places["doc"], np.column_stack((places["start"], places["end"]))),
                 "anchors": (places["doc"], places["anchor"]), "crowds": (places["doc"], places["crowd"])}
        columns = []
        for owner, values in parts.values():
            bounds = np.append(np.searchsorted(owner, ids), len(owner)) * (values.itemsize * (values.ndim if values.ndim > 1 else 1))
            columns.append(pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]))
        yield from pa.Table.from_arrays([pa.array(ids), *columns], ["id", *parts]).to_batches(max_chunksize=2000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send the tokens of open passages to where their anchors meet."""
        for batch, data, offsets in text_batches(b.filter(b.column("spans").is_valid()) for b in batches):
            doc = batch.column("id").to_numpy()
            spans, places, anchors, crowds = ([np.frombuffer(x.as_py(), t) for x in batch.column(c)] for c, t in (("spans", np.uint32), ("places", np.uint32), ("anchors", np.uint64), ("crowds", np.uint8)))
            gone = np.concatenate(spans).reshape(-1, 2)
            owner = np.repeat(doc, [len(x) // 2 for x in spans])
            yield scatter(slot_of(owner, n), {"doc": owner, "start": gone[:, 0], "end": gone[:, 1]}, REMOVED, names=[*CUT, "tokens"])
            if not (counts := np.array([len(x) for x in anchors])).any():
                continue
            tokens, first = read(data, offsets)
            place, anchor, crowd = np.concatenate(places).reshape(-1, 2).astype(np.int64), np.concatenate(anchors), np.concatenate(crowds) > 0
            begin, owner, length = np.repeat(first[:-1], counts) + place[:, 0], np.repeat(doc, counts), place[:, 1] - place[:, 0]
            some = ~crowd
            yield scatter(slot_of(anchor[some], n), {"doc": owner[some], "start": place[some, 0].astype(np.uint32), "end": place[some, 1].astype(np.uint32), "anchor": anchor[some]},
                          PLACES, ("tokens", tokens[runs(begin[some], length[some])], length[some]), names=[*CUT, "tokens"])
            windows = length[crowd] - size + 1
            at, shift, who = runs(begin[crowd], windows), runs(place[crowd, 0], windows), np.repeat(owner[crowd], windows)
            key = SpanHash(spread(tokens)).of(at, at + size)
            yield scatter(slot_of(key, n), {"doc": who, "start": shift.astype(np.uint32), "end": (shift + size).astype(np.uint32), "anchor": key}, WINDOWS, names=[*CUT, "tokens"])

    width = np.dtype(read(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].dtype)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := whole(batches)) is None:
            return
        gone = [gather(table, REMOVED, SPAN)]
        windows = gather(table, WINDOWS, CUT)
        windows, _, first_doc = earliest(windows | {"content": windows["anchor"]})
        gone.append({k: windows[k][windows["doc"] > first_doc] for k in SPAN})
        open_ = gather(table, PLACES, CUT)
        tokens = gather_ragged(table, PLACES, "tokens", width)
        order, length = np.lexsort((open_["doc"], open_["anchor"])), (open_["end"] - open_["start"]).astype(np.int64)
        begin = np.cumsum(length) - length
        tokens = tokens[runs(begin[order], length[order])]
        open_ = {k: v[order] for k, v in open_.items()}
        if len(order):
            which, start, end = compare(tokens, length[order], open_["doc"], open_["anchor"])
            gone.append({"doc": open_["doc"][which], "start": open_["start"][which] + start.astype(np.uint32), "end": open_["start"][which] + end.astype(np.uint32)})
        doc, start, end = merged(*(np.concatenate([g[k] for g in gone]) for k in SPAN))
        yield scatter(slot_of(doc, n), {"doc": doc, "start": start.astype(np.uint32), "end": end.astype(np.uint32)}, REMOVED)

    packed = "id long, spans binary, places binary, anchors binary, crowds binary"
    found = dealt(docs.mapInArrow(find, schema(PASSAGE)))
    places = dealt(found.mapInArrow(judge, schema(OPEN))).mapInArrow(pack, packed)
    opened = dealt(docs.join(places.hint("shuffle_hash"), "id", "left").mapInArrow(cut, schema([*CUT, "tokens"])))
    spans = dealt(opened.mapInArrow(settle, schema(SPAN))).mapInArrow(pack, packed).select("id", "spans")
    return docs.join(spans.hint("shuffle_hash"), "id", "left").select("id", "text", F.coalesce("spans", F.lit(b"")).alias("spans"))
