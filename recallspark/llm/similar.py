"""Group documents whose word shingles overlap by three quarters or more.

Two documents with a Jaccard index of at least 0.75 share one of the least
hashes of their shingle sets (the first quarter and one more), so documents
meet where such a hash leads them. There they are set in order of size: only
neighbours whose sizes allow a link are proposed. Linked documents share many of
their low hashes, so those that share too few go no further; bitmaps of the
others' hashed shingles bound the overlap from above. Documents that remain
connected form a tile. Where many documents share a hash, those of different
tiles that hold enough such hashes are then all held against each other, a block
of them at a time. In its tile each document's sorted set is intersected exactly
with those of compatible size until its whole group is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark.llm.hashing import SpanHash, find_words, mix, text_batches
from recallspark.llm.packed import dealt, gather, gather_ragged, runs, scatter, schema, slot_of, slots, whole
from recallspark.llm.repeats import heads
from recallspark.plans.workspace import shared_root

SHINGLE = 5
#: Wide enough to tell texts of some 10,000 words apart; the empty bytes of short ones compress away.
BITS = 8192
#: Groups up to this size are proposed pair by pair; larger ones first by neighbours and a common
#: member, and then, between tiles, in blocks of about BLOCK documents. A document is sent once for
#: each block of its group; two blocks take some 20 MB of a task's memory.
SMALL = 32
BLOCK = 8192
#: Sets up to this size are told apart by an eighth of their bitmap, folded onto itself.
SHORT = 700
#: Sets up to this size can't link with any above SHORT, so their folded bitmap is all that is kept.
NARROW = 3 * SHORT // 4
#: Every set is dealt out by all of its hashes below this, a quarter of them all.
LOW = np.uint64(2**62)
SHINGLES, PAIRS, MAPS, CROWDS, SHORT_PAIRS, NARROW_MAPS, HELD = 0, 1, 2, 3, 4, 5, 6
MAP, FOLDED = np.dtype(f"V{BITS // 8}"), np.dtype(f"V{BITS // 64}")
ROW = {"doc": np.int64, "other": np.int64, "size": np.uint32, "shingle": np.uint64, "map": MAP, "folded": FOLDED, "below": np.uint32, "shared": np.uint32}


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each begins."""
    words = find_words(data, offsets)
    count = np.diff(words.first)
    shingles = np.maximum(count - SHINGLE + 1, np.minimum(count, 1))
    starts, text = runs(words.first[:-1], shingles), np.repeat(np.arange(len(count)), shingles)
    hashed = SpanHash(words.hashes(fold_case=True)).of(starts, np.minimum(starts + SHINGLE, words.first[1:][text]))
    order = np.lexsort((hashed, text))
    hashed, text = hashed[order], text[order]
    keep = heads(text, hashed) if len(text) else order
    return hashed[keep], np.searchsorted(text[keep], np.arange(len(count) + 1))


def may_link(a: np.ndarray, b: np.ndarray, common: np.ndarray | None = None) -> np.ndarray:
    """Whether sets of these sizes can have, or with so many common members have, a Jaccard index of 0.75."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    return 7 * (np.minimum(a, b) if common is None else common) >= 3 * (a + b)


def least_shared(below: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many hashes below LOW a set, which has so many of them, shares at least with one of another size that it is linked with."""
    below, size, other = (np.asarray(x).astype(np.int64) for x in (below, size, other))
    return below - size - (-3 * (size + other) // 7)


def proposals(shingle: np.ndarray, doc: np.ndarray, size: np.ndarray) -> dict[str, np.ndarray]:
    """Pairs of documents to compare, of those that share a shingle: the smaller set, the other one and
    its size, and how many shingles they share that are not crowded."""
    order = np.lexsort((doc, size, shingle))
    shingle, doc, size = shingle[order], doc[order], size[order]
    at = heads(shingle)
    count = np.diff(np.append(at, len(shingle)))
    group, members = np.repeat(np.arange(len(at)), count), np.repeat(count, count)
    # Every group also meets at the member whose hash is least, mostly the same one for all shingles of a family.
    rank = mix(doc.astype(np.uint64))
    centre = np.lexsort((rank, group))[at][group]
    pairs = [(np.flatnonzero(members > SMALL), centre[members > SMALL])]
    for step in range(1, SMALL):
        left = np.flatnonzero((group[step:] == group[:-step]) & ((members[step:] <= SMALL) | (step <= 4)))
        pairs.append((left, left + step))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    fit = may_link(size[a], size[b]) & (doc[a] != doc[b])
    a, b = a[fit], b[fit]
    turn = (size[a] > size[b]) | ((size[a] == size[b]) & (doc[a] > doc[b]))
    a, b = np.where(turn, b, a), np.where(turn, a, b)
    return summed_pairs(doc[a], doc[b], size[b], (members[a] <= SMALL).astype(np.uint32))


def summed_pairs(doc: np.ndarray, other: np.ndarray, size: np.ndarray, shared: np.ndarray) -> dict[str, np.ndarray]:
    """Each pair once, with all that it shares."""
    order = np.lexsort((other, doc))
    doc, other, size, shared = doc[order], other[order], size[order], shared[order]
    if len(doc):
        at = heads(doc, other)
        doc, other, size, shared = doc[at], other[at], size[at], np.add.reduceat(shared, at, dtype=np.uint32)
    return {"doc": doc, "other": other, "size": size, "shared": shared}


def most_common(size: np.ndarray, bits: np.ndarray, other_size: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """The most members that sets with these bitmaps can share: each bit that differs is one not shared."""
    differ = np.bitwise_count(bits ^ other_bits).sum(axis=-1, dtype=np.int64)
    return (size.astype(np.int64) + other_size - differ) // 2


def fold(maps: np.ndarray) -> np.ndarray:
    """Bitmaps folded onto an eighth of their width."""
    return np.bitwise_or.reduce(np.ascontiguousarray(maps).view(np.uint8).reshape(-1, 8, BITS // 64), axis=1).view(FOLDED).ravel()


def gather_maps(table: pa.Table) -> dict[str, np.ndarray]:
    """Sizes and folded bitmaps of all documents, and whole ones of the first of them, which have more than NARROW shingles."""
    wide, narrow = gather(table, MAPS, {k: ROW[k] for k in ("doc", "size", "below", "map")}), gather(table, NARROW_MAPS, {k: ROW[k] for k in ("doc", "size", "below", "folded")})
    return {"map": wide["map"]} | {k: np.concatenate((own, narrow[k])) for k, own in (("doc", wide["doc"]), ("size", wide["size"]), ("below", wide["below"]), ("folded", fold(wide["map"])))}


def may_meet(table: pa.Table) -> pa.Table:
    """Those documents of two blocks that hold enough crowded shingles for a link with one of another tile over these alone.

    Two linked documents need to meet at the first such shingle only, so ``held`` counts from this one on.
    ``members`` is the same for equal blocks, which many shingles of one passage have."""
    table = table.sort_by("size")
    own, low, high, tile, size, below, held = (table[c].to_numpy() for c in ("own", "low", "high", "tile", "size", "below", "held"))
    some = np.zeros(len(own), bool)
    # The smaller set of a pair needs the most.
    for k in np.flatnonzero(held >= least_shared(below, size, size)):
        near = slice(*np.searchsorted(size, (size[k], 4 * size[k] // 3 + 1)))
        least = np.maximum(least_shared(below[k], size[k], size[near]), least_shared(below[near], size[near], size[k]))
        found = (tile[near] != tile[k]) & ((own[near] != own[k]) | (low[near] == high[near])) & (np.minimum(held[near], held[k]) >= least)
        some[near] |= found
        some[k] |= found.any()
    id, second = table["id"].to_numpy()[some], (own != low)[some]
    members = np.full(len(id), mix(2 * id.astype(np.uint64) + second).sum(dtype=np.uint64)).view(np.int64)
    return pa.table({"members": members, "id": id, "size": size[some], "tile": tile[some], "own": second.astype(np.int64), "low": np.zeros(len(id), np.int64), "high": (low != high)[some].astype(np.int64)})


def tiles_to_join(table: pa.Table) -> pa.Table:
    """Pairs of tiles, of the documents of two blocks, between which a link is possible."""
    own, low, high = (table[c].to_numpy() for c in ("own", "low", "high"))
    tile, size = table["tile"].to_numpy(), table["size"].to_numpy()
    bits, wide = (np.frombuffer(b"".join(x.as_py() for x in table[c]), np.uint64).reshape(-1, width // 64) for c, width in (("folded", BITS // 8), ("map", BITS)))
    row = np.cumsum(size > SHORT) - 1
    right = np.flatnonzero(own == high)
    right = right[np.argsort(size[right], kind="stable")]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in np.flatnonzero(own == low):
        near = right[np.searchsorted(size[right], -(-3 * size[k] // 4)) : np.searchsorted(size[right], 4 * size[k] // 3, side="right")]
        near = near[tile[near] != tile[k]]
        near = near[may_link(size[near], size[k], most_common(size[near], bits[near], size[k], bits[k]))]
        if size[k] > SHORT:
            long = near[size[near] > SHORT]
            long = long[may_link(size[long], size[k], most_common(size[long], wide[row[long]], size[k], wide[row[k]]))]
            near = np.concatenate((near[size[near] <= SHORT], long))
        found = np.unique(tile[near])
        a.append(np.minimum(found, tile[k]))
        b.append(np.maximum(found, tile[k]))
    a, b = distinct_pairs(np.concatenate(a), np.concatenate(b))
    return pa.table({"a": a, "b": b})


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    keep = heads(a, b) if len(a) else order
    return a[keep], b[keep]


def components(edges: DataFrame) -> DataFrame:
    """id and component (the least id it is connected with) of every id in edges a, b."""
    both = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).union(edges.select("b", "a")).checkpoint()
    labels = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        step = labels.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        step = step.join(above, "component").select("id", "was", F.least("component", "above").alias("component")).checkpoint()
        labels = step.select("id", "component")
        if step.filter("component < was").isEmpty():
            return labels


def linked(shingles: np.ndarray, first: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The least document that each of a tile's documents is linked with, over others or directly."""
    label, size = np.full(len(docs), -1), np.diff(first)
    names = np.unique(shingles, return_inverse=True)[1]
    holders = np.repeat(np.arange(len(docs)), size)[np.argsort(names, kind="stable")]
    held = np.bincount(names)
    begin, seen = np.cumsum(held) - held, np.zeros(len(held), bool)
    rest = np.argsort(docs, kind="stable")
    while len(rest):
        queue, start = [rest[0]], rest[0]
        label[start], rest = start, rest[1:]
        while queue and len(rest):
            here = queue.pop()
            mine = names[first[here] : first[here + 1]]
            near = rest[may_link(size[rest], size[here])]
            if not len(near) or not len(mine):
                continue
            if held[mine].sum() < size[near].sum():
                # Few texts hold these shingles: count them by text.
                near, common = np.unique(holders[runs(begin[mine], held[mine])], return_counts=True)
                near, common = near[label[near] < 0], common[label[near] < 0]
            else:
                seen[mine] = True
                common = np.add.reduceat(seen[names[runs(first[near], size[near])]], np.cumsum(size[near]) - size[near], dtype=np.int64)
                seen[mine] = False
            found = near[may_link(size[near], size[here], common)]
            if len(found):
                label[found] = start
                queue += found.tolist()
                rest = rest[label[rest] < 0]
    return docs[label]


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles and component_id (the least id reachable over links) of each document.

    A-Z count as a-z. Texts of one to four words have one shingle; null and
    empty ones have none and are linked with nothing. Rows without an id are
    left out; repeated equal rows are judged once each.
    """
    spark = docs.sparkSession
    shared_root(spark)
    n = slots(spark)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches):
            shingles, first = shingle_sets(data, offsets)
            doc, size = batch.column("id").to_numpy(), np.diff(first)
            flags = np.zeros((len(doc), BITS), bool)
            flags[np.repeat(np.arange(len(doc)), size), (shingles % np.uint64(BITS)).astype(np.int64)] = True
            some = size > 0
            below = np.diff(np.append(0, np.cumsum(shingles < LOW))[first])
            for kind, column, own in ((MAPS, "map", size > NARROW), (NARROW_MAPS, "folded", some & (size <= NARROW))):
                bits = np.packbits(flags[own], axis=1).view(MAP).ravel()
                yield scatter(slot_of(doc[own], n), {"doc": doc[own], "size": size[own].astype(np.uint32), "below": below[own].astype(np.uint32), column: bits if kind == MAPS else fold(bits)}, kind, names=ROW)
            # Of equal sets in a batch only the first is dealt out; the others are paired with it.
            content = SpanHash(shingles).of(first[:-1], first[1:])
            same = np.lexsort((doc, content))
            at = heads(content[same])
            leader = np.empty(len(doc), np.int64)
            leader[same] = np.repeat(same[at], np.diff(np.append(at, len(same))))
            copy = some & (leader != np.arange(len(doc)))
            a, b = np.minimum(doc[leader[copy]], doc[copy]), np.maximum(doc[leader[copy]], doc[copy])
            whole_set = size[copy].astype(np.uint32)
            yield scatter(slot_of(a, n), {"doc": a, "other": b, "size": whole_set, "shared": whole_set}, PAIRS, names=ROW)
            prefix = np.where(some & ~copy, np.maximum(size - (3 * size + 3) // 4 + 1, below), 0)
            yield scatter(slot_of(shingles[runs(first[:-1], prefix)], n), {"doc": np.repeat(doc, prefix), "size": np.repeat(size, prefix).astype(np.uint32), "shingle": shingles[runs(first[:-1], prefix)]},
                          SHINGLES, names=ROW)
            # Equal sets of different batches meet under the hash of the whole set.
            one = some & ~copy
            yield scatter(slot_of(content[one], n), {"doc": doc[one], "size": size[one].astype(np.uint32), "shingle": content[one]}, SHINGLES, names=ROW)

    def kept(table: pa.Table, *kinds: int) -> Iterator[pa.RecordBatch]:
        yield from table.filter(pc.is_in(table["kind"], pa.array(kinds, pa.int32()))).to_batches()

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := whole(batches)) is not None:
            yield from kept(table, MAPS, NARROW_MAPS, PAIRS)
            met = gather(table, SHINGLES, {k: ROW[k] for k in ("shingle", "doc", "size")})
            if len(met["doc"]):
                pairs = proposals(**met)
                yield scatter(slot_of(pairs["doc"], n), pairs, PAIRS, names=ROW)
                _, group, count = np.unique(met["shingle"], return_inverse=True, return_counts=True)
                crowd = {k: v[count[group] > SMALL] for k, v in met.items()}
                crowd["shared"] = count[group][count[group] > SMALL].astype(np.uint32)
                yield scatter(slot_of(crowd["doc"], n), crowd, CROWDS, names=ROW)
                doc, held = np.unique(crowd["doc"], return_counts=True)
                yield scatter(slot_of(doc, n), {"doc": doc, "shared": held.astype(np.uint32)}, HELD, names=ROW)

    def find(maps: dict[str, np.ndarray], doc: np.ndarray) -> np.ndarray:
        order = np.argsort(maps["doc"])
        return order[np.searchsorted(maps["doc"][order], doc)]

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each pair that shares enough the bitmap of its first document and send it to the second."""
        if (table := whole(batches)) is not None:
            yield from kept(table, MAPS, NARROW_MAPS)
            maps, crowded = gather_maps(table), gather(table, HELD, {k: ROW[k] for k in ("doc", "shared")})
            pairs = summed_pairs(**gather(table, PAIRS, {k: ROW[k] for k in ("doc", "other", "size", "shared")}))
            held = np.bincount(find(maps, crowded["doc"]), crowded["shared"], len(maps["doc"])).astype(np.int64)
            at = find(maps, pairs["doc"])
            # Any crowded shingle of the first may be the other's too.
            fit = pairs["shared"] + held[at] >= least_shared(maps["below"][at], maps["size"][at], pairs["size"])
            a, b, at = pairs["doc"][fit], pairs["other"][fit], at[fit]
            size = maps["size"][at]
            for kind, some in ((SHORT_PAIRS, size <= SHORT), (PAIRS, size > SHORT)):
                column = "folded" if kind == SHORT_PAIRS else "map"
                yield scatter(slot_of(b[some], n), {"doc": a[some], "other": b[some], "size": size[some], column: maps[column][at[some]]}, kind, names=ROW)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of crowded shingles, a row each."""
        for batch in batches:
            rows = gather(pa.Table.from_batches([batch]), CROWDS, {k: ROW[k] for k in ("doc", "size", "shingle", "shared")})
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc"]), pa.array(rows["size"].astype(np.int64)), pa.array(rows["shingle"].view(np.int64)), pa.array(rows["shared"].astype(np.int64))],
                                             ["id", "size", "shingle", "crowd"])

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = gather_maps(pa.Table.from_batches([batch]))
            folded = [x.tobytes() for x in rows["folded"]]
            full = [x.tobytes() if size > SHORT else b"" for x, size in zip(rows["map"], rows["size"][: len(rows["map"])], strict=True)]
            full += [b""] * (len(folded) - len(full))
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc"]), pa.array(folded, pa.binary()), pa.array(full, pa.binary())], ["id", "folded", "map"])

    def low_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [gather(pa.Table.from_batches([batch]), kind, {k: ROW[k] for k in ("doc", "below")}) for kind in (MAPS, NARROW_MAPS)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[k] for x in rows]).astype(np.int64)) for k in ("doc", "below")], ["id", "below"])

    def missed(met: DataFrame, tiles: DataFrame) -> DataFrame:
        """Pairs a, b of tiles that a link may join and no proposal did."""
        crowd = met.filter(F.col("kind") == CROWDS).mapInArrow(members, "id long, size long, shingle long, crowd long")
        texts = met.filter(F.col("kind").isin(MAPS, NARROW_MAPS))
        below = texts.mapInArrow(low_hashes, "id long, below long").groupBy("id").agg(F.min("below").alias("below"))
        # Counted from the most crowded shingle back, so that documents meet where fewer others do.
        held = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("crowd"), "shingle")).alias("held")
        crowd = crowd.join(tiles, "id", "left").join(below, "id").select("id", "size", "shingle", F.coalesce("component", "id").alias("tile"), "below", held).checkpoint()
        mixed = crowd.groupBy("shingle").agg(F.min("tile").alias("least"), F.max("tile").alias("most"), F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("least < most")
        maps = texts.mapInArrow(bitmaps, "id long, folded binary, map binary").dropDuplicates(["id"])
        # Each block of a shingle's documents meets each other block, and itself, in a group of its own.
        own = crowd.join(mixed, "shingle").withColumn("own", F.expr("pmod(xxhash64(id), blocks)")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        blocks = own.select("id", "shingle", "size", "tile", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "below", "held")
        # Most documents of a crowd share a few lines only: their bitmaps are not sent.
        near = blocks.groupBy("shingle", "low", "high").applyInArrow(may_meet, "members long, id long, size long, tile long, own long, low long, high long").dropDuplicates(["members", "id"])
        return near.join(maps, "id").groupBy("members").applyInArrow(tiles_to_join, "a long, b long").distinct()

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose bitmaps do not rule out a link: each bit that differs is a shingle not shared."""
        if (table := whole(batches)) is not None:
            maps = gather_maps(table)
            for kind, column in ((SHORT_PAIRS, "folded"), (PAIRS, "map")):
                pairs, own = gather(table, kind, {k: ROW[k] for k in ("doc", "other", "size", column)}), maps[column]
                at = find(maps, pairs["other"])
                # Without a whole bitmap the other set is too small for a link.
                fit = at < len(own)
                pairs, at = {k: v[fit] for k, v in pairs.items()}, at[fit]
                bits = lambda m: np.ascontiguousarray(m).view(np.uint64).reshape(len(m), m.dtype.itemsize // 8)
                most = most_common(pairs["size"], bits(pairs[column]), maps["size"][at], bits(own[at]))
                fit = may_link(pairs["size"], maps["size"][at], most)
                yield pa.RecordBatch.from_arrays([pa.array(pairs["doc"][fit]), pa.array(pairs["other"][fit])], ["a", "b"])

    def gather_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send sets to their tiles: none for a document without a tile, one for equal sets of a batch."""
        for batch, data, offsets in text_batches(batches):
            shingles, first = shingle_sets(data, offsets)
            doc, size, alone = batch.column("id").to_numpy(), np.diff(first), ~batch.column("component").is_valid().to_numpy(zero_copy_only=False)
            tile = np.where(alone, doc, batch.column("component").fill_null(0).to_numpy())
            content = SpanHash(shingles).of(first[:-1], first[1:])
            sent = np.zeros(len(doc), np.int64)
            once = np.unique(content, return_index=True)[1]
            sent[once] = np.where(alone, 0, size)[once]
            # An equal text without a tile can't stand for one that has a tile: equal sets share theirs.
            yield scatter(slot_of(tile, n), {"doc": doc, "tile": tile, "size": size.astype(np.uint32), "sent": sent.astype(np.uint32), "content": content},
                          ragged=("shingles", shingles[runs(first[:-1], sent)], sent), names=tiles)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := whole(batches)) is not None:
            rows = gather(table, 0, {"doc": np.int64, "tile": np.int64, "size": np.uint32, "sent": np.uint32, "content": np.uint64})
            shingles, sent = gather_ragged(table, 0, "shingles", np.dtype(np.uint64)), rows["sent"].astype(np.int64)
            begin = np.cumsum(sent) - sent
            order = np.lexsort((-sent, rows["content"], rows["tile"]))
            at = heads(rows["tile"][order], rows["content"][order])
            count = np.diff(np.append(at, len(order)))
            # Of equal sets, the first has the shingles, and the least id speaks for all.
            holder, least = order[at], np.minimum.reduceat(rows["doc"][order], at)
            group, tile = least.copy(), rows["tile"][holder]
            for members in np.split(np.arange(len(at)), heads(tile)[1:]):
                if len(members) > 1:
                    some = holder[members]
                    group[members] = linked(shingles[runs(begin[some], sent[some])], np.append(0, np.cumsum(sent[some])), least[members])
            found = np.empty(len(order), np.int64)
            found[order] = np.repeat(group, count)
            found = np.where(rows["size"] > 0, found, rows["doc"])
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc"]), pa.array(rows["size"].astype(np.int64)), pa.array(found)], ["id", "n_shingles", "component_id"])

    tiles = ("doc", "tile", "size", "sent", "content", "shingles")
    met = dealt(given.mapInArrow(read, schema(ROW))).mapInArrow(propose, schema(ROW)).checkpoint()
    # Null-safe: else the column could hold no nulls, which Arrow counts as another schema than that of new rows.
    edges = dealt(dealt(met.filter(~F.col("kind").eqNullSafe(CROWDS))).mapInArrow(attach, schema(ROW))).mapInArrow(bound, "a long, b long")
    joined = components(edges)
    more = missed(met, joined).checkpoint()
    if not more.isEmpty():
        joined = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    tiled = given.join(joined, "id", "left").select("id", "text", "component")
    return dealt(tiled.mapInArrow(gather_tiles, schema(tiles))).mapInArrow(link, "id long, n_shingles long, component_id long").withColumnRenamed("id", id_col)
