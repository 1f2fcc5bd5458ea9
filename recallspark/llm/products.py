"""Exact search for the vectors with the greatest inner products.

Vectors are grouped by length, longest first. A query's running threshold,
divided by its own length and by that of a group's longest vector, is the
cosine that a member needs at least: above one the group is skipped; where it
is high, members are first checked on the query's strongest coordinate, and
where it is low, by their own length. Products of what remains are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallspark.llm.repeats import heads

#: Vectors in a group, queries in a block, and vectors that give the first thresholds.
GROUP = 4096
BLOCK = 1024
SEEDS = 1024
#: Cosine from which a coordinate tells more than a length.
SELECTIVE = 0.8


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer products: exact in doubles below 2**53, else by long numbers, held to 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a).dot(whole(b).T), -(2**63), 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[-k]
        some = np.flatnonzero(scores >= limit)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


def highest_of_each(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Position of the highest score of each id."""
    order = np.lexsort((-scores, ids))
    return order[heads(ids[order])]


def candidates(query: np.ndarray, size: float, limit: int, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray | slice:
    """Members of a group (longest first) that can reach ``limit`` with the query."""
    if limit <= 0 or not size:
        return slice(None) if limit <= 0 else slice(0, 0)
    cosine = limit / size / max(lengths[0], 1e-300) * (1 - 1e-9)
    if cosine > 1:
        return slice(0, 0)
    if cosine < SELECTIVE:
        return slice(0, int(np.searchsorted(-lengths, -limit / size * (1 - 1e-9), side="right")))
    strongest = int(np.abs(query).argmax())
    unit = query[strongest] / size
    room = np.sqrt((1 - cosine**2) * max(0.0, 1 - unit**2)) + 1e-9
    share = rows[:, strongest] / np.maximum(lengths, 1e-300)
    # A vector at an angle below the limit can't differ more than this on one coordinate.
    return np.flatnonzero((share >= unit * cosine - room) if unit > 0 else (share <= unit * cosine + room))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The k vectors with the highest integer products for each query.

    Each number x counts as floor(scale * x). Returns query_id, rank (from 1),
    the id column and score; a query is no candidate of its own, and ties go to
    smaller ids. Rows without an id, and vectors that are null, empty or hold
    null or non-finite numbers, take no part. Vectors are compared with those
    of as many dimensions. Repeated ids are candidates once each, with their highest
    product.
    """
    numbers = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False)) & (F.size(vector_col) > 0)
    given = vectors.filter(sound & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), numbers.alias("v")).select(
        "*", F.size("v").alias("dim"), F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("length"))

    def pack(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dims, ids = batch.column("dim").to_numpy(), batch.column("id").to_numpy()
                for dim in np.unique(dims):
                    rows = np.flatnonzero(dims == dim)
                    matrix = batch.column("v").take(pa.array(rows)).flatten().to_numpy().reshape(-1, dim)
                    for a in range(0, len(rows), most):
                        yield pa.RecordBatch.from_pydict({"dim": [int(dim)], "ids": [ids[rows[a : a + most]].tobytes()], "matrix": [matrix[a : a + most].tobytes()]}, schema=packed)
        return run

    packed = pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())])
    layout = "dim int, ids binary, matrix binary"
    seeds = given.orderBy(F.desc("length"), "id").limit(SEEDS).select("id", "v").collect()
    # One vector of each id: copies must not raise the threshold.
    seeds = list({r["id"]: r for r in seeds}.values())
    longest = {d: (np.array([r["id"] for r in seeds if len(r["v"]) == d]), np.array([r["v"] for r in seeds if len(r["v"]) == d])) for d in {len(r["v"]) for r in seeds}}
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = given.repartitionByRange(parts, "dim", F.desc("length"), "id").sortWithinPartitions("dim", F.desc("length"), "id").mapInArrow(pack(GROUP), layout)
    asked = given.filter("asks").repartition(max(1, parts // 4)).mapInArrow(pack(BLOCK), layout)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dim = row["dim"]
                asking, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries, rows = np.frombuffer(row["q_matrix"]).reshape(-1, dim), np.frombuffer(row["matrix"]).reshape(-1, dim)
                lengths, sizes = np.sqrt((rows**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
                known_ids, known = longest.get(dim, (np.zeros(0, np.int64), np.zeros((0, dim))))
                first = products(queries, known)
                repeated = len(np.unique(ids)) < len(ids)
                out = []
                for i, query in enumerate(queries):
                    others = first[i][known_ids != asking[i]]
                    limit = int(np.partition(others, len(others) - k)[-k]) if len(others) >= k else -(2**63)
                    some = candidates(query, sizes[i], limit, rows, lengths)
                    near = ids[some]
                    scores = products(query[None], rows[some])[0]
                    fit = np.flatnonzero((scores >= limit) & (near != asking[i]))
                    if repeated:
                        fit = fit[highest_of_each(scores[fit], near[fit])]
                    fit = fit[best(scores[fit], near[fit], k)]
                    out.append((np.full(len(fit), asking[i]), near[fit], scores[fit]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], ["query_id", "id", "score"])

    # Blocks of queries against groups of vectors: a few large rows, not one for each pair of vectors.
    met = asked.withColumnsRenamed({"ids": "q_ids", "matrix": "q_matrix"}).join(groups, "dim")
    found = met.repartition(parts).mapInArrow(search, "query_id long, id long, score long").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
