"""Compress vectors to short codes: each part of a vector becomes the number of
the nearest entry of that part's codebook.

Codebooks are learnt from all vectors in a fixed number of rounds. Each task
sums up its own vectors by entry, so that a round brings only a small table of
sums to the driver. The nearest entry is found by sums of components: entries
are sorted by theirs, and the search goes outward from the part's own sum until
the gap alone is too wide for a nearer entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallspark.plans.workspace import shared_root

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096.0


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (ties to the lower one) and squared distance of each part.

    With d components, (sum gap)**2 / d is at most the squared distance, so the
    search of a part ends where that exceeds the best distance so far."""
    d = parts.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[order], parts.sum(axis=1)
    best, code = np.full(len(parts), np.iinfo(np.int64).max // max(d, 1)), np.full(len(parts), len(book))
    right = np.searchsorted(sums, own)
    left, rows = right - 1, np.arange(len(parts))
    far = 2**31
    while len(rows):
        below = np.where(left[rows] >= 0, own[rows] - sums[np.maximum(left[rows], 0)], far)
        above = np.where(right[rows] < len(book), sums[np.minimum(right[rows], len(book) - 1)] - own[rows], far)
        down, gap = below <= above, np.minimum(below, above)
        going = (gap < far) & (gap**2 <= d * best[rows])
        rows, down = rows[going], down[going]
        entry = order[np.where(down, left[rows], right[rows])]
        distance = ((parts[rows] - book[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[rows]) | (distance == best[rows]) & (entry < code[rows])
        best[rows[nearer]], code[rows[nearer]] = distance[nearer], entry[nearer]
        left[rows[down]] -= 1
        right[rows[~down]] += 1
    return code, best


def whole_numbers(vectors: pa.Array, dim: int, limit: int, scale: float) -> np.ndarray:
    numbers = np.asarray(vectors.flatten(), np.float64).reshape(-1, dim)
    return np.clip(np.floor(numbers * scale), -limit, limit).astype(np.int64)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: float = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The vectors' codes and the codebooks (parts x entries x components).

    A component x counts as floor(scale * x), held to 2**30 / the length of a
    part so that sums stay exact. Codebooks begin with the vectors of the least
    ids. The vector column is replaced by ``code`` (a byte for each part) and
    ``error``, the squared distance from the entries; other columns stay.
    Left out are rows without an id, vectors that are null, empty or hold null
    or non-finite numbers, and those that don't have as many components as the
    first, or can't be cut into equal parts. Repeated rows count each time.
    """
    sound = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))
    given = vectors.filter(sound & F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & (F.size(vector_col) % parts == 0))
    first = given.select(id_col, F.col(vector_col).cast("array<double>").alias("v")).orderBy(id_col, "v").limit(entries).collect()
    dim = len(first[0]["v"]) if first else parts
    given = given.filter(F.size(vector_col) == dim)
    size = dim // parts
    limit = 2**30 // size
    start = pa.array([r["v"] for r in first if len(r["v"]) == dim], pa.list_(pa.float64()))
    books = whole_numbers(start, dim, limit, scale).reshape(-1, parts, size).transpose(1, 0, 2)

    def assign(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cut = whole_numbers(batch.column(vector_col), dim, limit, scale).reshape(-1, parts, size)
        found = [nearest(cut[:, p], books[p]) for p in range(parts)]
        return cut, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sums(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], size + 1), np.int64)
            for batch in batches:
                cut, code, _ = assign(batch, books)
                for p in range(parts):
                    np.add.at(total[p], code[:, p], np.concatenate((cut[:, p], np.ones((len(cut), 1), np.int64)), axis=1))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["cell", "total"])
        return run

    for _ in range(rounds if first else 0):
        total = np.zeros((parts, books.shape[1], size + 1), np.int64)
        for row in given.select(vector_col).mapInArrow(sums(books), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
            total.ravel()[row["cell"]] = row["total"]
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    kept = [f for f in given.schema.fields if f.name not in (vector_col, "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, code, error = assign(batch, books)
            codes = pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), codes, pa.array(error.sum(axis=1))], [*(f.name for f in kept), "code", "error"])

    coded = given.select(*(f.name for f in kept), vector_col).mapInArrow(encode, StructType(list(kept)).add("code", "binary").add("error", "long"))
    return coded, books


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors, the error of each and of its label, and a digest of the codebooks."""
    shared_root(vectors.sparkSession)
    coded, books = compress(vectors.select("vec_id", "label", "embedding"))
    coded = coded.checkpoint()
    # Written first, so that a label with many vectors can be split in the join.
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label").checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
