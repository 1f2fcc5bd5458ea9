"""Numpy columns in Spark rows.

One row per (batch, slot) carries packed arrays instead of one row per value:
Spark still partitions and shuffles the work, at a fraction of the row cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallspark.llm.hashing import mix


def slots(spark: SparkSession) -> int:
    """How many slots values are dealt to: one for each shuffle partition.
    spark.sql.shuffle.partitions sets the size of a task, as everywhere in Spark."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def schema(names: Iterable[str]) -> str:
    return "slot int, kind int, " + ", ".join(f"{n} binary" for n in names)


def _planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's values with all first bytes first, then all second bytes, ...:
    the high bytes of sorted ids and of small numbers then compress away."""
    single = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return pa.array([single[a:b].T.tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def scatter(slot: np.ndarray, columns: Mapping[str, np.ndarray], kind: int = 0, ragged: tuple[str, np.ndarray, np.ndarray] | None = None,
            names: Iterable[str] = ()) -> pa.RecordBatch:
    """One row per slot. ``ragged``: name, values and the number of values of each
    entry, in the order of the entries. Columns of ``names`` not given are empty."""
    order = np.argsort(slot, kind="stable")
    ordered = slot[order]
    bounds = np.concatenate((np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(slot) else np.zeros(0, np.int64), [len(slot)]))
    rows = len(bounds) - 1
    out = {k: _planes(v[order], bounds) for k, v in columns.items()}
    if ragged:
        name, values, counts = ragged
        starts = np.concatenate(([0], np.cumsum(counts)))
        out[name] = _binary(values[runs(starts[:-1][order], counts[order])], np.concatenate(([0], np.cumsum(counts[order])))[bounds])
    blank = pa.array([b""] * rows, pa.binary())
    names = list(names) or list(out)
    return pa.RecordBatch.from_arrays(
        [pa.array(ordered[bounds[:-1]].astype(np.int32)), pa.array(np.full(rows, kind, np.int32)), *(out.get(n, blank) for n in names)],
        ["slot", "kind", *names])


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def gather(table: pa.Table, kind: int, types: Mapping[str, type]) -> dict[str, np.ndarray]:
    """The packed columns of all rows of a kind, end to end."""
    picked = table.filter(pc.equal(table["kind"], kind))
    out = {}
    for k, t in types.items():
        size = np.dtype(t).itemsize
        parts = [np.frombuffer(x.as_py(), np.uint8).reshape(size, -1).T for x in picked[k]]
        out[k] = np.concatenate([np.zeros((0, size), np.uint8), *parts]).view(t).ravel()
    return out


def gather_ragged(table: pa.Table, kind: int, name: str, dtype: np.dtype) -> np.ndarray:
    """The values of a ragged column of all rows of a kind, end to end."""
    return np.frombuffer(b"".join(x.as_py() for x in table.filter(pc.equal(table["kind"], kind))[name]), dtype)


def whole(batches: Iterable[pa.RecordBatch]) -> pa.Table | None:
    """All batches of a partition, whose size the shuffle partitions bound."""
    batches = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(batches) if batches else None


def dealt(df: DataFrame) -> DataFrame:
    """Bring the rows of each slot together in a partition of their own."""
    return df.repartitionById(slots(df.sparkSession), F.col("slot"))


def slot_of(values: np.ndarray, n: int) -> np.ndarray:
    return (mix(values.astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % n
