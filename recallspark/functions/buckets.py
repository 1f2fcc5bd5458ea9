"""Event size buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallspark import rules

Buckets = Sequence[tuple[str, int | None]]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _chain(size: Column, buckets: Buckets, value_of) -> Column:
    expr = None
    last = None
    for i, (label, upper) in enumerate(buckets):
        if upper is None:
            last = value_of(i, label)
            continue
        # The first bucket is an exact size; the others take everything up to their edge.
        cond = (size == F.lit(upper)) if i == 0 else (size <= F.lit(upper))
        expr = F.when(cond, value_of(i, label)) if expr is None else expr.when(cond, value_of(i, label))
    if expr is None:
        return last
    return expr.otherwise(last) if last is not None else expr


def size_bucket_label(num_recalls: Column | str, buckets: Buckets = rules.EVENT_SIZE_BUCKETS) -> Column:
    """Bucket label of an event size ('1 (single recall)', '2–5', ..., '100+')."""
    size = _col(num_recalls)
    return F.when(size.isNotNull(), _chain(size, buckets, lambda i, label: F.lit(label)))


def size_bucket_order(num_recalls: Column | str, buckets: Buckets = rules.EVENT_SIZE_BUCKETS) -> Column:
    """Display position (1-based) of an event size's bucket."""
    size = _col(num_recalls)
    return F.when(size.isNotNull(), _chain(size, buckets, lambda i, label: F.lit(i + 1)))


def size_bucket_domain(spark: SparkSession, buckets: Buckets = rules.EVENT_SIZE_BUCKETS) -> DataFrame:
    """The fixed five-row table of buckets, used to zero-fill histograms."""
    schema = T.StructType([
        T.StructField("bucket", T.StringType(), False),
        T.StructField("bucket_order", T.IntegerType(), False),
    ])
    return spark.createDataFrame([(label, i + 1) for i, (label, _) in enumerate(buckets)], schema)
