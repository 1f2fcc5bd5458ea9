"""Mix documents of many sources to target weights.

Each source is sampled without replacement by exponential keys (Efraimidis and
Spirakis): a document with quality weight w and a uniform number u gets the
key u ** (1 / w), and documents are taken in falling order of their keys until
the source's budget of words is used. A source whose budget exceeds its size
first gives all its documents, as often as they fit, and samples the rest.

The order within a source is found without gathering the source in one task:
keys fall into ranges, a small table holds the words of each range, and only
documents of one range are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallspark.plans.workspace import shared_root

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of keys in each source.
RANGES = 1024
#: Characters that are rare in prose.
SYMBOLS = "0123456789|{}[]<>=_/\\#*@$%^~+&"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """1 for plain prose, down to 0.25 where digits and symbols are common."""
    rest = F.length(F.translate(text, SYMBOLS, ""))
    share = F.lit(1) - rest / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.lit(1.0) - F.lit(0.75) * F.least(share * 4, F.lit(1.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Target words of each source (columns source, source_size).

    Sources in code point order, null last, have the ``weights`` in turn and
    share the size of all of them. No target exceeds ``most`` times its source;
    what is above goes to the others by weight. With all sources in rising
    order of the share at which they are full, one pass settles this: a source
    is full if the level that those before it leave would overfill it.
    """
    cap = F.col("source_size") * most
    order = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    levels = (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("_full_at", cap / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("_weight").over(after))
        # The level only falls once a source is not full, so the first such source sets it.
        .withColumn("_open", F.min(F.when(F.col("_full_at") > F.col("_level"), F.struct("_full_at", "_level"))).over(everything)["_level"])
    )
    return levels.select("source", "source_size", F.least(cap.cast("double"), F.coalesce(F.col("_open") * F.col("_weight"), cap.cast("double"))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: Sequence[float] = (5, 2, 1),
                most: int = 3, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes.

    Returns id, source, size (words), source_size, target and taken. ``taken``
    counts repeats; the document on which a budget ends gives only its first
    words, so each source meets its target. No document is taken more than
    ``most`` times. The choice depends on the rows and the seed alone. Null and
    empty texts have no words and take no part; a null source is a source of
    its own; repeated rows are documents of their own.
    """
    shared_root(docs.sparkSession)
    quality = prose_weight(F.col(text_col)) if quality is None else F.greatest(F.coalesce(quality, F.lit(0.25)), F.lit(0.01))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    # The texts are read once; what follows is small.
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
        F.pow(uniform, F.lit(1.0) / quality).alias("_key"),
    ).withColumns({"_name": F.coalesce("source", F.lit("")), "_none": F.col("source").isNull(), "_range": F.floor((1 - F.col("_key")) * RANGES)}).checkpoint()
    keys = ["_name", "_none"]
    ranges = sized.groupBy(*keys, "_range").agg(F.sum("size").alias("_words"), F.first("source").alias("source"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, most)
    targets = targets.select(F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_none"), "source_size", "target")
    earlier = F.sum("_words").over(Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_before", F.coalesce(earlier, F.lit(0))).drop("source", "_words").join(targets, keys)
    within = Window.partitionBy(*keys, "_range").orderBy(F.desc("_key"), "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.round(F.col("target")).cast("long") - rounds * F.col("source_size")
    before = F.col("_before") + F.sum("size").over(within) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - before))
    return (
        sized.join(starts, [*keys, "_range"])
        .withColumn("taken", (rounds * F.col("size") + part).cast("long"))
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "taken")
    )
