"""Fingerprints of documents that can be merged and compared at any size.

A fingerprint keeps every shingle hash below a fixed fraction of all hash
values. The fingerprint of two texts together is the union of theirs, and the
share of one that lies in another estimates containment however unequal the
texts are. A text with no hash below the fraction keeps its least hash, so
that only texts without words have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: One of this many hashes is kept.
SCALE = 8
SHINGLE = 5


def fingerprint(text: Column, shingle: int = SHINGLE, scale: int = SCALE) -> Column:
    """Sorted distinct hashes of the text's word shingles below 1 / scale of the range.

    Texts shorter than a shingle have one shingle; null and wordless texts none."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    limit = F.lit(-(2**63) + 2**64 // scale)

    def kept(hashes: Column) -> Column:
        below = F.filter(hashes, lambda h: h < limit)
        return F.when((F.size(below) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(F.array_sort(F.array_distinct(below)))

    # Each intermediate array is bound once, as the item of a one-item list.
    hashes = lambda w: F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - shingle + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, shingle))))
    return F.transform(F.transform(F.array(words), hashes), kept)[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(prints: Column) -> Column:
    return F.lower(F.array_join(F.transform(prints, F.hex), "."))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next lower id (after
    the lowest id: of the highest), without sorting all rows in one task.

    Ids fall into as many ranges of equal size as there are shuffle partitions;
    the highest row of each range is also sent to the range above it. Rows
    without an id come last; rows that share an id follow each other.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    cuts = docs.select(F.percentile_approx(key, [k / parts for k in range(1, parts)] or [0.5], F.lit(10 * max(parts, 100)))).first()[0] or []

    def place(bounds: list[int], first: int = 0) -> Column:
        """Number of bounds not above the key, by halving."""
        if not bounds:
            return F.lit(first)
        middle = len(bounds) // 2
        return F.when(key < F.lit(bounds[middle]), place(bounds[:middle], first)).otherwise(place(bounds[middle + 1 :], first + middle + 1))

    placed = place(sorted(set(cuts)))
    tops = docs.groupBy(placed.alias("part")).agg(F.max(key).alias("top")).orderBy("part").collect()  # a row for each range
    if not tops:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    above = [r["part"] for r in tops[1:]] + [tops[0]["part"]]
    which = F.array_position(F.array(*(F.lit(r["top"]) for r in tops)), key).cast("int")
    guest = F.when(which > 0, F.element_at(F.array(*map(F.lit, above)), which))
    dealt = docs.select("*", F.explode(F.filter(F.array(
        F.struct(placed.alias("part"), F.lit(False).alias("guest")), F.struct(guest.alias("part"), F.lit(True).alias("guest"))), lambda x: x["part"].isNotNull())).alias("_at"))
    following = Window.partitionBy("_at.part").orderBy("_at.guest", key.desc())
    return dealt.select("*", *(F.lead(c).over(following).alias(f"next_{c}") for c in columns)).filter(~F.col("_at.guest")).drop("_at")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited text has the start of the next document (by falling id) in the
    place of its own second half. Null texts count as empty.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("print", fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 2)))"), F.substring(F.col("next_text"), F.lit(1), half))
    return (
        with_next(given, "id", ["text", "print"])
        .select("id", F.length("text").cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
        .withColumn("edited_print", fingerprint(F.col("edited")))
        .select(
            F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )
