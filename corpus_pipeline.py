"""Turn a raw document table into a training corpus.

Toxic documents go, one document of each group of near copies stays, passages
that repeat across documents are removed, sources are mixed to their target
weights, and the result is encoded as token ids. Every stage reads what the one
before it wrote. All but the last return the columns of ``documents``.

Documents without an id stay without one and are told apart by their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallspark.llm.byte_bpe import encode, read_ranks
from recallspark.llm.mixing import mix_sources
from recallspark.llm.similar import similar_groups
from recallspark.llm.substrings import remove_repeated_words
from recallspark.llm.toxicity import fit, score
from recallspark.plans.workspace import new_run_dir


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with ``_key``: their id or, without one, a hash of the text above 2**62, where no ids are."""
    return docs.withColumn("_key", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text", F.lit("text")), 2) + F.lit(2**62)))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, does not call toxic."""
    net = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, net).filter("predicted = 0").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near copies, once if its row is repeated."""
    docs, columns = keyed(docs), docs.columns
    kept = similar_groups(docs, "_key").filter("_key = component_id").groupBy("_key").agg((F.count("*") > 1).alias("_again")).checkpoint()
    found = docs.join(kept, "_key")
    # Only repeated rows are shuffled once more.
    return found.filter("not _again").union(found.filter("_again").dropDuplicates(["_key"])).select(columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has.

    Texts that lose nothing stay as they are; documents that lose every word go."""
    given = keyed(docs)
    cut = remove_repeated_words(given, "_key").filter("n_removed > 0").select("_key", F.col("text").alias("_text"))
    return (
        given.join(cut, "_key", "left").withColumn("text", F.coalesce("_text", "text")).filter("_text is null or _text != ''")
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
    )


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, each as often as the mix takes it (a part from one half up counts as once)."""
    given = keyed(docs)
    times = mix_sources(given, "_key").select("_key", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("_times")).groupBy("_key").agg(F.max("_times").alias("_times")).filter("_times > 0")
    return given.join(times, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in the column ``ids``."""
    return encode(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing and rereading each result."""
    out, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
