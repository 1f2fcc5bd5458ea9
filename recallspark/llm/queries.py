"""Jobs over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallspark.llm.alignment import aligned_tokens
from recallspark.llm.byte_bpe import round_trip
from recallspark.llm.fingerprints import edited_fingerprints
from recallspark.llm.main_text import page_texts
from recallspark.llm.mixing import mix_sources
from recallspark.llm.products import top_products
from recallspark.llm.quality_rules import judged_documents
from recallspark.llm.similar import similar_groups
from recallspark.llm.substrings import removed_passages
from recallspark.llm.suffixes import removed_strings
from recallspark.llm.toxicity import toxicity_scores
from recallspark.llm.vector_codes import coded_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 50-word passages removed from all documents."""
    return removed_passages(table(spark, folder, "documents"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 50-byte strings removed from all documents."""
    return removed_strings(table(spark, folder, "documents"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mix_sources(table(spark, folder, "documents")).drop("source")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each."""
    return edited_fingerprints(table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded as token ids and decoded again. The vocabulary lies
    in the folder that the environment variable TOKENIZER_DIR names."""
    return round_trip(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(table(spark, folder, "documents"))


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest products of every twentieth vector with all others."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    return page_texts(table(spark, folder, "pages"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in all documents. Both
    vocabularies lie in the folder that TOKENIZER_DIR names."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return aligned_tokens(table(spark, folder, "documents"), *files)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors as codes of eight bytes."""
    return coded_vectors(table(spark, folder, "embeddings"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of all documents."""
    return judged_documents(table(spark, folder, "documents"))
