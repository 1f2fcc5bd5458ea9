"""Bar codes that product descriptions name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A code is 8 to 14 digits after "UPC", with single spaces or hyphens between
#: them. A longer row of digits is no code, and neither is a part of it.
UPC = r"(?i)UPC[\p{IsWhite_Space}:#\-]*+([0-9](?:[ \-]?[0-9]){7,13})(?![ \-]?[0-9])"


def named_upcs(text: Column) -> Column:
    """The bar codes that a text names, as digits, each once."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(UPC), F.lit(1)), lambda code: F.translate(code, " -", "")))


def recalled_upcs(recalls: DataFrame) -> DataFrame:
    """One row per bar code and recall that names it, with the recall's current status."""
    return recalls.select(
        F.explode(named_upcs(F.col("product_description"))).alias("upc"), "recall_number", "recalling_firm", "classification", "status", "recall_initiation_date")
