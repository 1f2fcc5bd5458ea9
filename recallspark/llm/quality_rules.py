"""Judge documents by quality rules, kept apart from the policies that use them.

Every rule is evaluated once. The ledger holds what was measured in a document
and one bit for each rule that it fails. A policy is a set of rules, so a new
version of it, or the question what a single rule costs, is bitwise work on the
ledger and never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window; repeated windows tell of text that goes round in circles.
WINDOW = 3

#: When a document fails each rule. A rule's bit is its place here, so new rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars not between 2 * n_words and 15 * n_words",
    "shouting": "100 * n_shouted > 30 * n_words",
}
#: Rules of each version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements that the rules are about.

    Windows are found by sorting: the hash of each, rounded down to a multiple
    of the number of words, leaves room for its place, so equal windows come to
    lie next to each other as plain numbers."""
    names = [c for c in docs.columns if not c.startswith("_")]
    text = F.coalesce(text_col, F.lit(""))
    stripped = F.length(F.translate(text, SPACES, ""))
    counted = docs.select(
        *names, text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"), F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, SPACES, " ")) != "").alias("_lines"),
        stripped.cast("long").alias("word_chars"), (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
    ).withColumn("n_words", F.size("_words").cast("long"))
    n, words = F.col("n_words"), F.col("_words")
    place = lambda w, i: F.shiftrightunsigned(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), 2)
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), lambda w, i: place(w, i) - place(w, i) % n + i)
    sorted_ = counted.withColumn("_sorted", F.sort_array(windows))
    at = F.col("_sorted")
    window = lambda key: F.slice(words, (key % n + 1).cast("int"), F.lit(WINDOW))
    same = lambda a, b: F.coalesce((a - a % n == b - b % n) & (window(a) == window(b)), F.lit(False))
    again = F.filter(at, lambda key, i: same(key, F.get(at, i - 1)) | same(key, F.get(at, i + 1)))
    found = sorted_.withColumn("_again", F.sort_array(F.transform(again, lambda key: key % n)))
    places = F.col("_again")
    covered = F.transform(places, lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW).cast("long"))))
    lines = F.col("_lines")
    return found.select(
        *names, "n_words", "word_chars", "n_symbols", F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x).alias("n_repeat_words"), "n_shouted")


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measurements and ``failures``, the bits of the rules it fails.

    Null and empty texts have no words. Other columns stay, except that those
    named like a measurement are replaced and those that begin with _ are left out."""
    made = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouted", "failures"} - {text_col}
    measured = measure(docs.drop(*made), text_col).drop(text_col)
    bits = [F.when(F.expr(failed), F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total.cast("long"))


def fails(policy: str) -> Column:
    """The bits of a policy's rules that a ledger row fails."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))


def apply_policy(rows: DataFrame, policy: str = "v2") -> DataFrame:
    """Add ``kept``, whether a document passes all rules of a policy."""
    return rows.withColumn("kept", fails(policy) == 0)


def ablation(rows: DataFrame, policy: str = "v2") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The documents are first counted by their failure bits, of which there are
    few different ones; the rules are then told from these counts alone."""
    counts = rows.groupBy(fails(policy).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy])))
    met = counts.withColumn("_rule", rules).select("_rule.*", "bits", "n")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("long")
    return met.groupBy("rule").agg(total(hit).alias("failed"), total(F.col("bits") == F.col("bit")).alias("only_this"))


def judged_documents(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """Ledger of all documents with the verdict of a policy and of its base rules."""
    return apply_policy(ledger(docs.select("doc_id", "text")), policy).withColumn("base_failed", fails("base") != 0)
