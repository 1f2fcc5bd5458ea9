"""Judge captured URLs by the block lists that were in force when they were fetched.

List entries are dated changes (a pattern is added or removed). They become
intervals of validity, and each capture is joined with the entries whose
interval holds its time of fetching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host without user, port, a leading www. or a final dot."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, AUTHORITY, 1)), r"^www\.|\.$", "")


def patterns_of(url: Column) -> Column:
    """All patterns that cover a URL: its host and the domains above it, and its
    host followed by each leading part of the path (``host/a``, ``host/a/b``)."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda s: s != "")
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host_of(url), F.slice(steps, F.lit(1), i))))
    return F.array_distinct(F.filter(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))), lambda p: p != ""))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals [since, until) in which each list holds each pattern.

    ``entries`` has list, pattern, changed_at and action (add or remove). The
    latest change counts; of changes at one time a removal wins. Entries with a
    null list, pattern, time or action are void. Case counts in paths, not in hosts."""
    pattern = F.concat(F.lower(F.regexp_extract("pattern", "^[^/]*", 0)), F.regexp_extract("pattern", "(?s)/.*", 0))
    changes = entries.dropna(subset=["list", "pattern", "changed_at", "action"]).withColumn("pattern", pattern).groupBy("list", "pattern", "changed_at").agg(F.max("action").alias("action"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "pattern").orderBy("changed_at"))
    return changes.select("list", "pattern", "action", F.col("changed_at").alias("since"), following.alias("until")).filter("action = 'add'").drop("action")


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``lists`` (names of the lists that held the URL when it was fetched,
    sorted) and ``blocked`` to every capture.

    Captures without a URL or a time are not blocked. Captures of one URL at one
    time are judged once. A host with a large share of the captures is safe: the
    first join's sides are both plain shuffles, which Spark splits when skewed."""
    asked = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_at")).dropna().distinct()
    held = validity(entries).alias("e")
    hits = (
        asked.withColumn("pattern", F.explode(patterns_of(F.col("_url")))).alias("c")
        .join(held, (F.col("c.pattern") == F.col("e.pattern")) & (F.col("c._at") >= F.col("e.since")) & (F.col("e.until").isNull() | (F.col("c._at") < F.col("e.until"))))
        .groupBy("_url", "_at").agg(F.array_sort(F.collect_set("list")).alias("_lists"))
    )
    found = captures.join(hits, (captures[url_col] == hits["_url"]) & (captures[time_col] == hits["_at"]), "left")
    return found.select(*(captures[c] for c in captures.columns if c not in ("lists", "blocked")), F.coalesce("_lists", F.array().cast("array<string>")).alias("lists"), F.col("_lists").isNotNull().alias("blocked"))
