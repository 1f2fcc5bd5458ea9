"""Clusters of events linked by a shared recalling firm (connected components).

The graph is bipartite: events on one side, normalised firm names on the
other, one edge per distinct (event, firm). Components are found by min-label
propagation in rounds, all as DataFrame joins and partially aggregated
``groupBy``s:

1. each firm takes the smallest label among its events;
2. each event takes the smallest label among its firms;
3. shortcut: each event takes its label's own label, which roughly halves
   the remaining distance every round.

Labels only decrease, so a round that leaves the label sum unchanged has
converged. Each round's labels are checkpointed to the shared checkpoint
folder, which cuts lineage so the plan does not grow with the round count.
A hub firm with many events is never expanded into event pairs, but all its
edges meet its label in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallspark.plans.workspace import shared_root


def firm_key(firm: F.Column) -> F.Column:
    """Firm text compared case-insensitively after trimming spaces at both ends;
    NULL or empty firms link nothing."""
    k = F.lower(F.trim(firm))
    return F.when(k != F.lit(""), k)


def firm_event_clusters(recalls: DataFrame) -> DataFrame:
    """One row per event: event_id, cluster_id (smallest event_id of its
    cluster) and cluster_events (events in the cluster)."""
    spark = recalls.sparkSession
    shared_root(spark)
    keyed = recalls.where(F.col("event_id").isNotNull())
    edges = (
        keyed.select("event_id", firm_key(F.col("recalling_firm")).alias("firm"))
        .where(F.col("firm").isNotNull())
        .distinct()
        .checkpoint()
    )
    labels = keyed.select("event_id").distinct().withColumn("label", F.col("event_id")).checkpoint()
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).collect()[0][0]
    while True:
        firm_label = edges.join(labels, "event_id").groupBy("firm").agg(F.min("label").alias("fl"))
        via_firm = edges.join(firm_label, "firm").groupBy("event_id").agg(F.min("fl").alias("nl"))
        stepped = labels.join(via_firm, "event_id", "left").select(
            "event_id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        parent = stepped.select(F.col("event_id").alias("_p"), F.col("label").alias("_pl"))
        shortcut = stepped.join(parent, stepped["label"] == parent["_p"], "left").select(
            "event_id", F.least("label", F.coalesce("_pl", "label")).alias("label")
        )
        labels = shortcut.checkpoint()
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).collect()[0][0]
        if new_total == total:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_events"))
            return labels.join(sizes, "label").select(
                "event_id", F.col("label").alias("cluster_id"), "cluster_events"
            )
        total = new_total


FIRM_EVENT_CLUSTERS_SQL_TEMPLATE = """
WITH RECURSIVE recalls AS ({recalls}),
e AS (SELECT DISTINCT event_id, nullif(lower(trim(recalling_firm, ' ')), '') AS firm FROM recalls
      WHERE event_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.event_id AS src, b.event_id AS dst FROM e a JOIN e b USING (firm)
          WHERE a.firm IS NOT NULL),
reach(src, dst) AS (SELECT src, dst FROM pairs UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src),
ev AS (SELECT DISTINCT event_id FROM e),
lab AS (SELECT ev.event_id, least(ev.event_id, coalesce(min(reach.dst), ev.event_id)) AS cluster_id
        FROM ev LEFT JOIN reach ON reach.src = ev.event_id GROUP BY ev.event_id)
SELECT event_id, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_events FROM lab
"""
