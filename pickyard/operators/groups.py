"""Competition groups: which order lines and lots can compete for stock.

Lines and lots are linked when they share a key value: ``sku_n`` and
``item_str`` live in one text namespace (blanks excluded) and ``item_num`` in
a numeric one. Groups are the connected components of that relation. Every
candidate pair of every allocation policy shares at least one such key, so
no group shares a lot with another and each group can be allocated on its
own, in parallel with the others.

The components are computed on the small graph of distinct key values, not on
the rows: each member contributes edges from its first key to its other keys
and the edge list is de-duplicated before the iteration starts, so a hot SKU
held by millions of rows adds a handful of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickyard.operators.matching import with_tier_keys
from pickyard.session import ensure_checkpoint_dir


def key_nodes(df: DataFrame) -> DataFrame:
    """Add ``nodes``: the member's key values as namespaced text, and
    ``anchor``: the first of them (NULL for a member without keys)."""
    nodes = F.array_compact(F.array(
        F.concat(F.lit("t:"), F.col("sku_k")),
        F.concat(F.lit("t:"), F.col("item_k")),
        F.concat(F.lit("n:"), F.col("item_num").cast("string"))))
    return df.withColumn("nodes", F.array_distinct(nodes)) \
             .withColumn("anchor", F.try_element_at(F.col("nodes"), F.lit(1)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list ``(src, dst)`` with the
    smallest node of its component.

    Min-label propagation plus pointer jumping, until no label changes. Each round's labels are
    checkpointed to the shared checkpoint folder, so the lineage stays one
    round long and a lost executor costs at most one round; the change flag
    is computed in the same pass and counted from the checkpoint."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    und = (edges.select("src", "dst")
                .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
                .distinct()).checkpoint(eager=True)
    labels = (und.groupBy(F.col("src").alias("node"))
                 .agg(F.least(F.min("dst"), F.min("src")).alias("label"))).checkpoint(eager=True)
    while True:
        # Each node takes the smallest label among its neighbours ...
        hop = (und.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("nbr")))
        step = (labels.withColumnRenamed("label", "old").join(hop, "node", "left")
                      .select("node", "old",
                              F.least("old", F.coalesce("nbr", "old")).alias("label")))
        # ... then follows that label's own label (pointer jumping).
        jump = step.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        nxt = (step.join(jump, "label", "left")
                   .select("node", F.least("label", F.coalesce("label2", "label")).alias("label"),
                           "old")
                   .withColumn("changed", F.col("label") != F.col("old"))
               ).checkpoint(eager=True)
        labels = nxt.select("node", "label")
        if nxt.filter("changed").isEmpty():
            return labels


def member_nodes(lines: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines and lots with their tier keys plus ``nodes`` and ``anchor``."""
    return key_nodes(with_tier_keys(lines)), key_nodes(with_tier_keys(lots))


def anchor_labels(*members: DataFrame) -> DataFrame:
    """Component label of every anchor key: ``(anchor, grp)``. Edges come
    from the distinct key tuples of the members, so the graph has one edge
    per distinct key pair however many rows share it."""
    tuples = None
    for m in members:
        part = m.filter(F.col("anchor").isNotNull()).select("anchor", "nodes")
        tuples = part if tuples is None else tuples.unionByName(part)
    tuples = tuples.distinct()
    edges = tuples.select(F.col("anchor").alias("src"),
                          F.explode("nodes").alias("dst")).distinct()
    labels = connected_components(edges)
    return labels.select(F.col("node").alias("anchor"), F.col("label").alias("grp"))


def with_group(members: DataFrame, labels: DataFrame, side: str, id_col: str) -> DataFrame:
    """Attach ``grp``; a member without keys forms its own group."""
    grp = F.coalesce(F.col("grp"), F.concat(F.lit(f"m:{side}:"), F.col(id_col).cast("string")))
    return members.join(labels, "anchor", "left").withColumn("grp", grp)


def member_groups(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Group label of every member: ``side`` ('line' or 'lot'), ``id`` and
    ``grp``."""
    ln, lt = member_nodes(lines, lots)
    labels = anchor_labels(ln, lt)
    return (with_group(ln, labels, "line", "order_item_id")
            .select(F.lit("line").alias("side"), F.col("order_item_id").alias("id"), "grp")
            .unionByName(with_group(lt, labels, "lot", "receive_item_id")
                         .select(F.lit("lot").alias("side"), F.col("receive_item_id").alias("id"),
                                 "grp")))


def competition_groups(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Per member: its group's line and lot counts and smallest ids."""
    members = member_groups(lines, lots)
    stats = members.groupBy("grp").agg(
        F.count(F.when(F.col("side") == "line", 1)).alias("group_lines"),
        F.count(F.when(F.col("side") == "lot", 1)).alias("group_lots"),
        F.min(F.when(F.col("side") == "line", F.col("id"))).alias("min_line"),
        F.min(F.when(F.col("side") == "lot", F.col("id"))).alias("min_lot"))
    return members.join(stats, "grp").select("side", "id", "group_lines", "group_lots",
                                             "min_line", "min_lot")
