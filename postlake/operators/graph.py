"""The reply graph of landed pages: targets, components and PageRank.

Both iterative algorithms keep one row per user and one row per distinct
edge, iterate with joins and aggregations, and cut lineage with
``checkpoint()`` in the shared checkpoint folder, so a lost executor only
replays the current round. For PageRank, a hub user with a huge degree is a
skewed join key; adaptive execution splits that partition. For components, all
links of a hub meet in one task, which spills them if they are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.flatten import post_elements
from postlake.session import shared_dir


def reply_elements(lines: DataFrame) -> DataFrame:
    """(post_id, author_id, target) of every post element that replies to someone."""
    return (post_elements(lines)
            .select(F.col("post.id").alias("post_id"), F.col("post.author_id").alias("author_id"),
                    F.col("post.in_reply_to_user_id").alias("target"))
            .where(F.col("target").isNotNull()))


def reply_target_counts(lines: DataFrame) -> DataFrame:
    """Per replied-to user: distinct replying posts, distinct repliers, self replies."""
    return (reply_elements(lines).groupBy(F.col("target").alias("user_id"))
            .agg(F.count_distinct("post_id").alias("n_replies"),
                 F.count_distinct("author_id").alias("n_repliers"),
                 F.count_distinct(F.when(F.col("author_id") == F.col("target"), F.col("post_id")))
                 .alias("self_replies")))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The component of every node, by turning each one into a star.

    ``edges(src, dst)`` are undirected links, ``nodes(node)`` every vertex.
    Returns ``(node, component)`` where component is the least node id of the
    component in its type's order. Each round links the larger neighbours of
    every node to the least node it knows, then its smaller ones. This never adds
    links and keeps components whole; it ends when each is a star around its least
    node. A round is grouping alone, without joins, so nothing that grows with the
    graph is broadcast; nodes without links take no part in it.
    """
    links = _checkpoint(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")).distinct())
    by_node = Window.partitionBy("node")
    while True:
        both = links.union(links.select("other", "node"))
        unfinished = both.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
        if unfinished.where("least < node AND n > 1").isEmpty():
            break
        larger = (both.withColumn("least", F.least("node", F.min("other").over(by_node)))
                  .where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")))
        smaller = larger.withColumn("least", F.min("other").over(by_node)).select(
            F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other")).alias("node"),
            F.col("least").alias("other"))
        links = _checkpoint(smaller.distinct())
    return nodes.select("node").distinct().join(links.hint("merge"), "node", "left").select(
        "node", F.coalesce("other", "node").alias("component"))


def reply_graph_components(lines: DataFrame) -> DataFrame:
    """Connected components of the undirected reply graph, one row per user."""
    links = (reply_elements(lines).where(F.col("author_id").isNotNull())
             .select(F.col("author_id").alias("src"), F.col("target").alias("dst")).distinct())
    links = _checkpoint(links)
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node")))
    comp = connected_components(links, nodes.distinct())
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("component_id"),
                    "component_size"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank of ``edges(src, dst, weight)``; dangling rank is spread evenly.

    With uniform teleport and uniform spreading of dangling rank, the
    PageRank vector is ``y / sum(y)`` where ``y = 1 + d * P^T y`` and ``P``
    holds the normalised out-weights (zero rows for dangling nodes). That
    iteration needs no global sum per round, so each round reads the previous
    vector once (one join and one aggregation) and rounds chain without
    actions; every ``check_every`` rounds the vector is checkpointed and the
    relative change tested. Nodes are numbered first, so that rounds shuffle
    numbers instead of names, and a round's sums already lie where the next one
    joins them. Nodes without out-links pass nothing on and get their value from
    the last vector. Returns ``(node, rank, out_weight, in_weight)``.
    """
    edges = _checkpoint(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    nodes = _checkpoint(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
        .distinct().join(out_w, "node", "left").join(in_w, "node", "left")
        .fillna(0, ["out_weight", "in_weight"]).withColumn("number", F.monotonically_increasing_id()))
    share = _checkpoint(edges.join(nodes.select(F.col("node").alias("src"), F.col("number").alias("from"), "out_weight"), "src")
                        .join(nodes.select(F.col("node").alias("dst"), F.col("number").alias("to"),
                                           (F.col("out_weight") > 0).alias("onward")), "dst")
                        .select("from", "to", "onward", (F.col("weight") / F.col("out_weight")).alias("p")))

    def pass_on(links: DataFrame, y: DataFrame) -> DataFrame:
        # nodes that nobody links to stay at 1, so the vector can leave them out
        return (links.join(y.withColumnRenamed("number", "from"), "from", "left")
                .groupBy(F.col("to").alias("number"))
                .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.coalesce("y", F.lit(1.0)) * F.col("p"))).alias("y")))

    y = nodes.select("number", F.lit(1.0).alias("y"))
    while True:
        prev = y
        for _ in range(check_every):
            y = pass_on(share.where("onward"), y)
        y = _checkpoint(y)
        change = (y.join(prev.withColumnRenamed("y", "y0"), "number")
                  .agg(F.max(F.abs(F.col("y") - F.col("y0")) / F.col("y"))).first()[0])
        if change is None or change < tol:
            break
    ranked = nodes.join(pass_on(share, y), "number", "left").withColumn("y", F.coalesce("y", F.lit(1.0)))
    total = ranked.agg(F.sum("y").alias("total"))
    return (ranked.crossJoin(F.broadcast(total))
            .select("node", (F.col("y") / F.col("total")).alias("rank"), "out_weight", "in_weight"))


def reply_graph_rank(lines: DataFrame) -> DataFrame:
    """Users ranked by weighted PageRank over replies (weight: distinct replying posts)."""
    e = (reply_elements(lines).where(F.col("author_id").isNotNull() &
                                     (F.col("author_id") != F.col("target")))
         .groupBy(F.col("author_id").alias("src"), F.col("target").alias("dst"))
         .agg(F.count_distinct("post_id").alias("weight")))
    r = pagerank(e)
    return r.select(F.col("node").alias("user_id"), "rank", "out_weight", "in_weight")


REPLY_TARGET_COUNTS_SQL = """
WITH e AS (SELECT unnest(CASE WHEN is_page THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
           THEN CAST(json_extract(body, '$.data') AS JSON[]) END END) AS e
           FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END,
                 false) AS is_page FROM bronze_pages)),
r AS (SELECT json_extract_string(e, '$.id') AS post_id, json_extract_string(e, '$.author_id') AS a,
             json_extract_string(e, '$.in_reply_to_user_id') AS t FROM e)
SELECT t AS user_id, count(DISTINCT post_id) AS n_replies, count(DISTINCT a) AS n_repliers,
       count(DISTINCT post_id) FILTER (WHERE a = t) AS self_replies
FROM r WHERE t IS NOT NULL GROUP BY t"""
