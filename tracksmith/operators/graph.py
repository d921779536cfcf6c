"""Connected components of a graph given as rows of linked ids.

Components are found by star contraction. A round points every neighbour of a
node at the smallest id around it, first from the larger ids (large star),
then from the smaller ones (small star). Chains fold to about half their
length per round, so a long chain takes a logarithmic number of rounds, and
the loop runs until a round changes no link; there is no limit on rounds.

The smallest id around a node is found without gathering the node's rows in
one task: rows are first reduced per (key, part of the key's rows), and the
reduced rows, at most ``PARTS`` per key, carry the result back. A component
that holds most ids is therefore spread over many join keys. Each round's links
are written with ``checkpoint()`` to the session's shared checkpoint folder, so
a lost executor repeats one round and not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.sinks.storage import content_fingerprint, shared_dir

# Join keys that the rows of one node are spread over.
PARTS = 32


def with_key_min(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: the smallest ``value`` among the rows of the same ``key``."""
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(PARTS)))
    reduced = spread.groupBy(key, "_part").agg(F.min(value).alias("_least"))
    least = reduced.select(key, "_part", F.min("_least").over(Window.partitionBy(key)).alias(name))
    return spread.join(least, [key, "_part"]).drop("_part")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = with_key_min(both, "u", "v", "low").where("v > u")
    return near.select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = with_key_min(down, "u", "v", "low")
    moved = near.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(near.select("u", F.col("low").alias("v"))).distinct()


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, label`` for every id that a link joins to another one.

    ``label`` is the smallest id of the node's component. Links with a NULL end
    and links of an id to itself join nothing, and repeated links count once.
    """
    shared_dir(links.sparkSession)  # makes sure a checkpoint folder is configured
    edges = (
        links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v").distinct().checkpoint()
    )
    before = content_fingerprint(edges)
    while not before.startswith("0-"):
        edges = _small_star(_large_star(edges)).checkpoint()
        after = content_fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots)


def components(links: DataFrame, node: str, via: str) -> DataFrame:
    """``node, cluster_id, size`` for every distinct non-NULL node.

    Nodes with the same ``via`` value are linked. ``cluster_id`` is the smallest
    node id (binary order) in the component; rows whose ``via`` is NULL or empty
    create no link.
    """
    nodes = links.where(F.col(node).isNotNull()).select(F.col(node).alias("n")).distinct()
    shared = (
        links.where(F.col(node).isNotNull() & F.col(via).isNotNull() & (F.col(via) != ""))
        .select(F.col(node).alias("n"), F.col(via).alias("v"))
        .distinct()
    )
    labels = connected(with_key_min(shared, "v", "n", "first"), "n", "first")
    labelled = nodes.join(labels, nodes["n"] == labels["node"], "left").select(
        "n", F.coalesce("label", "n").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster_id").select(F.col("n").alias(node), "cluster_id", "size")
