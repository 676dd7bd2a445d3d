"""Connected components of a graph given as a table of edges.

Each round first links every node's larger neighbours to its smallest one, then its
smaller neighbours and itself (the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Edges stay as many as they
were at most, and after a number of rounds that grows with the logarithm of the
longest chain every node is linked to the smallest node of its component alone.
A node's smallest neighbour is a partial aggregate, so a node with very many
neighbours is reduced before its shuffle, and the join that hands the result back
can be split by adaptive execution. Each round is checkpointed in the shared folder:
the lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import session as _session


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that an edge links to another one.

    ``component`` is the smallest node that can be reached. Edges with a null end and
    from a node to itself link nothing; repeated edges count once.
    """
    _session.checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = edges.where("high != low").distinct().checkpoint()
    before = _digest(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    spread = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(spread)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    smaller = edges.join(least, "high").where("low != least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.union(least.select("high", F.col("least").alias("low"))).distinct()


def identity_clusters(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Per region code: its cluster (smallest linked code), the cluster's number
    of codes and of distinct names.  Codes with no name are their own cluster."""
    named = (counts.where(F.col("state").isNotNull()).select("state_code", "state")
             .distinct().checkpoint())
    # All codes of a name are linked by linking each to the name's smallest code.
    first = named.groupBy("state").agg(F.min("state_code").alias("first_code"))
    labels = connected_components(named.join(first, "state"), "state_code", "first_code")
    codes = counts.select("state_code").distinct()
    clusters = codes.join(labels, codes["state_code"] == labels["node"], "left").select(
        "state_code", F.coalesce("component", "state_code").alias("cluster_id"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = (named.join(clusters, "state_code")
             .groupBy("cluster_id").agg(F.countDistinct("state").alias("names")))
    return (clusters.join(sizes, on="cluster_id").join(names, on="cluster_id", how="left")
            .select("state_code", "cluster_id", "cluster_size",
                    F.coalesce("names", F.lit(0)).cast("long").alias("names")))
