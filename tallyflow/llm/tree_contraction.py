"""Sums over all subtrees of a forest, by parallel tree contraction.

Each round shrinks the forest in two ways at once. *Compress* takes nodes with a single child
out of their chains, no two neighbours at a time, and hands what they hold to their parents.
*Rake* takes all leaves off and adds what they hold to their parents. Which chain nodes go is
told from one bit of their levels, which halves a chain, and later from a hash, which shortens
any chain. So the rounds grow with the logarithm of the number of nodes, however deep or
broad the forest is. A leaf's sum is known when it is raked. The sum of a compressed node is
what it held plus the sum of its child, which went in the same or a later round; following
these links, twice as far each time, re-expands the forest.

A node with very many children is no hot spot: their sums are added up before they meet it.
Each round is written to the shared folder and read again. (A checkpointed frame would carry
what the optimizer infers about its columns from round to round, twice as much each time.)
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow import session


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all below it.

    ``tree`` has a row per node: ``node`` (unique), ``parent`` (null for a root, else a
    node), their ``level`` (any number that grows by one from parent to child) and the
    values, whole numbers that are not null. An empty tree has no sums.
    """
    folder, values = session.fresh_location(tree.sparkSession, "subtree-sums"), list(values)
    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(
        F.count(F.lit(1)).alias("kids"))
    live = _stored(tree.join(kids, F.col("node") == F.col("of"), "left").select(
        "node", "parent", "level", (F.col("level") - 1).alias("parent_level"), *values,
        F.coalesce("kids", F.lit(0)).cast("long").alias("kids")), f"{folder}/tree")
    bits = int(live.agg(F.max(F.abs("level"))).first()[0] or 0).bit_length()
    rounds = []
    while not live.isEmpty():
        step = _stored(_contracted(live, values, len(rounds), bits), f"{folder}/round-{len(rounds)}")
        rounds.append(step)
        live = step.where("not raked").select(live.columns)
    if not rounds:
        return tree.select("node", *values)
    raked = reduce(DataFrame.unionByName, [r.where("raked").select("node", *values) for r in rounds])
    links = reduce(DataFrame.unionByName, [r.where("taken is not null").select("taken.*", F.col("node").alias("next"))
                                           for r in rounds])
    return _expanded(raked, links, values, len(rounds), folder)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _coin(node: str, level: str, number: int, bits: int) -> Column:
    if number < bits:
        return F.shiftright(level, number).bitwiseAND(F.lit(1)) == 1
    return F.pmod(F.xxhash64(node, F.lit(number)), F.lit(2)) == 1


def _contracted(live: DataFrame, values: list[str], number: int, bits: int) -> DataFrame:
    """One round. A row per node that was not compressed: its new parent, what it holds now,
    whether it is ``raked``, and the node ``taken`` out above it with what that held."""
    chosen = (F.col("kids") == 1) & F.col("parent").isNotNull() & _coin("node", "level", number, bits) \
        & ~_coin("parent", "parent_level", number, bits)
    marked = live.withColumn("chosen", F.coalesce(chosen, F.lit(False)))
    gone = marked.where("chosen")
    above = gone.select(F.col("node").alias("above"), F.struct("node", *values).alias("taken"),
                        F.col("parent").alias("new_parent"), F.col("parent_level").alias("new_level"))
    taken = F.col("above").isNotNull()
    kept = marked.where("not chosen").join(above, F.col("parent") == F.col("above"), "left").select(
        "node", F.when(taken, F.col("new_parent")).otherwise(F.col("parent")).alias("parent"), "level",
        F.when(taken, F.col("new_level")).otherwise(F.col("parent_level")).alias("parent_level"),
        *values, "kids", "taken")
    leaves = kept.where("kids = 0 and parent is not null")
    given = gone.select("parent", *values, F.lit(0).alias("lost")).unionByName(
        leaves.select("parent", *values, F.lit(1).alias("lost")))
    given = given.groupBy(F.col("parent").alias("to")).agg(
        *[F.sum(v).alias(f"more_{v}") for v in values], F.sum("lost").alias("lost"))
    return kept.join(given, F.col("node") == F.col("to"), "left").select(
        "node", "parent", "level", "parent_level",
        *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values],
        (F.col("kids") - F.coalesce("lost", F.lit(0))).alias("kids"),
        (F.col("kids") == 0).alias("raked"), "taken")


def _expanded(known: DataFrame, links: DataFrame, values: list[str], rounds: int,
              folder: str) -> DataFrame:
    """Sums of all nodes: a link's is what it holds plus that of ``next``. A chain of links
    is shorter than the number of rounds, since each next node went later."""
    for step in range(rounds.bit_length()):
        onward = links.select(F.col("node").alias("at"), F.col("next").alias("then"),
                              *[F.col(v).alias(f"more_{v}") for v in values])
        links = _stored(links.join(onward, F.col("next") == F.col("at"), "left").select(
            "node", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values],
            F.coalesce("then", "next").alias("next")), f"{folder}/links-{step}")
    ends = known.select(F.col("node").alias("at"), *[F.col(v).alias(f"more_{v}") for v in values])
    return known.unionByName(links.join(ends, F.col("next") == F.col("at")).select(
        "node", *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values]))
