"""The prefix trie of conversations: what a cache of shared beginnings would save.

Each distinct sequence of first turns is a node; the conversations that begin with it are its
members, all of them at the root. A turn is its role and text together. Totals over subtrees
come from parallel tree contraction (:mod:`tallyflow.llm.tree_contraction`), so neither a very
long conversation nor a very common beginning meets in one task:

* turns are numbered in parts that follow each other in turn order, and the part sizes before
  each part are added;
* a beginning is known by a 128-bit digest that grows turn by turn; it is summed up in blocks
  of places, and the digests of earlier blocks are added.

Turns are ordered by ``turn``, null first, and turns that tie by a digest of what they hold.
A null role or text counts as empty. Repeated rows are repeated turns. Rows without a
``conv_id`` belong to no conversation and are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import session
from tallyflow.llm.tree_contraction import subtree_sums

#: Places of a conversation whose digests one task adds up.
BLOCK = 4096
#: Neighbouring conversation ids that are written out together.
CHUNK = 256


def number_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, content, n_bytes)``: every turn's place from 1 on, a digest of its
    role and text, and the UTF-8 bytes of its text."""
    session.checkpoint_dir(conversations.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)).alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row"))
    order = ("turn", "content", "row")
    parts = turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.sum("n").over(earlier)).where("before is not null").drop("n")
    within = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return parts.withColumn("within", within).join(before, ["conv_id", "part"], "left").select(
        "conv_id", (F.col("within") + F.coalesce("before", F.lit(0))).alias("place"), "content", "n_bytes")


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with the digest of all turns up to it (``a``, ``b``) and of those before it."""
    own = turns.select("conv_id", "place", "n_bytes", F.floor(F.col("place") / BLOCK).alias("block"),
                       F.xxhash64("place", "content").alias("x"), F.xxhash64("content", "place").alias("y"))
    blocks = own.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", F.bit_xor("x").over(earlier).alias("x0"),
                           F.bit_xor("y").over(earlier).alias("y0")).where("x0 is not null")
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = own.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    joined = summed.join(before, ["conv_id", "block"], "left")
    a = F.col("a").bitwiseXOR(F.coalesce("x0", F.lit(0)))
    b = F.col("b").bitwiseXOR(F.coalesce("y0", F.lit(0)))
    return joined.select("conv_id", F.col("place").alias("depth"), "n_bytes", a.alias("a"), b.alias("b"),
                         a.bitwiseXOR(F.col("x")).alias("before_a"), b.bitwiseXOR(F.col("y")).alias("before_b"))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of numbered turns (see :func:`number_turns`).

    ``conversations`` lists all ``conv_id``, also those without turns. A node is named by
    ``conv_id``, its smallest member, and ``depth``, its number of turns. ``parent_conv_id``
    is the parent's ``conv_id``; ``n_convs`` counts members, ``n_children`` children and
    ``n_leaves`` the childless nodes of its subtree, itself included. ``saved_tokens`` adds up
    over the subtree what sharing saves: for each node the bytes of its last text, times its
    members but one. ``ends_sha256`` is the SHA-256 digest of the ids of the conversations
    that end here, in ascending order and joined by commas. No conversations, no nodes.
    """
    session.checkpoint_dir(turns.sparkSession)
    members = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    roots = members.select("conv_id", zero.alias("depth"), zero.alias("n_bytes"), zero.alias("a"), zero.alias("b"),
                           F.lit(None).cast("long").alias("before_a"), F.lit(None).cast("long").alias("before_b"))
    paths = _paths(turns).withColumn("depth", F.col("depth").cast("long")).unionByName(roots).checkpoint()
    grouped = paths.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.max("before_a").alias("before_a"), F.max("before_b").alias("before_b")).checkpoint()
    upper = grouped.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("before_a"),
                           F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = grouped.join(upper, ["depth", "before_a", "before_b"], "left").checkpoint()

    below = nodes.where("parent_conv_id is not null").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(below, ["conv_id", "depth"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0)))
    parent = F.when(F.col("parent_conv_id").isNotNull(), F.struct(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    totals = subtree_sums(nodes.select(
        F.struct("conv_id", "depth").alias("node"), parent.alias("parent"), F.col("depth").alias("level"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.*")
    return (nodes.join(totals.select("node.*", "n_leaves", "saved_tokens"), ["conv_id", "depth"])
            .join(_id_digests(last), ["depth", "a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(depth, a, b, digest)``: the digest of each node's ``conv_id``, in order.

    Ids are written out in chunks of neighbours by many tasks; the task that digests a node
    streams over its chunks and never holds them all.
    """
    chunk: Column = F.floor(F.col("conv_id") / CHUNK)
    texts = ends.groupBy("depth", "a", "b", chunk.alias("chunk")).agg(F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    order = ["depth", "a", "b", "chunk"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(batch.column(c).to_pylist() for c in (*order, "ids"))):
                if key != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _rows(done)
        if node is not None:
            yield _rows([(*node, state.hexdigest())])

    return texts.repartition("depth", "a", "b").sortWithinPartitions(*order).mapInArrow(
        digested, "depth long, a long, b long, digest string")


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = {"depth": pa.int64(), "a": pa.int64(), "b": pa.int64(), "digest": pa.string()}
    columns = zip(*found) if found else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds.values())], list(kinds))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table of turns (``conv_id``, ``turn``, ``role``, ``text``)."""
    turns = number_turns(conversations).checkpoint()
    return trie_nodes(turns, conversations)
