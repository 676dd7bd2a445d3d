"""Approximate nearest neighbours by stable projections and kd-trees.

Vectors are projected to a few dimensions with Gaussian (2-stable) weights. The square of
a projected distance divided by that of the true one then follows a chi-square law with as
many degrees of freedom, so a projected distance tells how likely a near neighbour lies
beyond it. A query takes its neighbours in the order of their projected distance and
verifies each by its true distance, until the test holds: with the given confidence,
a vector nearer than the worst of the best ``k`` would have been projected closer.

A kd-tree over a bounded sample of projected vectors cuts the space into cells, one block
of rows each; a cell with many rows, such as one with many equal vectors, is cut into more
blocks by hash. Each block has a kd-tree of its own, so that whole leaves are skipped.
A query is first answered in its own block. The distance found there, and the test, tell
which other blocks can matter, and only these are asked in the second round.

Vectors that are null, zero or hold a null or non-finite component take no part, nor do
those whose length differs from that of most. Rows that repeat a ``vec_id`` are candidates
each, but never for a query of the same id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import session

_LEAF = 64
_PLACED = "vec_id long, vector array<double>, point array<double>, query boolean, cell int"
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Settings:
    dimensions: int = 8        #: of the projection; an even number
    confidence: float = 0.98   #: of the stopping test
    block_rows: int = 2048     #: rows of a block, about
    sample: int = 8192         #: vectors that set the cells, at most


def chi_square_quantile(p: float, degrees: int) -> float:
    """Value that a chi-square variable with an even number of degrees stays below with
    probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        term, total = 1.0, 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - exp(-x / 2) * total < p else (low, x)
    return high


def projection(size: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, dimensions))


def _split(points: np.ndarray, rows: np.ndarray, depth: int) -> Iterator[tuple]:
    """``(dimension, value)`` of each inner node, level by level order of a full tree."""
    level = [rows]
    for _ in range(depth):
        following = []
        for own in level:
            if not len(own):
                yield 0, 0.0
                following += [own, own]
                continue
            part = points[own]
            axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            value = float(np.median(part[:, axis]))
            yield axis, value
            right = part[:, axis] > value
            following += [own[~right], own[right]]
        level = following


def cells_of(points: np.ndarray, tree: list[tuple]) -> np.ndarray:
    """Number of the cell of each projected vector."""
    node = np.zeros(len(points), dtype=np.int64)
    if tree:
        axis, value = (np.array(x) for x in zip(*tree))
        for _ in range((len(tree) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), axis[node]] > value[node])
    return node - len(tree)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else \
        np.zeros((0, 1))


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree; halves are cut by rank, so equal points split too."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= _LEAF:
            done.append(rows)
            continue
        part = points[rows]
        axis = np.argmax(part.max(axis=0) - part.min(axis=0))
        order = np.argpartition(part[:, axis], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search(ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, query_ids: np.ndarray,
           queries: np.ndarray, query_points: np.ndarray, known: np.ndarray, k: int, quantile: float
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, id, distance)`` of each query's best ``k`` in one block.

    ``known`` is a distance within which ``k`` others are known to lie, or infinity.
    """
    leaves = _leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    found = []
    for q, vector, point, limit in zip(query_ids, queries, query_points, known):
        gap = np.maximum(np.maximum(low - point, point - high), 0)
        gap = (gap * gap).sum(axis=1)
        order = np.argsort(gap, kind="stable")
        best_d, best_i = np.zeros(0), np.zeros(0, dtype=np.int64)
        at, step = 0, 1
        while at < len(order) and gap[order[at]] <= quantile * limit * limit:
            rows = np.concatenate([leaves[leaf] for leaf in order[at:at + step]])
            near = ((points[rows] - point) ** 2).sum(axis=1) <= quantile * limit * limit
            rows = rows[near & (ids[rows] != q)]
            distance = np.sqrt(((vectors[rows] - vector) ** 2).sum(axis=1))
            best_d, best_i = np.append(best_d, distance), np.append(best_i, ids[rows])
            best = np.lexsort((best_i, best_d))[:k]
            best_d, best_i = best_d[best], best_i[best]
            if len(best) == k:
                limit = min(limit, best_d[-1])
            at, step = at + step, 2 * step
        found.append((np.full(len(best_i), q), best_i, best_d))
    return tuple(np.concatenate(x) for x in zip(*found))


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    return table.column("vec_id").to_numpy(), _matrix(table.column("vector")), _matrix(table.column("point"))


def _table(found: tuple) -> pa.Table:
    return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                    ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, settings: Settings = Settings()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest others by Euclidean
    distance, nearest first, ties by the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on its rows.
    """
    spark = vectors.sparkSession
    session.checkpoint_dir(spark)
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("query"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["size"])
    weights = projection(lengths["size"], settings.dimensions)
    quantile = chi_square_quantile(settings.confidence, settings.dimensions)

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(settings.sample).toPandas()
    depth = min(max(lengths["count"] // settings.block_rows, 1), max(settings.sample // 16, 1)).bit_length()
    points = np.stack(sample["vector"].to_numpy()) @ weights
    tree = list(_split(points, np.arange(len(points)), depth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector")) @ weights if batch.num_rows else np.zeros((0, len(weights[0])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), _lists(points), batch.column("query"),
                 pa.array(cells_of(points, tree), pa.int32())], ["vec_id", "vector", "point", "query", "cell"])

    placed = rows.select("vec_id", "vector", "query").mapInArrow(place, _PLACED).checkpoint()
    # The cells are as many as the sample allows, so their boxes fit on the driver.
    extent = [f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max))
              for i in range(settings.dimensions)]
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), *extent).toPandas()
    blocks = -(-cells["rows"].to_numpy() // (2 * settings.block_rows))
    low, high = (cells[[f"{n}{i}" for i in range(settings.dimensions)]].to_numpy() for n in ("low", "high"))
    parts = F.create_map(*(F.lit(int(x)) for pair in zip(cells["cell"], blocks) for x in pair))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")]).cast("int"))

    def own_block(table: pa.Table) -> pa.Table:
        asked = table.filter(table.column("query"))
        if not asked.num_rows:
            return _table(((), (), ()))
        return _table(search(*_columns(table), *_columns(asked), np.full(asked.num_rows, np.inf), k, quantile))

    first = placed.groupBy("cell", "block").applyInArrow(own_block, _FOUND).checkpoint()
    known = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.max("score")).otherwise(float("inf")).alias("known"))
    asked = (placed.where("query").join(known, F.col("vec_id") == F.col("query_id"), "left")
             .select("vec_id", "vector", "point", F.coalesce("known", F.lit(float("inf"))).alias("known"),
                     F.col("cell").alias("home"), F.col("block").alias("home_block")))
    routed = "vec_id long, vector array<double>, point array<double>, known double, cell int, block int"

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the other blocks that the test does not rule out."""
        names, count = cells["cell"].to_numpy(), blocks
        for batch in batches:
            rows, to_cell, to_block = [], [], []
            home = zip(batch.column("home").to_pylist(), batch.column("home_block").to_pylist())
            points, known = _matrix(batch.column("point")), batch.column("known").to_numpy()
            for i, (point, limit, own) in enumerate(zip(points, known, home)):
                gap = np.maximum(np.maximum(low - point, point - high), 0)
                for c in np.flatnonzero((gap * gap).sum(axis=1) <= quantile * limit * limit):
                    for block in range(count[c]):
                        if (names[c], block) != own:
                            rows.append(i)
                            to_cell.append(names[c])
                            to_block.append(block)
            sent = batch.select(["vec_id", "vector", "point", "known"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*sent.columns, pa.array(to_cell, pa.int32()), pa.array(to_block, pa.int32())],
                ["vec_id", "vector", "point", "known", "cell", "block"])

    def other_block(there: pa.Table, asked: pa.Table) -> pa.Table:
        if not there.num_rows or not asked.num_rows:
            return _table(((), (), ()))
        return _table(search(*_columns(there), *_columns(asked), asked.column("known").to_numpy(), k, quantile))

    second = (placed.select("vec_id", "vector", "point", "cell", "block").groupBy("cell", "block")
              .cogroup(asked.mapInArrow(route, routed).groupBy("cell", "block")).applyInArrow(other_block, _FOUND))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (first.union(second).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
