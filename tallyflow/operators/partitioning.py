"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_thin_input(df: DataFrame, key: str, minimum: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``key`` over ``minimum`` partitions when its scan
    has fewer.

    A table stored as one large row group is read by a single task, which then
    does all of a CPU-heavy per-row stage (text parsing, JSON decoding) alone.
    Large inputs have many row groups and are returned unchanged, so the extra
    shuffle is only paid where it buys parallelism.  ``key`` should be unique
    per row (a row id or a fetch id): hash partitioning on it needs no sort,
    unlike a round-robin repartition, and places rows the same way when a task
    is recomputed.  ``minimum`` defaults to the session's default parallelism.
    """
    session = df.sparkSession
    try:
        target = minimum or session.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target, key) if current < max(2, target // 2) else df
