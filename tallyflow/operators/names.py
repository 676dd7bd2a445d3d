"""Suggestions for extending the name-fix rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the even pieces of a text."""
    start, end = (F.floor(length * i / pieces).cast("int") for i in (number, number + 1))
    return start, end - start


def _own_pieces(name: Column, pieces: int) -> Column:
    found = []
    for i in range(pieces):
        start, size = _piece(F.length(name), i, pieces)
        found.append(F.struct(F.length(name).alias("length"), F.lit(i).alias("number"),
                              F.substring(name, start + 1, size).alias("text")))
    return F.array(*found)


def _pieces_of_near(name: Column, distance: int) -> Column:
    """What a text within this distance may have as one of its pieces that ``name`` holds unchanged."""
    found = []
    for longer in range(-distance, distance + 1):
        length = F.length(name) + longer
        for i in range(distance + 1):
            start, size = _piece(length, i, distance + 1)
            for shift in range(-distance, distance + 1):
                at = start + shift
                fits = (length >= 0) & (at >= 0) & (at + size <= F.length(name))
                found.append(F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("number"),
                                                   F.substring(name, at + 1, size).alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def suggest_fixes(records: DataFrame, abbrevs: DataFrame, max_distance: int = 2) -> DataFrame:
    """Nearest national name (Levenshtein on code points) for raw names that
    match none, when the nearest distance is 1..``max_distance``.

    Raw names are reduced to distinct values first.  Of a name cut into one piece more than
    ``max_distance``, one piece stands unchanged, and at most so far from its place, in every
    text within that distance.  Names are joined on such pieces, then compared, so any number
    of them will do.  Ties take the smallest name in code-point order.
    """
    national = abbrevs.select("region_name").where(F.col("region_name").isNotNull()).distinct()
    raw = (records.select(F.col("state_name").alias("raw_name"))
           .where(F.col("raw_name").isNotNull() & (F.col("raw_name") != ""))
           .distinct()
           .join(national, F.col("raw_name") == F.col("region_name"), "left_anti"))
    pieces = national.select("region_name", F.explode(_own_pieces(F.col("region_name"), max_distance + 1)).alias("piece"))
    asked = raw.select("raw_name", F.explode(_pieces_of_near(F.col("raw_name"), max_distance)).alias("piece"))
    distance = F.levenshtein("raw_name", "region_name", max_distance)
    near = asked.join(pieces, "piece").select("raw_name", distance.alias("d"), "region_name").where("d >= 1")
    best = near.groupBy("raw_name").agg(F.min(F.struct("d", "region_name")).alias("best"))
    return best.select("raw_name", F.col("best.region_name").alias("suggestion"), F.col("best.d").alias("distance"))
