"""Which known region a record of an unknown one belongs to, told from its counters.

Cumulative counters move little from one report to the next. So a record whose region can't
be read fits those regions of its feed whose counters just before and just after enclose its
own. It is matched only if one region fits and no other open record of that day fits it too.

Early in a series very many regions have equal counters. Equal records, and regions with equal
bounds, are compared once and counted. Bounds are compared only where they reach into the same
cell of the case counts, whose width grows with the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("cured", "death", "positive")

#: Cells a unit of the logarithm: a cell spans 2% of a count.
CELLS = 50


def _cell(count: Column) -> Column:
    return (F.signum(count) * F.floor(F.log1p(F.abs(count.cast("double"))) * CELLS)).cast("int")


def enclosing_bounds(known: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``(feed, date)`` of ``days``, the regions that their feed reported before and after.

    ``low_*`` and ``high_*`` are the counters of the nearest reports around the day, the smaller first.
    """
    order = Window.partitionBy("feed", "state_code").orderBy("date")
    spans = known.select("feed", "state_code", "date", *MEASURES, F.lead("date").over(order).alias("_next"),
                         *[F.lead(m).over(order).alias(f"_{m}") for m in MEASURES])
    between = F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))
    spans = spans.where(F.datediff("_next", "date") > 1).withColumn("date", F.explode(between))
    return spans.join(days.select("feed", "date").distinct(), ["feed", "date"]).select(
        "feed", "date", "state_code", *[F.least(m, f"_{m}").alias(f"low_{m}") for m in MEASURES],
        *[F.greatest(m, f"_{m}").alias(f"high_{m}") for m in MEASURES])


def match_by_counters(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``record_id``, ``feed``, ``date``, ``fits`` (number of regions that fit) and the matched ``state_code``.

    ``unknown`` has ``record_id``, ``feed``, ``date`` and the counters; ``known`` has ``feed``,
    ``state_code``, ``date`` and the counters, one row each. Ambiguous records keep a null code,
    and so do records with a null counter or feed, which fit nothing.
    """
    bounds = [f"{side}_{m}" for side in ("low", "high") for m in MEASURES]
    shapes = unknown.groupBy("feed", "date", *MEASURES).agg(F.count(F.lit(1)).alias("_records"))
    regions = enclosing_bounds(known, unknown).groupBy("feed", "date", *bounds).agg(
        F.count(F.lit(1)).alias("_regions"), F.min("state_code").alias("state_code"))
    reach = F.explode(F.sequence(_cell(F.col("low_positive")), _cell(F.col("high_positive"))))
    pairs = shapes.withColumn("_cell", _cell(F.col("positive"))).join(
        regions.withColumn("_cell", reach), ["feed", "date", "_cell"])
    for m in MEASURES:
        pairs = pairs.where(F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")))
    fits = pairs.groupBy("feed", "date", *MEASURES).agg(
        F.sum("_regions").alias("fits"), F.min("state_code").alias("_code"))
    rivals = pairs.where("_regions = 1").groupBy("feed", "date", F.col("state_code").alias("_code")).agg(
        F.sum("_records").alias("_rivals"))
    found = unknown.join(fits, ["feed", "date", *MEASURES], "left").join(rivals, ["feed", "date", "_code"], "left")
    return found.select("record_id", "feed", "date", F.coalesce("fits", F.lit(0)).cast("long").alias("fits"),
                        F.when((F.col("fits") == 1) & (F.col("_rivals") == 1), F.col("_code")).alias("state_code"))
