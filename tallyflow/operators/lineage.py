"""Regions over time, told from the small areas that they consist of.

An area keeps its borders and belongs to one region at a time, from the day of an assignment
to the day of its next. Where areas pass between regions, regions are merged, split, redrawn or
renamed. Knowing this, counters of regions that no longer compare can be added up into units
that do.

Sizes of regions are running sums of the areas that come and go, added up per day first, so a
region of very many areas is no hot spot and no step looks at all days of an area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.graph import connected_components

MEASURES = ("cured", "death", "positive")


def _moves(areas: DataFrame, place: F.Column) -> DataFrame:
    """``(area_id, day, old, new)``: each assignment that gives an area another place than
    before, or its first (then ``old`` is null). Repeated rows don't matter."""
    order = Window.partitionBy("area_id").orderBy("day")
    placed = areas.select("area_id", F.col("valid_from").alias("day"), place.alias("new")).distinct()
    return placed.withColumn("old", F.lag("new").over(order)).where("old is null or old != new")


def _sizes(moves: DataFrame) -> DataFrame:
    """``(place, day, came, went, before)`` for each day on which a place gains or loses areas."""
    events = moves.select(F.col("new").alias("place"), "day", F.lit(1).alias("came"), F.lit(0).alias("went")).union(
        moves.where("old is not null").select("old", "day", F.lit(0), F.lit(1)))
    daily = events.groupBy("place", "day").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    earlier = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumn("before", F.coalesce(F.sum(F.col("came") - F.col("went")).over(earlier), F.lit(0)))


def merge_history(areas: DataFrame) -> DataFrame:
    """One row per link between a region of the day before and one of the day, for each group
    of regions that changed on it.

    A region is a code with a name. ``kind`` tells what happened to the group: ``merged``
    (several regions became one), ``split``, ``redrawn`` (several became several), ``renamed``
    (same code) or ``recoded``. ``areas`` counts the areas behind the link; those that stay in
    a region of the group link it to itself. Areas without a region the day before play no part.
    """
    moves = _moves(areas, F.struct(F.col("state_code").alias("code"), F.col("state").alias("name"))).checkpoint()
    moved = moves.where("old is not null").groupBy("day", "old", "new").agg(F.count(F.lit(1)).alias("areas"))
    involved = moved.select("day", F.col("old").alias("place")).union(moved.select("day", "new")).distinct()
    stayed = _sizes(moves).join(involved, ["place", "day"]).where("before > went").select(
        "day", F.col("place").alias("old"), F.col("place").alias("new"), (F.col("before") - F.col("went")).alias("areas"))

    def node(side: str) -> F.Column:
        return F.concat_ws(" ", "day", F.col(side)["code"].cast("string"), F.col(side)["name"])

    links = moved.union(stayed).withColumns({"a": node("old"), "b": node("new")}).checkpoint()
    groups = connected_components(links, "a", "b")
    grouped = links.join(groups, F.col("a") == F.col("node"))
    sides = grouped.groupBy("component").agg(F.countDistinct("old").alias("n_old"), F.countDistinct("new").alias("n_new"))
    kind = (F.when((F.col("n_old") > 1) & (F.col("n_new") > 1), "redrawn").when(F.col("n_old") > 1, "merged")
            .when(F.col("n_new") > 1, "split").when(F.col("old.code") == F.col("new.code"), "renamed")
            .otherwise("recoded"))
    return grouped.join(sides, "component").select(
        F.col("day").alias("change_date"), kind.alias("kind"), F.col("old.code").alias("old_code"),
        F.col("old.name").alias("old_state"), F.col("new.code").alias("new_code"), F.col("new.name").alias("new_state"),
        F.col("areas").cast("long").alias("areas"))


def _as_of(rows: DataFrame, key: str, facts: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with the latest facts of their key on or before their ``date``."""
    both = rows.withColumn("fact", F.lit(None).cast(facts.select(F.struct(*names)).schema[0].dataType)).unionByName(
        facts.select(key, F.col("day").alias("date"), F.struct(*names).alias("fact")), allowMissingColumns=True)
    # Facts of a day hold for its rows.
    order = Window.partitionBy(key).orderBy("date", F.col("fact").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("known", F.last("fact", ignorenulls=True).over(order))
    return known.where("fact is null and known is not null").select(*rows.columns, "known.*")


def comparable_series(areas: DataFrame, counts: DataFrame) -> DataFrame:
    """Daily counters of units that stay the same while regions are merged, split or recoded.

    All codes that an area has belonged to are one unit, also through a chain; its
    ``unit_id`` is the lowest. On each day its counters are the sums over the codes that have
    areas then, of the latest values reported since ``changed_on``, the last day on which an
    area of the unit changed its code. A sum is null until each of these codes has reported.

    Sums are kept up by what each report adds to its code's last one, so no code's days are
    filled up.
    """
    moves = _moves(areas, F.col("state_code")).checkpoint()
    codes = moves.select(F.col("new").alias("state_code")).distinct()
    linked = connected_components(moves.where("old is not null"), "old", "new")
    units = codes.join(linked, F.col("state_code") == F.col("node"), "left").select(
        "state_code", F.coalesce("component", "state_code").alias("unit_id")).checkpoint()

    after = F.col("before") + F.col("came") - F.col("went")
    sizes = _sizes(moves).select(F.col("place").alias("state_code"), "day", after.alias("size"),
                                 ((after > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("more")).checkpoint()
    # Days on which a unit changed, and how many codes it has from then on.
    so_far = Window.partitionBy("unit_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    changes = sizes.join(units, "state_code").groupBy("unit_id", "day").agg(F.sum("more").alias("more")).select(
        "unit_id", "day", F.col("day").alias("changed_on"), F.sum("more").over(so_far).alias("codes"))

    reported = _as_of(counts.select("state_code", "date", *MEASURES), "state_code", sizes, ["size"]).where("size > 0")
    reported = reported.join(units, "state_code").checkpoint()
    days = _as_of(reported.select("unit_id", "date").distinct(), "unit_id", changes, ["changed_on", "codes"])
    rows = reported.join(days, ["unit_id", "date"])
    earlier = Window.partitionBy("state_code", "changed_on").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.select("*", *[F.last(m, ignorenulls=True).over(earlier).alias(f"last_{m}") for m in MEASURES])
    added = steps.groupBy("unit_id", "changed_on", "date", "codes").agg(
        *[F.sum(F.col(m).cast("long") - F.coalesce(f"last_{m}", F.lit(0))).alias(m) for m in MEASURES],
        *[F.count(F.when(F.col(f"last_{m}").isNull(), F.col(m))).alias(f"new_{m}") for m in MEASURES])
    total = Window.partitionBy("unit_id", "changed_on").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("unit_id", "date", "changed_on", *[
        F.when(F.sum(f"new_{m}").over(total) == F.col("codes"), F.sum(m).over(total)).alias(m) for m in MEASURES])
