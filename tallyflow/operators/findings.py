"""Findings that compare a table with an earlier or another state of itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import feed_of_source
from tallyflow.operators import quality, series
from tallyflow.presets import NATIONAL, Rules

VALUES = ("state", "cured", "death", "positive")


def refresh_changes(loaded: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every region-day that replacing ``loaded`` by ``fresh`` adds, removes or changes."""
    key = ["state_code", "date"]
    old = loaded.select(F.col("state_code").cast("long").alias("state_code"), "date", F.struct(*VALUES).alias("old"))
    new = fresh.select(F.col("state_code").cast("long").alias("state_code"), "date", F.struct(*VALUES).alias("new"))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*key, change.alias("change"),
                    *(F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in VALUES for side in ("old", "new"))))


def listing_drift(polls: DataFrame) -> DataFrame:
    """Files that one usable poll of a feed's directory lists and the next one does not."""
    items = F.col("payload.tree.items")
    paths = F.array_distinct(F.filter(F.transform(items, lambda i: i["path"]), lambda p: p.isNotNull()))
    usable = (polls.where((F.col("http_status") == 200) & items.isNotNull()).dropDuplicates(["poll_id"])
              .select("feed_id", "poll_id", "polled_at", paths.alias("paths")))
    order = Window.partitionBy("feed_id").orderBy("polled_at", "poll_id")
    following = F.lead(F.struct("poll_id", "polled_at", "paths")).over(order)
    pairs = usable.withColumn("next", following).where(F.col("next").isNotNull())
    return pairs.select("feed_id", F.explode(F.array_except("paths", "next.paths")).alias("path"),
                        F.col("poll_id").alias("last_poll_id"), F.col("polled_at").alias("last_seen_at"),
                        F.col("next.poll_id").alias("next_poll_id"), F.col("next.polled_at").alias("gone_at"))


def revision_timeline(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Values of region-days that several files of a feed published, in file order."""
    key = ["feed", "state_code", "date"]
    first = (quality.valid_rows(records, rules)
             .select(feed_of_source("source").alias("feed"), F.col("fixed_code").alias("state_code"), "date",
                     "source_seq", "record_pos", "record_id", "cured_value", "death_value", "positive_value")
             .groupBy(*key, "source_seq")
             .agg(F.min_by(F.struct("cured_value", "death_value", "positive_value"),
                           F.struct("record_pos", "record_id")).alias("v")))
    order = Window.partitionBy(*key).orderBy("source_seq")
    positive = F.col("v.positive_value").cast("long")
    return (first.select(*key, F.row_number().over(order).alias("revision"), "source_seq",
                         F.col("v.cured_value").alias("cured"), F.col("v.death_value").alias("death"),
                         F.col("v.positive_value").alias("positive"),
                         (positive - F.lag(positive).over(order)).alias("positive_change"),
                         F.count(F.lit(1)).over(Window.partitionBy(*key)).alias("_files"))
            .where("_files > 1").drop("_files"))


def region_dashboard(enriched: DataFrame) -> DataFrame:
    """Gap days, downward corrections, names and impossible counters of every region."""
    before = F.lag("date").over(series.by_region())
    rows = enriched.select("*", before.alias("_before"), series.counter_issue().alias("_issue"))
    down = (F.col("newly_active") < 0) | (F.col("newly_cured") < 0) | (F.col("newly_death") < 0)
    return rows.groupBy("state_code").agg(
        F.sum(F.coalesce(F.datediff("date", "_before") - 1, F.lit(0)).cast("long")).alias("gap_days"),
        F.count(F.when(F.col("_before").isNotNull() & down, 1)).alias("corrections"),
        F.size(F.collect_set("state")).cast("long").alias("names"),
        F.count("_issue").alias("bad_counter_rows"))


def outcome_rates(enriched: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Monthly recovery and death rates per region, and over all regions (null code)."""
    sums = {"new_positive": "newly_active", "new_cured": "newly_cured", "new_death": "newly_death"}
    by_region = (series.after_cutoff(enriched, rules.report_cutoff).groupBy("state_code", "year", "month")
                 .agg(*(F.sum(F.col(c).cast("long")).alias(n) for n, c in sums.items())))
    # Each region's month counts for itself and for all regions together.
    both = by_region.select("year", "month", *sums, F.inline(F.array(
        F.struct("state_code", F.lit(False).alias("_all")),
        F.struct(F.lit(None).cast("long").alias("state_code"), F.lit(True).alias("_all")))))
    total = both.groupBy("state_code", "year", "month", "_all").agg(*(F.sum(n).alias(n) for n in sums))
    cases = F.when(F.col("new_positive") > 0, F.col("new_positive"))
    return total.select("state_code", "year", "month", *sums, (F.col("new_cured") / cases).alias("recovery_rate"),
                        (F.col("new_death") / cases).alias("death_rate"))


def waves(enriched: DataFrame, share: float = 0.25) -> DataFrame:
    """Each region's waves of new cases.

    A wave is a run of reports whose trailing seven-day total is at least ``share`` of the
    region's highest.  A region's first report, which brings its whole count so far, is
    left out.  ``end_date`` is null while the region's latest report is part of the wave.
    """
    region = Window.partitionBy("state_code")
    rises = series.rises_after_first(enriched)
    week = region.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    rows = rises.withColumn("week", F.sum(F.col("newly_active").cast("long")).over(week))
    rows = rows.withColumn("high", (F.col("week") > 0) & (F.col("week") >= share * F.max("week").over(region)))
    by_date = region.orderBy("date")
    begins = F.col("high") & ~F.coalesce(F.lag("high").over(by_date), F.lit(False))
    rows = rows.withColumn("begins", begins.cast("int")).select(
        "*", F.sum("begins").over(by_date).cast("int").alias("wave"), F.max("date").over(region).alias("last"))
    return (rows.where("high").groupBy("state_code", "wave")
            .agg(F.min("date").alias("start_date"),
                 F.max_by("date", F.struct("week", -F.unix_date("date"))).alias("peak_date"),
                 F.when(F.max("date") < F.first("last"), F.max("date")).alias("end_date"),
                 F.sum(F.col("newly_active").cast("long")).alias("cases"), F.max("week").alias("peak_week_cases")))
