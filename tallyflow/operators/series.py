"""Per-region operators over a panel of cumulative counters.

The panel has at most one row per ``(state_code, date)``, so every window here
is partitioned by the region code and holds at most one row per calendar day:
its size is bounded by the length of the calendar, not by the data volume, and
the data grows by adding regions, which spread over tasks by hash.
All operators keep to built-in expressions inside one shuffle by region code;
several of them can share that partitioning when chained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import month_text, year_text

#: cumulative column -> change column
DELTA_COLUMNS = (("positive", "newly_active"), ("cured", "newly_cured"), ("death", "newly_death"))

ENRICHED_COLUMNS = ("state_code", "date", "state", "cured", "death", "positive",
                    "newly_active", "newly_cured", "newly_death", "year", "month")


def by_region(key: str = "state_code", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def cumulative_to_delta(df: DataFrame, key: str = "state_code", order: str = "date",
                        measures=DELTA_COLUMNS) -> DataFrame:
    """Add, per measure, its change since the region's previous row.

    The previous row is the nearest earlier date of the same key, whatever the
    gap; a region's first row subtracts 0, so its change is the whole count.  A
    null on either side, or a change beyond the counter's type, gives a null change.  All measures share one window
    specification, so the plan has a single sort and a single Window node.
    """
    w = by_region(key, order)
    out = [F.col(c) for c in df.columns]
    for source, target in measures:
        out.append(F.try_subtract(source, F.lag(source, 1, 0).over(w)).alias(target))
    return df.select(*out)


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year`` (four digits) and ``month`` (two digits) as text."""
    return df.withColumn("year", year_text(date_col)).withColumn("month", month_text(date_col))


def enrich(counts: DataFrame) -> DataFrame:
    """Enriched table: the counts, their day-over-day changes, year and month."""
    return with_calendar(cumulative_to_delta(counts)).select(*ENRICHED_COLUMNS)


def after_cutoff(df: DataFrame, cutoff: str, date_col: str = "date") -> DataFrame:
    """Keep rows dated strictly after the cutoff (applied after the deltas)."""
    return df.where(F.col(date_col) > F.lit(cutoff).cast("date"))


def negative_deltas(enriched: DataFrame) -> DataFrame:
    """Rows whose counters went down since the region's previous row."""
    w = by_region()
    prev = F.lag("date").over(w)
    marked = enriched.select("state_code", "date", prev.alias("prev_date"),
                             "newly_active", "newly_cured", "newly_death")
    down = (F.col("newly_active") < 0) | (F.col("newly_cured") < 0) | (F.col("newly_death") < 0)
    return marked.where(F.col("prev_date").isNotNull() & F.coalesce(down, F.lit(False)))


def reporting_gaps(counts: DataFrame) -> DataFrame:
    """Stretches of missing days between consecutive reports of a region."""
    nxt = F.lead("date").over(by_region())
    pairs = counts.select("state_code", "date", nxt.alias("next_date"))
    gaps = pairs.where(F.datediff("next_date", "date") > 1)
    return gaps.select(
        "state_code",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("int").alias("missing_days"))


def calendar_fill(counts: DataFrame) -> DataFrame:
    """One row per region and calendar day from its first to its last report.

    Each reported row is expanded over the days up to (not including) the
    region's next report, so missing days carry the last reported counters,
    nulls included.  The expansion is local to each row: no join, no second
    shuffle, and a region's output grows only with its own calendar span.
    """
    nxt = F.lead("date").over(by_region())
    spans = counts.select("state_code", "date", "state", "cured", "death", "positive",
                          F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("last_day"))
    days = F.sequence(F.col("date"), F.col("last_day"), F.expr("INTERVAL 1 DAY"))
    exploded = spans.select("state_code", F.col("date").alias("reported"), "state", "cured",
                            "death", "positive", F.explode(days).alias("day"))
    return exploded.select(
        "state_code", F.col("day").alias("date"), "state", "cured", "death", "positive",
        (F.col("day") != F.col("reported")).alias("filled"))


def rolling_sum(enriched: DataFrame, days: int = 7, value: str = "newly_active") -> DataFrame:
    """Trailing total over the last ``days`` calendar days (not rows)."""
    w = (Window.partitionBy("state_code").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-(days - 1), 0))
    return enriched.select(
        "state_code", "date",
        F.sum(value).over(w).cast("long").alias("new_7d"),
        F.count(F.lit(1)).over(w).alias("rows_7d"))


def latest_row(counts: DataFrame) -> DataFrame:
    """Each region's row with its latest date, plus its number of rows."""
    agg = counts.groupBy("state_code").agg(
        F.max_by(F.struct("date", "state", "cured", "death", "positive"), "date").alias("r"),
        F.count(F.lit(1)).alias("days"))
    return agg.select("state_code", "r.date", "r.state", "r.cured", "r.death", "r.positive", "days")


def first_row(counts: DataFrame) -> DataFrame:
    """Each region's earliest row, the onset of its series."""
    agg = counts.groupBy("state_code").agg(
        F.min_by(F.struct("date", "state", "cured", "death", "positive"), "date").alias("r"))
    return agg.select("state_code", F.col("r.date").alias("first_date"), "r.state", "r.cured",
                      "r.death", "r.positive")


def as_of(counts: DataFrame, as_of_date: str) -> DataFrame:
    """Each region's last row dated on or before ``as_of_date``."""
    day = F.lit(as_of_date).cast("date")
    known = counts.where(F.col("date") <= day)
    agg = known.groupBy("state_code").agg(
        F.max_by(F.struct("date", "state", "cured", "death", "positive"), "date").alias("r"))
    return agg.select(
        "state_code", day.alias("as_of"), F.col("r.date").alias("date"), "r.state", "r.cured",
        "r.death", "r.positive", F.datediff(day, F.col("r.date")).cast("int").alias("staleness_days"))


def year_end_rows(counts: DataFrame) -> DataFrame:
    """Each region's last row of every calendar year it reported in."""
    keyed = counts.withColumn("year", year_text("date"))
    agg = keyed.groupBy("state_code", "year").agg(
        F.max_by(F.struct("date", "state", "cured", "death", "positive"), "date").alias("r"))
    return agg.select("state_code", "year", F.col("r.date").alias("last_date"), "r.state",
                      "r.cured", "r.death", "r.positive")


def peak_day(enriched: DataFrame) -> DataFrame:
    """Each region's largest single-day rise, excluding its first row.

    Ties take the earliest date.
    """
    w = by_region()
    marked = enriched.select("state_code", "date", "newly_active",
                             F.row_number().over(w).alias("_n"))
    rises = marked.where((F.col("_n") > 1) & F.col("newly_active").isNotNull())
    best = rises.groupBy("state_code").agg(
        F.min_by(F.struct("date", "newly_active"),
                 F.struct(-F.col("newly_active").cast("long"), F.col("date"))).alias("b"))
    return best.select("state_code", F.col("b.date").alias("peak_date"),
                       F.col("b.newly_active").alias("peak_active"))


def rises_after_first(enriched: DataFrame) -> DataFrame:
    """Non-null daily rises in cases, each region's first row excluded."""
    w = by_region()
    marked = enriched.select("state_code", "date", "newly_active",
                             F.row_number().over(w).alias("_n"))
    return marked.where((F.col("_n") > 1) & F.col("newly_active").isNotNull()).drop("_n")


def counter_issue() -> Column:
    """The first reason why a row's counters cannot be right, or null."""
    c, d, p = F.col("cured"), F.col("death"), F.col("positive")
    return (F.when(c.isNull() | d.isNull() | p.isNull(), F.lit("null_counter"))
            .when((c < 0) | (d < 0) | (p < 0), F.lit("negative_counter"))
            .when(c.cast("long") + d.cast("long") > p.cast("long"), F.lit("exceeds_positive")))


def counter_issues(counts: DataFrame) -> DataFrame:
    """Rows whose counters cannot be right, with the first issue found."""
    return (counts.select("state_code", "date", "cured", "death", "positive", counter_issue().alias("issue"))
            .where(F.col("issue").isNotNull()))


def name_variants(counts: DataFrame) -> DataFrame:
    """(code, name) pairs of codes published under two or more distinct names."""
    named = counts.where(F.col("state").isNotNull())
    per_name = named.groupBy("state_code", "state").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy("state_code")
    return (per_name.withColumn("_names", F.count(F.lit(1)).over(w))
            .where(F.col("_names") >= 2).drop("_names"))


def consistency(enriched: DataFrame) -> DataFrame:
    """Per region: do the daily changes add up to the last cumulative count?"""
    agg = enriched.groupBy("state_code").agg(
        F.max_by(F.struct("date", "positive"), "date").alias("last"),
        F.sum("newly_active").cast("long").alias("sum_active"),
        F.count(F.when(F.col("newly_active") < 0, 1)).alias("decreases"))
    last_positive = F.col("last.positive")
    return agg.select(
        "state_code", F.col("last.date").alias("last_date"), last_positive.alias("last_positive"),
        "sum_active",
        F.coalesce(F.col("sum_active") == last_positive.cast("long"), F.lit(False)).alias("consistent"),
        "decreases")


def doubling_time(counts: DataFrame) -> DataFrame:
    """Days since each region's case count was at most half of its latest count."""
    known = counts.where(F.col("positive").isNotNull()).select("state_code", "date", "positive")
    w = Window.partitionBy("state_code")
    latest = F.max_by(F.struct("date", "positive"), "date").over(w)
    marked = known.withColumn("_l", latest)
    d, p = F.col("_l.date"), F.col("_l.positive")
    half = F.when((F.col("date") < d) & (F.col("positive").cast("long") * 2 <= p.cast("long")),
                  F.col("date"))
    agg = marked.where(p > 0).groupBy("state_code").agg(
        F.first(d).alias("latest_date"), F.first(p).alias("latest_positive"),
        F.max(half).alias("half_date"))
    return agg.select("state_code", "latest_date", "latest_positive", "half_date",
                      F.datediff("latest_date", "half_date").cast("int").alias("doubling_days"))
