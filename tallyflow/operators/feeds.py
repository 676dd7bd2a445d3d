"""Data-quality reports per publishing feed and per landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.fixes import fixed_code, is_sentinel_code
from tallyflow.functions.parsing import parse_date_key, strict_int
from tallyflow.functions.text import feed_of_source, month_of_key
from tallyflow.operators import quality
from tallyflow.operators.partitioning import spread_thin_input
from tallyflow.operators.quality import validate_types
from tallyflow.presets import NATIONAL, Rules


def outcome_summary(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Records per feed, month of the date key and outcome.

    Each key has one clean record, its first valid one; the feed's and month's other
    valid records are duplicates, so counts suffice and no record meets its winner.
    """
    feed, month = feed_of_source("source").alias("feed"), month_of_key("date_key")
    ruled = quality.apply_row_rules(spread_thin_input(records, "record_id"), rules)
    month = F.when(F.coalesce("reason", F.lit("")) != "invalid_date", month).alias("month")
    outcome = F.coalesce("reason", F.lit("duplicate_key")).alias("outcome")
    every = ruled.select(feed, month, outcome, F.lit(1).alias("n"))
    first = quality.winners(records, ("source", "date_key"), rules).select(
        feed, month_of_key("date_key").alias("month"))
    moved = first.select("feed", "month", F.inline(F.array(
        F.struct(F.lit("clean").alias("outcome"), F.lit(1).alias("n")),
        F.struct(F.lit("duplicate_key").alias("outcome"), F.lit(-1).alias("n")))))
    return (every.union(moved).groupBy("feed", "month", "outcome").agg(F.sum("n").alias("records"))
            .where("records > 0"))


def file_reject_rates(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Per landed file: records, clean records and rejected records."""
    every = records.select("source_seq", "source", "date_key", F.lit(0).alias("clean"))
    first = quality.winners(records, ("source_seq", "source", "date_key"), rules).withColumn("clean", F.lit(1))
    agg = every.union(first).groupBy("source_seq").agg(
        F.first("source").alias("source"), F.first("date_key").alias("date_key"),
        F.count(F.when(F.col("clean") == 0, 1)).alias("records"), F.sum("clean").alias("clean"))
    return agg.select("source_seq", "source", "date_key", "records", "clean",
                      (F.col("records") - F.col("clean")).alias("rejected"))


def late_arrivals(records: DataFrame) -> DataFrame:
    """How many days after the day they describe files landed, per feed and month.

    A file's lag is counted from its date's midnight UTC to its earliest landing,
    in whole days rounded down.  Files are reduced to one row each with a
    partial aggregate before they are grouped by feed and month.
    """
    day = parse_date_key(F.col("date_key"))
    files = (records.where(day.isNotNull())
             .groupBy("source_seq")
             .agg(F.first("source").alias("source"), F.first("date_key").alias("date_key"),
                  F.min("landed_at").alias("landed_at")))
    lag = F.floor((F.unix_seconds(F.col("landed_at")) -
                   F.unix_date(parse_date_key(F.col("date_key"))).cast("long") * 86400) / 86400)
    per_file = files.select(feed_of_source("source").alias("feed"),
                            month_of_key("date_key").alias("month"), lag.cast("int").alias("lag"))
    return per_file.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("lag") >= 2, 1)).alias("late_files"),
        F.max("lag").alias("max_lag_days"))


def intraday_revisions(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Region-days published in two or more files of one feed, and whether the
    case count changed between them."""
    ok = validate_types(records).isNull() & ~is_sentinel_code("state_code", rules)
    rows = records.where(ok).select(
        feed_of_source("source").alias("feed"),
        fixed_code("state_code", "state_name", "date_key", rules).alias("state_code"),
        parse_date_key(F.col("date_key")).alias("date"),
        "source_seq", strict_int("positive").alias("positive"))
    agg = rows.groupBy("feed", "state_code", "date").agg(
        F.countDistinct("source_seq").alias("files"),
        (F.min("positive") != F.max("positive")).alias("changed"))
    return agg.where(F.col("files") >= 2)


def approx_distinct_names(records: DataFrame) -> DataFrame:
    """Number of distinct raw names per feed.

    Exact: a sketch is off by more than it should be for some of many small feeds. Each
    task reduces its rows to distinct names first, so little is shuffled.
    """
    named = records.select(feed_of_source("source").alias("feed"), "state_name").distinct()
    return named.groupBy("feed").agg(F.count("state_name").cast("double").alias("approx_names"))
