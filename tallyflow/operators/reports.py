"""Aggregate reports over the enriched table: monthly, weekly and daily totals
and the yearly per-region rankings.

Totals are plain ``groupBy`` sums, planned as a partial (map-side) aggregate and
a final aggregate, so few distinct groups (years, months) never concentrate the
input rows in one task.  Rankings keep dense ranks 1..N per year; Spark plans
the rank filter as a partial ``WindowGroupLimit`` before the shuffle, so only
the leading groups of each map partition travel to the per-year window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import session as _session
from tallyflow.functions.text import week_start
from tallyflow.operators import series
from tallyflow.operators.ranking import dense_rank_desc
from tallyflow.presets import NATIONAL, Rules


def _sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast("long"))


def monthly_totals(enriched: DataFrame) -> DataFrame:
    """Sum of the three changes over all regions per year and month."""
    return enriched.groupBy("year", "month").agg(
        _sum("newly_active").alias("monthly_active"),
        _sum("newly_death").alias("monthly_death"),
        _sum("newly_cured").alias("monthly_cured"))


def monthly_report(enriched: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Monthly totals after the cutoff, ordered by year and month.

    The cutoff filters rows after the changes were computed, so a region's first
    day after the cutoff still subtracts its last day before it.
    """
    kept = series.after_cutoff(enriched, rules.report_cutoff)
    return (monthly_totals(kept)
            .select("year", "month", "monthly_active", "monthly_death", "monthly_cured")
            .orderBy("year", "month"))


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of an ordered report (Spark's ``show`` default)."""
    return report.limit(n)


def region_monthly_totals(enriched: DataFrame) -> DataFrame:
    """Per region, year and month: number of rows and the sums of the changes."""
    return enriched.groupBy("state_code", "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        _sum("newly_active").alias("monthly_active"),
        _sum("newly_cured").alias("monthly_cured"),
        _sum("newly_death").alias("monthly_death"))


def daily_totals(enriched: DataFrame) -> DataFrame:
    """Per reporting day: number of regions and the sums of the changes."""
    return enriched.groupBy("date").agg(
        F.count(F.lit(1)).alias("regions"),
        _sum("newly_active").alias("new_positive"),
        _sum("newly_cured").alias("new_cured"),
        _sum("newly_death").alias("new_death"))


def weekly_totals(enriched: DataFrame) -> DataFrame:
    """Per ISO week (keyed by its Monday): distinct regions and summed changes."""
    keyed = enriched.withColumn("week_start", week_start("date"))
    return keyed.groupBy("week_start").agg(
        F.countDistinct("state_code").alias("regions"),
        _sum("newly_active").alias("new_positive"),
        _sum("newly_cured").alias("new_cured"),
        _sum("newly_death").alias("new_death"))


def yearly_state_totals(enriched: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Per year, region name and code: summed new cases, deaths and recoveries.

    Two spellings of one code, or a null name, give separate groups.  All three
    measures are summed in one pass.
    """
    return enriched.groupBy("year", "state", "state_code").agg(
        _sum("newly_active").alias("total_positive"),
        _sum("newly_death").alias("total_death"),
        _sum("newly_cured").alias(rules.recovered_total_name))


def dense_rank_top(totals: DataFrame, total_col: str, n: int, partition: str = "year") -> DataFrame:
    """Dense rank by ``total_col`` descending (nulls last) and keep ranks 1..n.

    Equal totals share a rank, so ties can give more than ``n`` rows; no
    tie-breaker is added and no row cap is applied.
    """
    w = Window.partitionBy(partition).orderBy(F.col(total_col).desc_nulls_last())
    ranked = totals.withColumn("rank", F.dense_rank().over(w))
    return ranked.where(F.col("rank") <= n)


#: measure label -> yearly total column
def measures(rules: Rules = NATIONAL) -> tuple[tuple[str, str], ...]:
    return (("positive", "total_positive"), ("death", "total_death"),
            ("recovered", rules.recovered_total_name))


def top_states(enriched: DataFrame, total_col: str, rules: Rules = NATIONAL) -> DataFrame:
    """Yearly top-N regions by one yearly total."""
    totals = yearly_state_totals(enriched, rules).select("year", "state", "state_code", total_col)
    return dense_rank_top(totals, total_col, rules.top_n).select(
        "year", "state", "state_code", total_col, F.col("rank").cast("int").alias("rank"))


def top_states_by_cases(enriched: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    return top_states(enriched, "total_positive", rules)


def top_states_by_deaths(enriched: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    return top_states(enriched, "total_death", rules)


def top_states_by_recoveries(enriched: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    return top_states(enriched, rules.recovered_total_name, rules)


def all_rankings(enriched: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """The three yearly rankings in one long table keyed by ``measure``.

    One pass: the three yearly totals are summed in a single aggregate, turned
    into one row per (group, measure), and ranked by one window partitioned by
    measure and year (with its partial ``WindowGroupLimit``), so the input is
    scanned and windowed once, not once per ranking.
    """
    totals = yearly_state_totals(enriched, rules)
    long = totals.select("year", "state", "state_code", F.explode(F.array(*[
        F.struct(F.lit(label).alias("measure"), F.col(col).alias("total"))
        for label, col in measures(rules)])).alias("m"))
    long = long.select("m.measure", "year", "state", "state_code", "m.total")
    w = Window.partitionBy("measure", "year").orderBy(F.col("total").desc_nulls_last())
    ranked = long.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= rules.top_n)


def year_over_year_rank_change(enriched: DataFrame, rules: Rules = NATIONAL,
                               rows_per_task: int = 1_000_000) -> DataFrame:
    """Each group's dense case rank per year and its move since the previous year.

    The yearly totals are checkpointed, so the table is read once however they are ranked: by as
    many tasks a year as their number asks for.  The previous year's rank is a ``lag`` over the
    group's own few yearly rows, not a self-join.
    """
    _session.checkpoint_dir(enriched.sparkSession)
    totals = yearly_state_totals(enriched, rules).where(F.col("total_positive").isNotNull()).select(
        "year", "state", "state_code", "total_positive").checkpoint()
    largest = totals.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    ranked = dense_rank_desc(totals, "year", "total_positive", buckets=-(-largest // rows_per_task))
    w = Window.partitionBy("state", "state_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rank = F.when(prev_year.cast("int") == F.col("year").cast("int") - 1,
                       F.lag("rank").over(w))
    out = ranked.select("year", "state", "state_code", "rank", prev_rank.alias("prev_rank"))
    return out.withColumn("change", F.col("prev_rank") - F.col("rank"))
