"""Short-term forecasts of each region's daily new cases.

Method: a damped linear trend fitted to the region's recent daily rates.  Each
row's change is spread over the days since the region's previous report, so a
gap does not look like a spike.  Over the last ``window_days`` days before the
region's latest report, ``regr_slope`` and ``regr_intercept`` (built-in
aggregates, one pass, partial aggregation) fit rate against day number; the
level is the fitted rate on the latest day.  The forecast for ``h`` days ahead
is ``level + slope * (phi + phi^2 + ... + phi^h)``, floored at 0 - the damping
keeps a recent trend from running away over the horizon.  With fewer than two
points in the window the forecast is the window's mean rate; a region without any
rate, such as one with a single report, is expected to have no new cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_rates(enriched: DataFrame) -> DataFrame:
    """Per row after a region's first: change per elapsed day since the previous row."""
    w = Window.partitionBy("state_code").orderBy("date")
    prev = F.lag("date").over(w)
    rows = enriched.select("state_code", "date", "newly_active", prev.alias("prev_date"))
    return rows.where(F.col("prev_date").isNotNull() & F.col("newly_active").isNotNull()).select(
        "state_code", "date",
        (F.col("newly_active") / F.datediff("date", "prev_date")).alias("rate"))


def forecast_new_cases(enriched: DataFrame, horizon: int = 14, window_days: int = 28,
                       damping: float = 0.9) -> DataFrame:
    """``horizon`` rows per region: forecast day, steps ahead and expected new cases."""
    rates = daily_rates(enriched).withColumn("day", F.unix_date("date"))
    last = F.max("day").over(Window.partitionBy("state_code"))
    recent = rates.withColumn("last_day", last).where(F.col("day") > F.col("last_day") - window_days)
    fit = recent.groupBy("state_code").agg(
        F.max("last_day").alias("last_day"),
        F.regr_slope("rate", "day").alias("slope"),
        F.regr_intercept("rate", "day").alias("intercept"),
        F.avg("rate").alias("mean_rate"),
        F.count(F.lit(1)).alias("points"))
    regions = enriched.groupBy("state_code").agg(F.max(F.unix_date("date")).alias("_latest"))
    fit = regions.join(fit, "state_code", "left").withColumns({
        "last_day": F.coalesce("last_day", "_latest"), "mean_rate": F.coalesce("mean_rate", F.lit(0.0))})
    level = F.when(F.col("slope").isNotNull(),
                   F.col("intercept") + F.col("slope") * F.col("last_day")).otherwise(F.col("mean_rate"))
    slope = F.coalesce(F.col("slope"), F.lit(0.0))
    steps = fit.select("state_code", "last_day", level.alias("level"), slope.alias("trend"),
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    # phi + phi^2 + ... + phi^h
    damp = F.lit(damping) * (F.lit(1.0) - F.pow(F.lit(damping), F.col("horizon"))) / F.lit(1.0 - damping)
    expected = F.greatest(F.lit(0.0), F.col("level") + F.col("trend") * damp)
    return steps.select(
        "state_code",
        F.date_from_unix_date("last_day").alias("last_date"),
        F.date_from_unix_date(F.col("last_day") + F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        expected.alias("expected_new_cases"))
