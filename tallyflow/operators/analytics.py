"""Statistical views of the per-region series.

Everything here is keyed by region code.  Per-region groups hold at most one
row per calendar day, so exact per-group statistics (medians, isotonic fits)
are cheap; cross-region counts reduce their rows to distinct ones before the
shuffle, so no distinct set is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.text import month_text, year_text
from tallyflow.operators import series


def approx_regions_per_month(counts: DataFrame) -> DataFrame:
    """Number of distinct regions reporting in each month.

    Exact: a sketch may be off by a whole region, which is much in a month with few. Each
    task reduces its rows to distinct regions first, so little is shuffled.
    """
    seen = counts.select(year_text("date").alias("year"), month_text("date").alias("month"), "state_code").distinct()
    return seen.groupBy("year", "month").agg(F.count("state_code").cast("double").alias("approx_regions"))


def approx_rise_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each region's daily rises (first row excluded).

    ``percentile_approx`` keeps a mergeable summary with rank error at most
    ``n / accuracy``.
    """
    rises = series.rises_after_first(enriched)
    agg = rises.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("newly_active", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("state_code", "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def robust_outliers(enriched: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each daily rise against its region's median and MAD.

    score = (x - median) / (1.4826 * MAD), null when MAD is 0; a rise is an
    outlier when |score| exceeds ``threshold``.  Both medians are exact window
    aggregates over one partitioning by region code.
    """
    rises = series.rises_after_first(enriched)
    w = Window.partitionBy("state_code")
    with_median = rises.withColumn("median", F.percentile("newly_active", 0.5).over(w))
    with_mad = with_median.withColumn(
        "mad", F.percentile(F.abs(F.col("newly_active") - F.col("median")), 0.5).over(w))
    score = F.when(F.col("mad") != 0,
                   (F.col("newly_active") - F.col("median")) / (F.lit(1.4826) * F.col("mad")))
    return with_mad.select(
        "state_code", "date", "newly_active", F.col("median").cast("double").alias("median"),
        F.col("mad").cast("double").alias("mad"), score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("outlier"))


def isotonic_fit(values: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit (pool adjacent violators), O(n)."""
    means: list[float] = []
    weights: list[int] = []
    for v in values.astype(float):
        means.append(v)
        weights.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            w = weights[-2] + weights[-1]
            m = (means[-2] * weights[-2] + means[-1] * weights[-1]) / w
            means[-2:] = [m]
            weights[-2:] = [w]
    return np.repeat(np.array(means), np.array(weights))


MONOTONE_SCHEMA = T.StructType([
    T.StructField("state_code", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("positive", T.IntegerType()), T.StructField("repaired", T.DoubleType())])


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    out = pdf[["state_code", "date", "positive"]].copy()
    out["repaired"] = isotonic_fit(pdf["positive"].to_numpy())
    return out


def monotone_repair(counts: DataFrame) -> DataFrame:
    """Each region's case series repaired into the closest non-decreasing series.

    The fit is sequential within a region, which Spark's built-in functions
    cannot express, so it runs as a grouped pandas function: Arrow carries each
    region's rows (at most one per day) to one call of an O(n) fit.
    """
    known = counts.where(F.col("positive").isNotNull()).select("state_code", "date", "positive")
    return known.groupBy("state_code").applyInPandas(_repair_group, schema=MONOTONE_SCHEMA)
