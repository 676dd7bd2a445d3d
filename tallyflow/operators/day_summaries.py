"""Small summaries of each day that can be merged to answer for any span of dates.

A day's summary holds a sketch of the regions that reported (HyperLogLog, standard error 0.8%)
and one of their daily rises in cases (KLL, rank error below 1%). Both have a bounded size,
however many regions report. Once stored, they answer for any span without the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators import series

REGION_BITS = 14
RISE_DETAIL = 400


def summarize_days(enriched: DataFrame) -> DataFrame:
    """``date``, ``regions`` and ``rises``: one summary per day. A region's first row has no rise."""
    number = F.row_number().over(series.by_region())
    rows = enriched.select("date", "state_code", F.when(number > 1, F.col("newly_active")).cast("long").alias("rise"))
    return rows.groupBy("date").agg(F.hll_sketch_agg("state_code", REGION_BITS).alias("regions"),
                                    F.kll_sketch_agg_bigint("rise", RISE_DETAIL).alias("rises"))


def _merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.hll_union_agg("regions").alias("regions"),
                                        F.kll_merge_agg_bigint("rises").alias("rises"))


def by_month(summaries: DataFrame) -> DataFrame:
    """Summaries of whole months, dated on their first days."""
    return _merged(summaries, F.trunc("date", "month").alias("date"))


def month_spans(summaries: DataFrame) -> DataFrame:
    """Every ``(first, last)`` pair of months between the first and the last summary."""
    ends = summaries.agg(F.trunc(F.min("date"), "month").alias("a"), F.trunc(F.max("date"), "month").alias("b"))
    month = F.expr("interval 1 month")
    return ends.select(F.explode(F.sequence("a", "b", month)).alias("first"), "b").select(
        "first", F.explode(F.sequence("first", "b", month)).alias("last"))


def answer(summaries: DataFrame, spans: DataFrame, months: bool = False) -> DataFrame:
    """Regions, number of rises and their median and 90th percentile for each ``(first, last)`` of ``spans``.

    Both dates belong to the span. With ``months``, summaries and spans are those of whole
    months. Spans without any summary have no row.
    """
    step = F.expr("interval 1 month" if months else "interval 1 day")
    dates = spans.select("first", "last", F.explode(F.sequence("first", "last", step)).alias("date"))
    whole = _merged(dates.join(summaries, "date"), "first", "last").withColumn(
        "n", F.kll_sketch_get_n_bigint("rises"))

    def quantile(share: float):
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("rises", F.lit(share))).cast("int")

    return whole.select("first", "last", F.hll_sketch_estimate("regions").cast("double").alias("approx_regions"),
                        "n", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
