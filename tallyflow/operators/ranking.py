"""Dense ranking that does not gather a whole ranking group in one task.

``Window.partitionBy(group).orderBy(value)`` sends every row of a group to one
task; with few groups (years, say) and many rows per group that task does all
the work.  Here the distinct values of each group are cut into buckets at their
approximate quantiles (a mergeable aggregate), each bucket is ranked on its
own, and each bucket's ranks are shifted by the number of distinct values in
the buckets before it.  Equal values always fall in the same bucket, so the
result is the exact dense rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, group: str, value: str, rank_col: str = "rank",
                    buckets: int = 1, accuracy: int = 10_000) -> DataFrame:
    """Add the dense rank of ``value`` within ``group``, largest first.

    Rows with a null value get a null rank.  One bucket is a plain window, which reads
    its input once; ask for more when a group has too many rows for one task.
    """
    if buckets <= 1:
        order = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
        return df.withColumn(rank_col, F.when(F.col(value).isNotNull(), F.dense_rank().over(order)).cast("int"))
    values = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy(group).agg(F.percentile_approx(value, cuts, accuracy).alias("_bounds"))
    bucketed = values.join(bounds, on=group).select(
        group, value, F.size(F.filter("_bounds", lambda b: b > F.col(value))).alias("_bucket"))
    local_w = Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc())
    local = bucketed.withColumn("_local", F.row_number().over(local_w))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = local.join(offsets.select(group, "_bucket", "_offset"),
                        on=[group, "_bucket"]).select(
        group, value, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col))
    return df.join(ranked, on=[group, value], how="left")
