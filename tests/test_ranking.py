import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow.operators.ranking import dense_rank_desc


@pytest.mark.parametrize("buckets", [1, 2, 7, 32])
def test_bucketed_dense_rank_equals_window_rank(spark, buckets):
    rng = random.Random(3)
    rows = [(g, rng.choice([None] + list(range(-5, 40))), i)
            for g in ("a", "b", "c") for i in range(rng.randint(1, 300))]
    rows += [("d", 7, i) for i in range(50)]  # one value repeated many times
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = dense_rank_desc(df, "g", "v", buckets=buckets)
    want = df.withColumn("rank", F.when(F.col("v").isNotNull(), F.dense_rank().over(
        Window.partitionBy("g", F.col("v").isNull()).orderBy(F.col("v").desc()))).cast("int"))
    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)

    assert sorted(map(tuple, got.select("g", "v", "id", "rank").collect()), key=key) == sorted(
        map(tuple, want.collect()), key=key)
