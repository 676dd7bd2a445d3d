import math
import os

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import day_summaries, series
from tallyflow.plans import queries
from tallyflow.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_span_of_months_is_near_the_exact_answer(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    enriched = series.enrich(tables.region_counts(spark, tables_dir)).toPandas()
    enriched["span_month"] = [d.strftime("%Y-%m") for d in enriched["date"]]
    enriched = enriched.sort_values(["state_code", "date"])
    later = enriched[enriched.duplicated("state_code")].dropna(subset=["newly_active"])
    found = queries.region_sketches_any_period(spark, tables_dir).collect()
    months = sorted(enriched["span_month"].unique())
    assert {(r["from_month"], r["to_month"]) for r in found} >= {(m, months[-1]) for m in months}
    for row in found:
        def within(df):
            return df[(df["span_month"] >= row["from_month"]) & (df["span_month"] <= row["to_month"])]

        regions, rises = within(enriched)["state_code"].nunique(), within(later)["newly_active"]
        assert abs(row["approx_regions"] - regions) <= 0.05 * regions
        assert row["n"] == len(rises)
        for share, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            if not len(rises):
                assert value is None
                continue
            rank, room = math.ceil(share * len(rises)), max(1, 0.03 * len(rises))
            assert (rises < value).sum() + 1 - room <= rank <= (rises <= value).sum() + room
            assert value in set(rises)


def test_any_dates_are_answered_from_stored_summaries(spark, tmp_path):
    rows = spark.range(600).select((F.col("id") % 20).cast("int").alias("state_code"),
                                   F.date_add(F.lit("2021-01-20"), (F.col("id") / 20).cast("int")).alias("date"),
                                   F.lit(7).alias("newly_active"))
    day_summaries.summarize_days(rows).write.parquet(str(tmp_path / "days"))
    spans = spark.sql("SELECT date'2021-01-25' AS first, date'2021-02-03' AS last UNION ALL "
                      "SELECT date'2021-01-01', date'2021-01-20' UNION ALL SELECT date'2020-01-01', date'2020-01-20'")
    got = day_summaries.answer(spark.read.parquet(str(tmp_path / "days")), spans).orderBy("first").collect()
    assert [tuple(r)[2:] for r in got] == [(20.0, 0, None, None), (20.0, 200, 7, 7)]
