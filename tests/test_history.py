import os

import pytest
from pyspark.sql import functions as F

from tallyflow import schemas, session
from tallyflow.functions.lenient import plain_count, plain_date
from tallyflow.plans import queries, replay


def landed(spark, rows):
    """Records of one region, made up for the test: (id, day, file, landing time, cases)."""
    full = [(i, "7", "Brenmoor", "0", "0", str(cases), day, "file", seq, 0, at) for i, day, seq, at, cases in rows]
    return spark.createDataFrame(full, "record_id long, state_code string, state_name string, cured string, "
                                 "death string, positive string, date_key string, source string, source_seq long, "
                                 "record_pos int, landed string").select(
        "*", F.to_timestamp("landed").alias("landed_at")).drop("landed")


def test_lenient_readers(spark):
    # Counts and dates made up for the test.
    counts = {"12_000": "12000", "１２": "12", "٣٤": "34", "𝟏𝟐": "12", "1__2": "1__2", "_1": "_1", "1,2": "1,2",
              "+5": "+5", "": ""}
    dates = {"2020-7-5": "2020-07-05", "28-07-2020": "2020-07-28", "2020-07-28": "2020-07-28", "8-7-2020": "8-7-2020",
             "2020-7-5\n": "2020-7-5\n"}
    for reader, cases in ((plain_count, counts), (plain_date, dates)):
        found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", reader(F.col("t"))).collect()
        assert dict(map(tuple, found)) == cases


def test_second_replay_adds_nothing_and_no_record_is_lost(spark, tables_root):
    records = spark.read.parquet(os.path.join(tables_root, "odd", "snapshot_records.parquet"))
    store = replay.load(spark, session.fresh_location(spark, "replay-test"), records)
    before = store.read("clean").count(), store.read("quarantine").select("record_id").distinct().count()
    added = replay.replay(spark, store, run=1).count()
    assert added > 0
    clean = store.read("clean")
    assert clean.count() == before[0] + added == clean.select("state_code", "date").distinct().count()
    assert store.read("quarantine").select("record_id").distinct().count() == before[1] - added
    assert replay.replay(spark, store, run=2).count() == 0
    assert store.read("clean").count() == before[0] + added
