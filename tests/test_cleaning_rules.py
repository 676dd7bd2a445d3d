"""Cleaning rules on small hand-made records (all rows are made up for the test)."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.operators import quality

D = "2021-03-01"

# (state_code, state_name, cured, death, positive, date_key, source_seq, record_pos, expected)
ROWS = [
    ("03", "Brenmoor***", "4", "1", "10", D, 1, 0, ("clean", 3, "Brenmoor")),
    ("3", "Brenmoor", "5", "1", "11", D, 1, 1, ("duplicate_key",)),
    ("02", "Corvalle Hils", "1", "0", "2", D, 1, 2, ("clean", 2, "Corvalle Hills")),
    ("21", "Old Tarrow", "1", "0", "2", D, 1, 3, ("clean", 21, "Tarrow")),
    ("21", "Old Tarrow*", "1", "0", "3", "2021-03-02", 1, 4, ("clean", 21, "Old Tarrow")),
    ("25", "East Fenmark", "1", "0", "2", D, 1, 5, ("clean", 26, "Fenmark Union")),
    ("26", "West Fenmark", "3", "0", "7", D, 1, 6, ("duplicate_key",)),
    ("29", "Karovssa", "n/a", "0", "2", D, 1, 7, ("invalid_cured",)),
    ("29", "Karovssa", " 1 ", "+0", "007", D, 1, 8, ("clean", 29, "Karvossa")),
    ("36", "Telmarsh", "1", "0", "-1", D, 1, 9, ("clean", 36, "Tellmarsh")),
    ("00", "", "9", "9", "99", D, 1, 10, ("sentinel_code",)),
    ("0", "Unassigned", "0", "0", "-1", D, 1, 11, ("clean", 0, "Unassigned")),
    ("35", "Nicosa Isles", "1", "0", "2", "2022-01-12", 1, 12, ("clean", 35, "Nicosa Isles")),
    ("35", "Andovar Plains*", "1", "0", "2", "2022-01-12", 1, 13, ("duplicate_key",)),
    ("35", "Andovar Plains", "1", "0", "2", "2022-01-12", 1, 14, ("clean", 28, "Andovar Plains")),
    ("35", "Andovar Plains", "1", "0", "2", "2022-01-13", 1, 15, ("clean", 35, "Andovar Plains")),
    ("30", "Greymont", "1", "0", "2", "12-03-2021", 1, 16, ("invalid_date",)),
    ("30", "Greymont", "1", "0", "2", "2021-3-5", 1, 17, ("invalid_date",)),
    ("30", "Greymont", "1", "0", "2", "2021-02-30", 1, 18, ("invalid_date",)),
    ("xx", "Greymont", "1", "0", "2", D, 1, 19, ("invalid_state_code",)),
    ("30", "Greymont", "1", "0", "1,234", D, 1, 20, ("invalid_positive",)),
    ("30", "Greymont", "1", None, "2", D, 1, 21, ("invalid_death",)),
    ("30", "", "1", "0", "2", D, 1, 22, ("invalid_name",)),
    ("30", None, "1", "0", "2", D, 1, 23, ("invalid_name",)),
    ("30", "G" * 256, "1", "0", "2", D, 1, 24, ("invalid_name",)),
    ("31", "Lindisle", "12.0", "0", "2", D, 1, 25, ("invalid_cured",)),
    ("31", "Lindisle", "12_000", "0", "2", D, 1, 26, ("invalid_cured",)),
    ("31", "Lindisle", "１２", "0", "2", D, 1, 27, ("invalid_cured",)),
    ("31", "Lindisle", "2147483648", "0", "2", D, 1, 28, ("invalid_cured",)),
    ("31", "Lindisle", "-2147483648", "0", "2", D, 1, 29, ("clean", 31, "Lindisle")),
    ("31", "Lindisle", "\t1", "0", "2", D, 1, 30, ("invalid_cured",)),
    ("01022", "Na*me*", "1", "0", "2", D, 1, 31, ("duplicate_key",)),
    ("1022", "Name", "1", "0", "2", D, 0, 99, ("clean", 1022, "Name")),
    ("33", "TAMSFORD", "1", "0", "2", D, 1, 33, ("clean", 33, "TAMSFORD")),
    ("34", "Wexley", "1\n", "0", "2", D, 1, 34, ("invalid_cured",)),
    ("34", "Wexley", "1", "0", "2", D + "\n", 1, 35, ("invalid_date",)),
]


def _records(spark):
    data = [(i, c, n, cu, de, po, dk, "https://feeds.example.test/f/x.json", seq, pos,
             datetime.datetime(2021, 3, 2))
            for i, (c, n, cu, de, po, dk, seq, pos, _) in enumerate(ROWS)]
    return spark.createDataFrame(data, schemas.SNAPSHOT_RECORDS)


@pytest.fixture
def classified(spark):
    return {r.record_id: r for r in quality.classify(_records(spark).repartition(3)).collect()}


def test_each_record_gets_its_outcome(classified):
    for i, row in enumerate(ROWS):
        expected = row[-1]
        got = classified[i]
        assert got.outcome == expected[0], (i, row, got.outcome)
        if expected[0] == "clean":
            assert (got.fixed_code, got.fixed_name) == expected[1:], (i, row)


def test_duplicates_point_at_the_kept_record(classified):
    assert classified[1].kept_record_id == 0
    assert classified[6].kept_record_id == 5
    # The earlier file (sequence 0) wins the zero-padded collision.
    assert classified[31].kept_record_id == 32
    assert classified[31].fixed_code == classified[32].fixed_code == 1022


def test_exact_copies_keep_one(spark):
    # Made-up record landed three times.
    row = (7, "5", "Dunvale", "1", "0", "2", D, "s", 1, 0, datetime.datetime(2021, 3, 2))
    df = spark.createDataFrame([row, row, row], schemas.SNAPSHOT_RECORDS)
    outcomes = sorted(r.outcome for r in quality.classify(df).collect())
    assert outcomes == ["clean", "duplicate_key", "duplicate_key"]


def test_clean_plus_rejects_is_the_input(spark, tables_root):
    import os
    from tallyflow.sources import tables
    recs = tables.snapshot_records(spark, os.path.join(tables_root, "odd"))
    classified = quality.classify(recs)
    clean = quality.clean_rows(classified)
    rejects = quality.rejected_rows(classified)
    assert clean.count() + rejects.count() == recs.count()
    assert clean.groupBy("state_code", "date").count().where("count > 1").count() == 0
    again = quality.clean_rows(quality.classify(recs.repartition(7, "source"))).exceptAll(clean)
    assert again.count() == 0
    assert rejects.where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("marked", [quality.MARKED_RECORDS, 0])
def test_sinks_get_what_classify_decides_without_shuffling_records(spark, monkeypatch, marked):
    monkeypatch.setattr(quality, "MARKED_RECORDS", marked)
    given = _records(spark)
    records = given.union(given.where("record_id < 5"))  # some exact copies
    classified = quality.classify(records).cache()
    clean, rejected = quality.clean_and_rejected(records)
    assert sorted(clean.collect()) == sorted(
        quality.clean_rows(classified).select(*clean.columns).collect())
    order = ["record_pos", "reason"]
    assert rejected.orderBy(order).collect() == quality.rejected_rows(classified).orderBy(order).collect()
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert ("SortMergeJoin" not in plan) or marked == 0


def test_sinks_store_only_columns_that_they_hold(spark):
    _, rejected = quality.clean_and_rejected(_records(spark))
    ruled = {os.path.dirname(f) for f in rejected.inputFiles() if "ruled-records" in f}
    columns = spark.read.parquet(*ruled).columns
    assert "source" in columns and "landed_at" not in columns


def test_clean_rows_are_found_without_shuffling_records(spark):
    clean = quality.clean_rows(quality.classify(_records(spark)))
    assert "hashpartitioning" not in clean._jdf.queryExecution().executedPlan().toString()


def test_only_winners_with_duplicates_meet_them(spark):
    found = quality.classify(_records(spark)).where("outcome = 'duplicate_key'")
    marked = quality._with_outcome(_records(spark), quality.NATIONAL, ("source_seq", "record_pos"))
    kept = {r.kept_record_id for r in found.collect()}
    assert {r.record_id for r in marked.where("_copied").collect()} == kept


def test_sent_bits_are_limited_by_their_own_size(spark, monkeypatch):
    # Three tasks number their records far apart, so few records need three rows of bits.
    records = _records(spark).repartition(3)
    monkeypatch.setattr(quality, "MARKED_RECORDS", 2 * quality.BUCKET_RECORDS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        outcomes = quality.classify(records, carry=None)
        assert "BroadcastHashJoin" not in outcomes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.record_id: r.outcome for r in outcomes.collect()} == {i: row[-1][0] for i, row in enumerate(ROWS)}
