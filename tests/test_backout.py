import datetime
import os

import pytest

from tallyflow import schemas, session
from tallyflow.operators import quality, series
from tallyflow.plans import backout, history_sql
from tallyflow.sources import tables
from tests.helpers import assert_same_rows, rows_of
from tests.test_plans import rows_read


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_without_bad_files_equal_those_of_the_other_files(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    records = tables.snapshot_records(spark, tables_dir)
    store = backout.load(spark, session.fresh_location(spark, "backout-test"), records)
    before = {t: store.current_folders(t) for t in ("clean", "enriched")}
    bad = backout.bad_files(records).cache()
    changes = backout.take_back(spark, store, records, bad, run=1)
    assert_same_rows(changes, tables_dir, history_sql.CHANGES_WITHOUT_BAD_FILES)
    assert not changes.isEmpty()

    others = quality.classify(records.join(bad, "source_seq", "left_anti"), order=backout.ORDER)
    clean = quality.clean_rows(others)
    assert rows_of(store.read("clean").select(clean.columns)) == rows_of(clean)
    longs = clean.withColumn("state_code", clean["state_code"].cast("long"))
    assert rows_of(store.read("enriched")) == rows_of(series.enrich(longs))
    touched = {r[0] for r in changes.selectExpr("date_format(date, 'yyyy-MM')").collect()}
    now = store.current_folders("clean")
    assert {m for m in now if now[m] != before["clean"][m]} == touched

    quarantine = store.read("quarantine")
    assert quarantine.where("reason = 'bad_file'").count() == changes.count()
    assert quarantine.count() + store.read("clean").count() == records.count()
    assert set(quarantine.columns) == set(schemas.QUARANTINE.fieldNames())

    assert backout.take_back(spark, store, records, bad, run=2).isEmpty()
    assert store.current_folders("clean") == now


def test_a_repair_reads_the_records_four_times(spark):
    """To load them, to judge the files, to find successors and to fetch the texts of moved records."""
    def record(number, seq, name="Dunvale", positive="2", day="2021-03-01"):
        return number, "5", name, "1", "0", positive, day, "s", seq, 0, datetime.datetime(2021, 3, 2)

    # Made-up records: half of file 1 is broken, and file 2 holds its region-day twice.
    rows = [record(1, 1), record(2, 1, positive=None), record(3, 2, positive="7"), record(3, 2, positive="7"),
            record(4, 3, name=None), record(5, 4, day="2021-04-01")]
    records = spark.createDataFrame(rows, schemas.SNAPSHOT_RECORDS)
    stores = []

    def repair(given):
        stores.append(backout.load(spark, session.fresh_location(spark, "backout-test"), given))
        return backout.take_back(spark, stores[0], given, backout.bad_files(given), run=1)

    assert rows_read(spark, records, repair) == 4 * len(rows)
    clean, quarantine = (stores[0].read(t) for t in ("clean", "quarantine"))
    assert sorted((r.record_id, r.positive) for r in clean.collect()) == [(3, 7), (5, 2)]
    assert sorted((r.record_id, r.reason) for r in quarantine.collect()) == [
        (1, "bad_file"), (2, "invalid_positive"), (3, "duplicate_key"), (4, "invalid_name")]
