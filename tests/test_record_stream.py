"""The stream that cleans raw records, batch by batch (all rows are made up for the test)."""

import datetime

from tallyflow import schemas
from tallyflow.operators import quality
from tallyflow.streaming import records
from tests.helpers import rows_of

LANDED = datetime.datetime(2021, 3, 2)


def record(number, code="5", name="Dunvale", day="2021-03-01", seq=1, positive="2"):
    return number, code, name, "1", "0", positive, day, "s", seq, 0, LANDED


def test_batches_with_nulls_copies_and_late_files_match_one_run(spark, tmp_path, monkeypatch):
    stored, names = records._session.stored, []
    monkeypatch.setattr(records._session, "stored", lambda df, name: names.append(name) or stored(df, name))
    batches = [
        [record(1, seq=3), record(1, seq=3), record(2, code=None), record(3, name=None), record(4, day="1-3-2021")],
        [record(5, seq=1, positive="9"), record(6, positive=None), record(7, day="2021-04-01"), record(8, name="")],
        [],
    ]
    store = records.records_store(spark, str(tmp_path))
    for number, rows in enumerate(batches):
        records.apply_records_batch(spark, store, spark.createDataFrame(rows, schemas.SNAPSHOT_RECORDS), number)
    assert "ruled-records" in names and "classified-records" not in names

    classified = quality.classify(spark.createDataFrame(sum(batches, []), schemas.SNAPSHOT_RECORDS))
    assert rows_of(records.clean_table(store)) == rows_of(quality.clean_rows(classified))
    assert rows_of(records.quarantine_table(store)) == rows_of(quality.rejected_rows(classified))
    assert {(r.date.month, r.positive) for r in records.clean_table(store).collect()} == {(3, 9), (4, 2)}
