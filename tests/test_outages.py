import datetime
import os

import pytest

from tallyflow.plans import findings_sql
from tallyflow.sources import tables
from tallyflow.streaming import outages
from tests.helpers import assert_same_rows


def test_sessions_end_after_two_silent_days(spark):
    start = datetime.datetime(2021, 1, 1)
    hours = [0, 0, 48, 96.001, 100, 400]
    rows = [("f", start + datetime.timedelta(hours=h), i) for i, h in enumerate(hours)] + [("g", start, 1)]
    got = outages.sessions(spark.createDataFrame(rows, outages.LANDINGS)).orderBy("feed", "session_start").collect()
    assert [(r["feed"], r["files"], r["resumed_at"] is None) for r in got] == [
        ("f", 3, False), ("f", 2, False), ("f", 1, True), ("g", 1, True)]
    assert got[0]["resumed_at"] == got[1]["session_start"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_stream_that_stops_and_starts_again_finds_the_same_sessions(spark, tables_root, tmp_path, folder):
    tables_dir = os.path.join(tables_root, folder)
    records = tables.snapshot_records(spark, tables_dir)
    middle = records.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    source, location, checkpoint = (str(tmp_path / n) for n in ("source", "landings", "checkpoint"))
    records.where(records["landed_at"] <= middle).write.parquet(source)
    outages.run_outage_stream(spark, source, location, checkpoint)
    records.where(records["landed_at"] > middle).write.mode("append").parquet(source)
    assert_same_rows(outages.run_outage_stream(spark, source, location, checkpoint), tables_dir,
                     findings_sql.FEED_SESSIONS)
