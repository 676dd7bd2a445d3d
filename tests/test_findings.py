import datetime
import os
from pathlib import Path

import pytest

from tallyflow import schemas
from tallyflow.operators import findings, forecast, series
from tallyflow.plans import findings_sql, ingest, queries
from tallyflow.sources.snapshot_files import write_snapshot_files
from tests.helpers import assert_same_rows

CASES = [
    (queries.monthly_outcome_rates, findings_sql.MONTHLY_OUTCOME_RATES),
    (queries.region_counts_quality_dashboard, findings_sql.REGION_QUALITY_COUNTS),
    (queries.feed_revision_timeline, findings_sql.VALUES_PER_REVISION),
    (queries.listing_drift_report, findings_sql.FILES_GONE_BETWEEN_POLLS),
    (queries.refresh_change_report, findings_sql.CHANGES_BY_REFRESH),
]
COUNTS = "state_code long, date date, state string, cured int, death int, positive int"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_root, folder, query, sql):
    tables_dir = os.path.join(tables_root, folder)
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


def _counts(spark, changes):
    """One region with these daily changes, from 2022-01-01 on; made up for the test."""
    total, rows = 0, []
    for i, change in enumerate(changes):
        total += change
        rows.append((1, datetime.date(2022, 1, 1) + datetime.timedelta(days=i), "a", 0, 0, total))
    return series.enrich(spark.createDataFrame(rows, COUNTS))


def test_waves_of_a_region(spark):
    quiet, rise = [0] * 10, [10, 50, 100, 50, 10]
    rows = findings.waves(_counts(spark, [5000, *quiet, *rise, *quiet, *rise])).orderBy("wave").collect()
    assert [(r["start_date"].isoformat(), r["cases"], r["peak_week_cases"]) for r in rows] == \
        [("2022-01-13", 210, 220), ("2022-01-28", 210, 220)]
    assert rows[0]["end_date"] is not None and rows[1]["end_date"] is None


def test_a_region_with_one_report_has_a_forecast(spark):
    rows = forecast.forecast_new_cases(_counts(spark, [7])).collect()
    assert len(rows) == 14 and {r["expected_new_cases"] for r in rows} == {0.0}


def test_a_folder_of_snapshot_files_is_loaded(spark, tmp_path):
    def record(code, positive):
        return f'{{"state_code": "{code}", "state_name": "n{code}", "cured": 0, "death": 0, "positive": {positive}}}'

    files = [  # made up for the test
        (1, "f/2022-01-01T08.json", f"[{record(50, 1)}]"),
        (1, "f/2022-01-01T17.json", f"[{record(50, 2)}, {record(51, 3)}]"),
        (1, "f/28-07-2020.json", f"[{record(50, 4)}]"),
        (1, "f/2020-07-28.json", f"[{record(50, 5)}]"),
        (2, "a: b%/2022-01-01.json", f"[{record(50, 6)}, {record(52, 7)}]"),
        (2, "f/2022-01-02.json", "no json"),
    ]
    documents = spark.createDataFrame([(i, p, ((([t[:9], t[9:]],),))) for i, p, t in files],
                                      f"listing_id long, path string, payload {schemas.SNAPSHOT_ENVELOPES['payload'].dataType.simpleString()}")
    folder, clean, rejects = (str(tmp_path / n) for n in ("files", "clean", "rejects"))
    write_snapshot_files(documents, folder)
    # A folder for every file would make large trees slow to write and to list.
    assert sorted(os.listdir(folder)) == ["listing_id=1", "listing_id=2"]
    assert sum(f.is_file() for f in Path(folder, "listing_id=1").iterdir()) == 4
    abbrevs = spark.createDataFrame([], schemas.REGION_ABBREVS)
    rows = ingest.ingest_folder(spark, folder, abbrevs, clean, rejects).collect()
    assert sorted((r["state_code"], r["date"].isoformat(), r["positive"]) for r in rows) == [
        (50, "2020-07-28", 4), (50, "2022-01-01", 2), (51, "2022-01-01", 3), (52, "2022-01-01", 7)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(rejects).collect())
    assert reasons == ["duplicate_key", "invalid_date", "malformed_document"]
    with pytest.raises(ingest.EmptyManifestError):
        ingest.ingest_folder(spark, str(tmp_path / "nothing"), abbrevs, clean, rejects)
    assert spark.read.parquet(clean).count() == 4
