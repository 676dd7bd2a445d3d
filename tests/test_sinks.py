import os
import uuid

import pytest
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.operators import series
from tallyflow.plans import queries, queries_sql
from tallyflow.sources import catalog, tables
from tallyflow.sources.csv_export import export_csv, read_csv_text
from tallyflow.sources.parquet_sink import publish_partitioned, read_partitioned
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture
def sf(tables_root):
    return os.path.join(tables_root, "sf0.001")


def test_publish_replaces_earlier_output(spark, sf, tmp_path):
    location = str(tmp_path / "published")
    counts = tables.region_counts(spark, sf)
    # Stale rows made up for the test: they must not survive the next publish.
    stale = series.enrich(counts).withColumn("positive", F.lit(-7))
    publish_partitioned(stale.limit(50), location)
    publish_partitioned(series.enrich(counts), location)
    back = read_partitioned(spark, location, schemas.ENRICHED)
    assert_same_rows(back, sf, queries_sql.ENRICHED_COUNTS)
    folders = {p.name for p in (tmp_path / "published").iterdir() if p.is_dir()}
    assert all(f.startswith("year=") for f in folders)
    months = {m.name for y in (tmp_path / "published").iterdir() if y.is_dir() for m in y.iterdir()}
    assert "month=08" in months
    files = [f for f in (tmp_path / "published").rglob("*.parquet")]
    assert files and all(".snappy." in f.name for f in files)


def test_each_row_sits_in_its_own_month_folder(spark, sf, tmp_path):
    location = str(tmp_path / "published")
    publish_partitioned(series.enrich(tables.region_counts(spark, sf)), location)
    df = spark.read.parquet(location).select(
        F.input_file_name().alias("f"), F.date_format("date", "yyyy").alias("y"),
        F.date_format("date", "MM").alias("m"))
    bad = df.where(~F.col("f").contains(F.concat(F.lit("year="), "y", F.lit("/month="), "m")))
    assert bad.count() == 0


@pytest.mark.parametrize("query,sql", [
    (queries.ranking_reports, queries_sql.RANKINGS_BY_MEASURE),
    (queries.report_csv_export, queries_sql.MONTHLY_REPORT_AS_TEXT),
    (queries.partitioned_table_publish, queries_sql.ENRICHED_COUNTS),
    (queries.external_table_register, queries_sql.ENRICHED_COUNTS),
])
def test_round_trips(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sf, sql)


def test_csv_export_reads_back_as_text(spark, sf):
    got = rows_of(queries.report_csv_export(spark, sf))
    want = [tuple(None if v is None else str(v) for v in r)
            for r in rows_of(queries.monthly_report(spark, sf))]
    assert got == sorted(want, key=lambda r: tuple((x is None, x or "") for x in r))


def test_ranking_reports_union_of_three_rankings(spark, sf):
    got = queries.ranking_reports(spark, sf)
    for label, q, col in [("positive", queries.top_states_by_cases, "total_positive"),
                          ("death", queries.top_states_by_deaths, "total_death"),
                          ("recovered", queries.top_states_by_recoveries, "total_recoverd")]:
        part = got.where(F.col("measure") == label).drop("measure")
        want = q(spark, sf).withColumnRenamed(col, "total")
        assert rows_of(part) == rows_of(want)


def test_ranking_exports_read_back_as_the_same_rows(spark, sf, tmp_path):
    from tallyflow.plans import report
    location = str(tmp_path / "enriched")
    publish_partitioned(series.enrich(tables.region_counts(spark, sf)), location)
    exports = str(tmp_path / "exports")
    rankings = report.ranking_reports(spark, location, "tallyflow_test", "enriched_export", exports)
    cols = ["year", "state", "state_code", "total", "rank"]
    for label in ("positive", "death", "recovered"):
        back = read_csv_text(spark, os.path.join(exports, label), cols)
        typed = back.select("year", "state", F.col("state_code").cast("long"),
                            F.col("total").cast("long"), F.col("rank").cast("int"))
        want = rankings.where(F.col("measure") == label).select(*cols)
        assert rows_of(typed) == rows_of(want)


def test_csv_cells_read_back_exactly(spark, tmp_path):
    cells = [" padded ", "", None, "two\nlines", 'a "quoted" word', "comma, here", "\\", "end\\"]
    table = spark.createDataFrame(list(enumerate(cells)), "n int, cell string")
    export_csv(table, str(tmp_path / "csv"))
    back = read_csv_text(spark, str(tmp_path / "csv"), table.columns)
    assert {int(r["n"]): r["cell"] for r in back.collect()} == dict(enumerate(cells))


def test_publish_replaces_everything_in_sessions_set_to_dynamic_overwrite(spark, sf, tmp_path):
    enriched = series.enrich(tables.region_counts(spark, sf))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish_partitioned(enriched, str(tmp_path))
        publish_partitioned(enriched.where("year = '2021'"), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {r["year"] for r in read_partitioned(spark, str(tmp_path), schemas.ENRICHED).select("year").distinct().collect()} == {"2021"}


def test_a_table_over_other_files_is_not_read(spark, sf, tmp_path):
    enriched = series.enrich(tables.region_counts(spark, sf))
    table = f"moved_{uuid.uuid4().hex[:8]}"
    for name in ("one", "two"):
        publish_partitioned(enriched, str(tmp_path / name))
    args = ("tallyflow_test", table, schemas.ENRICHED_DDL)
    first = catalog.register_and_recover(spark, *args, str(tmp_path / "one"))
    assert catalog.register_and_recover(spark, *args, str(tmp_path / "one")).count() == first.count()
    with pytest.raises(catalog.OtherLocationError):
        catalog.register_and_recover(spark, *args, str(tmp_path / "two"))
