"""Physical plan checks: the plans Spark picks for the main operators."""

import os

import pytest

from tallyflow.operators import decode, quality, reports, series
from tallyflow.plans import queries
from tallyflow.sources import tables
from tests.helpers import rows_of


@pytest.fixture
def sf(tables_root):
    return os.path.join(tables_root, "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_deltas_use_one_window(spark, sf):
    plan = optimized_of(series.enrich(tables.region_counts(spark, sf)))
    assert plan.count("Window [") == 1
    assert plan.count("lag(") == 3


def test_rankings_limit_before_the_shuffle(spark, sf):
    enriched = series.enrich(tables.region_counts(spark, sf))
    for df in (reports.top_states_by_cases(enriched), reports.all_rankings(enriched)):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan
        assert "Partial" in plan


def test_monthly_report_prunes_columns(spark, sf):
    plan = plan_of(queries.monthly_report(spark, sf))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "state#" not in scan.split("ReadSchema")[0].split("[")[1]
    assert "ReadSchema: struct<state_code:bigint,date:date,cured:int,death:int,positive:int>" in plan


def test_as_of_filter_reaches_the_scan(spark, sf):
    plan = plan_of(queries.counters_as_of_date(spark, sf))
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2021-06-30)]" in plan


def test_no_python_in_the_cleaning_plan(spark, sf):
    records = tables.snapshot_records(spark, sf)
    for df in (quality.apply_row_rules(records), quality.classify(records)):
        plan = plan_of(df)
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert marker not in plan


def test_legacy_lookup_is_broadcast(spark, sf):
    files, formatted = queries._formatted(spark, sf)
    plan = plan_of(decode.legacy_records(formatted, tables.region_abbrevs(spark, sf)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_yearly_totals_sum_all_measures_in_one_aggregate(spark, sf):
    plan = plan_of(reports.yearly_state_totals(series.enrich(tables.region_counts(spark, sf))))
    assert plan.count("HashAggregate") == 2  # partial and final


@pytest.mark.parametrize("query", [queries.duplicate_key_conflicts, queries.state_code_collisions,
                                   queries.reject_reason_summary, queries.reject_rate_by_source])
def test_summaries_of_raw_records_need_no_join(spark, sf, query):
    assert "Join" not in plan_of(query(spark, sf))


def rows_read(spark, table, job) -> int:
    """How many rows of the table a job reads, each as often as it reads it."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    job(table.mapInPandas(counted, table.schema)).collect()
    return read.value


@pytest.mark.parametrize("rows_per_task", [7, 1_000_000])
def test_rank_moves_read_their_table_once(spark, sf, rows_per_task):
    counts = tables.region_counts(spark, sf)
    read = rows_read(spark, counts, lambda df: reports.year_over_year_rank_change(
        series.enrich(df), rows_per_task=rows_per_task))
    assert read == counts.count()


def test_a_year_is_ranked_alike_by_any_number_of_tasks(spark, sf):
    enriched = series.enrich(tables.region_counts(spark, sf))
    one, many = (rows_of(reports.year_over_year_rank_change(enriched, rows_per_task=n)) for n in (1_000_000, 7))
    assert one == many


def test_classification_reads_its_input_once(spark, sf):
    records = tables.snapshot_records(spark, sf)
    assert rows_read(spark, records, quality.classify) == records.count()


def test_spread_touches_only_thin_inputs(spark):
    from pyspark.sql import functions as F

    from tallyflow.operators.partitioning import spread_thin_input
    wide = spark.range(0, 1000, numPartitions=8).withColumn("k", F.col("id"))
    assert spread_thin_input(wide, "k", minimum=8) is wide
    thin = spark.range(0, 1000, numPartitions=1).withColumn("k", F.col("id"))
    spread = spread_thin_input(thin, "k", minimum=8)
    assert spread.rdd.getNumPartitions() == 8
    placed = spread.withColumn("p", F.spark_partition_id())
    first = sorted(map(tuple, placed.collect()))
    assert first == sorted(map(tuple, placed.collect()))  # same placement when recomputed


def test_classified_records_are_read_by_column(spark, sf):
    clean = quality.clean_rows(quality.classify(tables.snapshot_records(spark, sf)))
    scans = [line for line in plan_of(clean).splitlines() if "FileScan parquet" in line]
    assert scans and not any("source#" in line or "landed_at#" in line for line in scans)


def test_outcomes_alone_need_one_scan_and_no_shuffle(spark, sf):
    records = tables.snapshot_records(spark, sf)
    records = records.union(records.where("record_pos < 5"))  # some copies
    alone = quality.classify(records, carry=None)
    plan = plan_of(alone.select("record_id", "outcome"))
    assert plan.count("ruled-records") == 1 and "hashpartitioning" not in plan
    columns = ["record_id", "outcome", "fixed_code", "fixed_name", "date"]
    assert rows_of(alone.select(columns)) == rows_of(quality.classify(records).select(columns))
