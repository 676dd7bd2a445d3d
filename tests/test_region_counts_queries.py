import os

import pytest

from tallyflow.plans import queries, queries_sql
from tests.helpers import assert_same_rows

CASES = [
    (queries.enrich_counts_table, queries_sql.ENRICHED_COUNTS),
    (queries.monthly_report, queries_sql.MONTHLY_TOTALS_AFTER_CUTOFF),
    (queries.report_preview, queries_sql.MONTHLY_REPORT_FIRST_20),
    (queries.yearly_state_totals, queries_sql.YEARLY_REGION_TOTALS),
    (queries.top_states_by_cases, queries_sql.TOP_TEN_REGIONS_BY_CASES),
    (queries.top_states_by_deaths, queries_sql.TOP_TEN_REGIONS_BY_DEATHS),
    (queries.top_states_by_recoveries, queries_sql.TOP_TEN_REGIONS_BY_RECOVERIES),
    (queries.year_over_year_rank_change, queries_sql.YEARLY_CASE_RANK_MOVES),
    (queries.region_monthly_totals, queries_sql.REGION_MONTHLY_TOTALS),
    (queries.daily_all_region_changes, queries_sql.DAILY_ALL_REGION_TOTALS),
    (queries.weekly_new_cases, queries_sql.WEEKLY_ALL_REGION_TOTALS),
    (queries.peak_day_per_region, queries_sql.PEAK_RISE_PER_REGION),
    (queries.region_latest_counters, queries_sql.LATEST_ROW_PER_REGION),
    (queries.counters_as_of_date, queries_sql.COUNTERS_AS_OF_2021_06_30),
    (queries.daily_calendar_fill, queries_sql.CALENDAR_FILLED_SERIES),
    (queries.rolling_7day_new_cases, queries_sql.ROLLING_SEVEN_DAY_CASES),
    (queries.negative_delta_audit, queries_sql.DOWNWARD_CORRECTIONS),
    (queries.reporting_gap_audit, queries_sql.REPORTING_GAPS),
    (queries.counter_consistency_audit, queries_sql.IMPOSSIBLE_COUNTERS),
    (queries.region_name_variants, queries_sql.CODES_WITH_SEVERAL_NAMES),
    (queries.first_report_per_region, queries_sql.FIRST_ROW_PER_REGION),
    (queries.year_end_counters, queries_sql.YEAR_END_ROWS),
    (queries.enriched_consistency_check, queries_sql.DELTA_SUM_CONSISTENCY),
    (queries.doubling_time_per_region, queries_sql.CASE_DOUBLING_TIMES),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_root, folder, query, sql):
    tables_dir = os.path.join(tables_root, folder)
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)
