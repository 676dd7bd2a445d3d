import os

import pytest

from tallyflow.plans import queries, records_sql
from tests.helpers import assert_same_rows, rows_of

CASES = [
    (queries.classify_raw_records, records_sql.RECORD_OUTCOMES),
    (queries.clean_raw_records, records_sql.CLEAN_TABLE),
    (queries.reject_quarantine, records_sql.REJECTED_RECORDS),
    (queries.reject_log_append, records_sql.REJECTED_RECORDS_TWO_RUNS),
    (queries.validate_types, records_sql.TYPE_CHECK_REASONS),
    (queries.reject_sentinel_code, records_sql.SENTINEL_CODE_RECORDS),
    (queries.code_corrections, records_sql.CODE_FIXES),
    (queries.name_corrections, records_sql.NAME_FIXES),
    (queries.primary_key_dedup, records_sql.DUPLICATES_WITH_KEPT_RECORD),
    (queries.duplicate_key_conflicts, records_sql.CONFLICTING_KEY_VALUES),
    (queries.state_code_collisions, records_sql.CODE_TEXT_COLLISIONS),
    (queries.reject_reason_summary, records_sql.OUTCOMES_PER_FEED_MONTH),
    (queries.reject_rate_by_source, records_sql.FILE_REJECT_RATES),
    (queries.late_arrival_report, records_sql.LATE_FILES_PER_FEED_MONTH),
    (queries.intraday_revision_report, records_sql.INTRADAY_REVISIONS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_root, folder, query, sql):
    tables_dir = os.path.join(tables_root, folder)
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_names_within_bound(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    from tests.helpers import sql_rows
    got = dict(rows_of(queries.approx_distinct_names_per_feed(spark, tables_dir)))
    want = dict(sql_rows(tables_dir, records_sql.DISTINCT_NAMES_PER_FEED))
    assert got.keys() == want.keys()
    for feed, exact in want.items():
        assert abs(got[feed] - exact) <= 0.05 * exact
