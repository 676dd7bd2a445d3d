import os

import pytest

from tallyflow.plans import documents_sql, queries
from tests.helpers import assert_same_rows

CASES = [
    (queries.resolve_manifest, documents_sql.RESOLVED_MANIFEST),
    (queries.decode_snapshot_documents, documents_sql.DECODED_RECORDS),
    (queries.legacy_document_records, documents_sql.LEGACY_RECORDS),
    (queries.document_format_census, documents_sql.FORMAT_CENSUS),
    (queries.malformed_document_quarantine, documents_sql.MALFORMED_DOCUMENTS),
    (queries.missing_snapshot_files, documents_sql.UNFETCHED_FILES),
    (queries.feed_coverage_by_month, documents_sql.FEED_DAYS_PER_MONTH),
    (queries.refetched_file_changes, documents_sql.REFETCH_DIFFERENCES),
    (queries.ingest_snapshot_files, documents_sql.INGESTED_CLEAN_TABLE),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_root, folder, query, sql):
    tables_dir = os.path.join(tables_root, folder)
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)
