"""Composed jobs (ingest, clean, enrich, report, merges, full refresh, incremental ingest) and ready-to-run queries."""
