"""Readers and writers: input tables, partitioned Parquet, catalog tables, CSV exports, JDBC and the quarantine."""
