"""Readers for the input tables, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    The explicit schema skips footer-based inference and keeps the column types
    stable whatever the files hold; Catalyst still prunes columns and pushes
    filters into the scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def feed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_listings")


def snapshot_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_envelopes")


def snapshot_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_records")


def region_abbrevs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_abbrevs")


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_counts")
