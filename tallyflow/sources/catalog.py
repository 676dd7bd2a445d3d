"""Catalog registration of published Parquet locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database when it does not exist (synchronous, idempotent)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def register_partitioned_table(spark: SparkSession, table: str, columns_ddl: str,
                               location: str, partition_by=("year", "month"),
                               fmt: str = "PARQUET") -> None:
    """Declare a table over existing files unless the table already exists."""
    parts = ", ".join(partition_by)
    location_sql = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns_ddl}) USING {fmt} "
        f"PARTITIONED BY ({parts}) LOCATION '{location_sql}'")


class OtherLocationError(RuntimeError):
    """The table exists already, over other files."""


def _check_location(spark: SparkSession, table: str, location: str) -> None:
    """Raise if the table lies elsewhere, so that other data is never read silently."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}")
    found = described.where("col_name = 'Location'").first()["data_type"]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    plain = [path(p).toUri().getPath().rstrip("/") for p in (found, location)]
    if plain[0] != plain[1]:
        raise OtherLocationError(f"{table} lies at {found}, not at {location}")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Add every partition folder found under the table's location to the catalog,
    then drop cached file listings so the next read sees the current files."""
    spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def register_and_recover(spark: SparkSession, database: str, table: str, columns_ddl: str,
                         location: str, partition_by=("year", "month")) -> DataFrame:
    """Create the database, declare the table if missing, recover its partitions
    and return the table.  Any failing step raises, so nothing downstream runs
    on a half-registered table."""
    ensure_database(spark, database)
    qualified = f"{database}.{table}"
    register_partitioned_table(spark, qualified, columns_ddl, location, partition_by)
    _check_location(spark, qualified, location)
    recover_partitions(spark, qualified)
    return spark.table(qualified)


def store_by_region(spark: SparkSession, counts: DataFrame, database: str, table: str, groups: int = 64) -> DataFrame:
    """Store the history as a catalog table that is grouped by region code and sorted by code
    and date, replacing its earlier contents, and return the table.

    Spark knows the grouping from the catalog, so windows and sums per region need no shuffle.
    Each group is written by one task as one file; choose ``groups`` so that a file has a few
    hundred megabytes.
    """
    ensure_database(spark, database)
    (counts.repartition(groups, "state_code").write.mode("overwrite").format("parquet")
     .bucketBy(groups, "state_code").sortBy("state_code", "date").saveAsTable(f"{database}.{table}"))
    return spark.table(f"{database}.{table}")
