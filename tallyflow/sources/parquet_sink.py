"""Publishing tables as partitioned Parquet and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def layout_for_write(df: DataFrame, partition_by=("year", "month"),
                     cluster_by=("state_code",)) -> DataFrame:
    """Shuffle rows by their partition folder and sort them inside each task.

    The ``rebalance`` hint lets adaptive execution size the write tasks from
    the data actually shuffled (``spark.sql.adaptive.advisoryPartitionSizeInBytes``):
    a large month is split over several tasks and small months are packed
    together, whatever the data volume.  Each task then writes to few folders,
    and files are sorted by region code, so readers can skip row groups by code.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *cluster_by)


def publish_partitioned(df: DataFrame, path: str, partition_by=("year", "month"),
                        cluster_by=("state_code",), compression: str = "snappy",
                        max_records_per_file: int = 5_000_000) -> None:
    """Replace everything at ``path`` with ``df``, partitioned into folders."""
    (layout_for_write(df, partition_by, cluster_by).write.mode("overwrite")
     .option("compression", compression)
     .option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partition_by)
     .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet location with an explicit schema.

    The schema keeps partition values as declared (``month`` stays ``'02'``
    instead of being inferred as the integer 2).
    """
    return spark.read.schema(schema).parquet(path)
