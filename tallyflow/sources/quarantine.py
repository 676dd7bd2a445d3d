"""The quarantine: a durable, append-only Parquet dataset of rejected records.

Each run's rows are appended under a ``run`` partition.  An append goes through
Spark's file commit protocol, so a failed run leaves no committed files and
earlier runs' rows are never rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_rejects(rejects: DataFrame, path: str, run: int) -> None:
    """Append one run's rejected rows, tagged with the run number."""
    tagged = rejects.select(F.lit(run).cast("int").alias("run"), *rejects.columns)
    tagged.write.mode("append").partitionBy("run").parquet(path)


def read_rejects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every run's rows back; ``schema`` names the row columns after ``run``."""
    full = T.StructType([T.StructField("run", T.IntegerType())] + list(schema.fields))
    return spark.read.schema(full).parquet(path)


def next_run(spark: SparkSession, path: str) -> int:
    """One more than the last run that the quarantine holds; 1 for a new one."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 1
    return (stored.agg(F.max("run")).first()[0] or 0) + 1


def read_run(spark: SparkSession, path: str, schema: T.StructType, run: int) -> DataFrame:
    """Read back the rows one run appended (its partition only)."""
    return read_rejects(spark, path, schema).where(F.col("run") == run).drop("run")
