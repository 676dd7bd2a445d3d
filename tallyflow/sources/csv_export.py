"""Exporting reports as CSV files with a header line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Cells keep their spaces, quotes and line breaks; null is written as \\N.
_EXACT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "escape": '"', "nullValue": "\\N"}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_EXACT).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an exported CSV back with every cell as text (null cells as null)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(**_EXACT).option("multiLine", True)
            .schema(schema).csv(path))
