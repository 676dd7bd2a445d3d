"""The enrich job: cumulative counters to published, partitioned changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas
from tallyflow.operators import reports, series
from tallyflow.presets import NATIONAL, Rules
from tallyflow.sources.parquet_sink import publish_partitioned, read_partitioned


@dataclass
class EnrichResult:
    enriched: DataFrame
    monthly: DataFrame
    location: str


def enrich_and_publish(spark: SparkSession, counts: DataFrame, location: str,
                       rules: Rules = NATIONAL, monthly_path: str | None = None) -> EnrichResult:
    """Compute the changes once, publish them, and report from the published copy.

    The window runs a single time: the write is the materialization, and both
    the returned table and the monthly report read the published files (with
    year and month kept as text), so neither recomputes the deltas.  With
    ``monthly_path`` the report is stored there.
    """
    publish_partitioned(series.enrich(counts), location)
    enriched = read_partitioned(spark, location, schemas.ENRICHED)
    monthly = reports.monthly_report(enriched, rules)
    if monthly_path is not None:
        monthly.write.mode("overwrite").parquet(monthly_path)
        monthly = spark.read.schema(schemas.MONTHLY).parquet(monthly_path).orderBy("year", "month")
    return EnrichResult(enriched=enriched, monthly=monthly,
                        location=location)
