"""The full refresh: ingest, enrich and report as one Spark application."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans import ingest as ingest_plan
from tallyflow.plans import report as report_plan
from tallyflow.plans.enrich import enrich_and_publish
from tallyflow.presets import NATIONAL, Rules


@dataclass
class RefreshResult:
    clean: DataFrame
    enriched: DataFrame
    monthly: DataFrame
    rankings: DataFrame
    missing: DataFrame


def full_refresh(spark: SparkSession, listings: DataFrame, envelopes: DataFrame,
                 abbrevs: DataFrame, base: str, database: str, table: str,
                 rules: Rules = NATIONAL) -> RefreshResult:
    """Run every step in order under ``base``; a failing step stops the run.

    ``base/clean`` is replaced, ``base/quarantine`` appended to,
    ``base/enriched`` overwritten (partitioned by year and month),
    ``base/monthly`` and ``base/missing`` hold the monthly report and the files to refetch,
    ``base/exports`` holds the ranking exports, and ``database.table`` is
    registered over the enriched files before ranking.
    """
    ingested = ingest_plan.ingest(spark, listings, envelopes, abbrevs, f"{base}/clean",
                                  f"{base}/quarantine", rules=rules, missing_path=f"{base}/missing")
    counts = ingested.clean.withColumn("state_code", F.col("state_code").cast("long"))
    enriched = enrich_and_publish(spark, counts, f"{base}/enriched", rules,
                                  monthly_path=f"{base}/monthly")
    rankings = report_plan.ranking_reports(spark, f"{base}/enriched", database, table,
                                           export_dir=f"{base}/exports", rules=rules)
    return RefreshResult(clean=ingested.clean, enriched=enriched.enriched,
                         monthly=enriched.monthly, rankings=rankings, missing=ingested.missing)
