"""Streaming maintenance of the enriched table and of the monthly totals.

Daily rows may arrive in any order.  Each micro-batch is merged with
:func:`tallyflow.plans.merge.merge_late_rows`, which recomputes the regions the
batch touches and rewrites only the month partitions whose rows changed - a row
older than ones already seen changes its own delta and its successor's.  The
merge is an upsert by key, so a batch replayed after a failure changes nothing
the second time.  The monthly totals table is partitioned by month and only the
months that a batch's rows can affect are re-summed, reading just those partitions;
a replay re-sums the same ones, even if the merge had finished before the stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas
from tallyflow.operators import reports, series
from tallyflow.plans import merge
from tallyflow.presets import NATIONAL, Rules


def _stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schemas.REGION_COUNTS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def run_enrich_stream(spark: SparkSession, source_dir: str, location: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Consume every counts file available now into the enriched table at ``location``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge.merge_late_rows(batch.sparkSession, location, batch)

    query = (_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schemas.ENRICHED).parquet(location)


def refresh_monthly(spark: SparkSession, enriched_location: str, monthly_location: str,
                    months: DataFrame, rules: Rules = NATIONAL) -> None:
    """Re-sum the given months from the enriched table into the monthly table."""
    if months.isEmpty():
        return
    enriched = spark.read.schema(schemas.ENRICHED).parquet(enriched_location)
    picked = enriched.where(merge.month_filter(months))
    totals = reports.monthly_totals(series.after_cutoff(picked, rules.report_cutoff))
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(monthly_location))


def run_monthly_stream(spark: SparkSession, source_dir: str, enriched_location: str,
                       monthly_location: str, checkpoint: str, files_per_batch: int = 1,
                       rules: Rules = NATIONAL) -> DataFrame:
    """Keep the monthly totals after the cutoff current while counts stream in."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        result = merge.merge_late_rows(session, enriched_location, batch)
        refresh_monthly(session, enriched_location, monthly_location, result.affected_months,
                        rules)

    query = (_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    monthly = spark.read.schema(schemas.MONTHLY).parquet(monthly_location)
    return monthly.select(*schemas.MONTHLY.fieldNames()).orderBy("year", "month")


