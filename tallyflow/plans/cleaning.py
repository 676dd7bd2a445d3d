"""The cleaning job: landed raw records to the clean table and the quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas
from tallyflow.operators import quality
from tallyflow.presets import NATIONAL, Rules
from tallyflow.sources.quarantine import append_rejects, next_run, read_run


@dataclass
class CleanResult:
    clean: DataFrame
    rejects: DataFrame


def classify_once(spark: SparkSession, records: DataFrame, rules: Rules = NATIONAL,
                  order=("source_seq", "record_pos"), carry=("record_id",)) -> DataFrame:
    """Classify and keep the result for the sinks that read it.

    The classification is deterministic (it does not depend on row order), so
    both sinks see the same rows even if a lost block is recomputed; it is
    persisted to memory and local disk rather than checkpointed to shared
    storage, which would write the whole classification once more.  Only what the clean
    table and the quarantine hold is kept, so that nothing else is shuffled for them.
    """
    classified = quality.classify(records, rules, order=order, carry=carry)
    return classified.select(*quality.SINK_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)


def clean_and_quarantine(spark: SparkSession, records: DataFrame, clean_path: str,
                         quarantine_path: str, run: int | None = None,
                         rules: Rules = NATIONAL) -> CleanResult:
    """Overwrite the clean table and append this run's rejects to the quarantine.

    Without a number the run gets the next one that the quarantine lacks.
    The returned tables are read back from what was written.
    """
    run = next_run(spark, quarantine_path) if run is None else run
    clean, rejects = quality.clean_and_rejected(records, rules)
    clean.write.mode("overwrite").parquet(clean_path)
    append_rejects(rejects, quarantine_path, run)
    clean = spark.read.schema(schemas.CLEAN).parquet(clean_path)
    rejects = read_run(spark, quarantine_path, schemas.QUARANTINE, run)
    return CleanResult(clean=clean, rejects=rejects)
