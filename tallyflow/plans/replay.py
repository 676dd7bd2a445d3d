"""Replay of the quarantine: rejected records get a second chance under lenient rules.

The clean table and the quarantine are kept together in one
:class:`~tallyflow.streaming.state.BucketStore`, by month. A replay reads every quarantined
record again with the lenient readers of :mod:`tallyflow.functions.lenient`. Those that are
valid now and whose region-day the clean table lacks are recovered: they join the clean table
and leave the quarantine, in one commit, so no reader sees a record in both or in neither. All
others stay as they are. A second replay finds nothing to recover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.functions.lenient import plain_count, plain_date
from tallyflow.operators import quality
from tallyflow.plans.incremental import month_bucket
from tallyflow.presets import NATIONAL, Rules
from tallyflow.streaming.state import BucketStore

QUARANTINE = T.StructType([*schemas.QUARANTINE.fields, T.StructField("source_seq", T.LongType())])
RECOVERED = T.StructType([T.StructField("record_id", T.LongType()), *schemas.CLEAN.fields])
TABLES = {"clean": schemas.CLEAN, "quarantine": QUARANTINE, "recovered": RECOVERED}


def _buckets(rows: DataFrame) -> list[str]:
    """The months that some rows touch, as many as the calendar has."""
    return sorted(r[0] for r in rows.select("bucket").distinct().collect())


def load(spark: SparkSession, root: str, records: DataFrame, rules: Rules = NATIONAL) -> BucketStore:
    """Clean raw records into a new store: the clean table and the quarantine of the rest."""
    _session.checkpoint_dir(spark)
    store = BucketStore(spark, root, TABLES)
    classified = _session.stored(quality.classify(records, rules), "classified-records")
    clean = quality.clean_rows(classified).withColumn("bucket", F.date_format("date", "yyyy-MM"))
    rejects = quality.rejected_rows(classified, QUARANTINE.fieldNames()).withColumn(
        "bucket", month_bucket(F.col("date_key")))
    store.commit(0, store.stage("clean", clean, _buckets(clean)) + store.stage("quarantine", rejects, _buckets(rejects)))
    return store


def recoverable(quarantine: DataFrame, clean: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """The quarantined records that lenient reading makes valid and whose region-day is free.

    Of several records for one region-day the first by file, position and id is taken.
    """
    read = quarantine.withColumns({"date_key": plain_date(F.col("date_key")),
                                   **{c: plain_count(F.col(c)) for c in ("cured", "death", "positive")}})
    valid = quality.apply_row_rules(read.drop("reason"), rules).where(F.col("reason").isNull())
    values = F.struct("source_seq", "record_pos", "record_id", F.col("fixed_name").alias("state"),
                      F.col("cured_value").alias("cured"), F.col("death_value").alias("death"),
                      F.col("positive_value").alias("positive"))
    first = valid.groupBy(F.col("fixed_code").alias("state_code"), "date").agg(F.min(values).alias("r"))
    free = first.join(clean.select("state_code", "date"), ["state_code", "date"], "left_anti")
    return free.select("r.record_id", "state_code", "date", "r.state", "r.cured", "r.death", "r.positive")


def replay(spark: SparkSession, store: BucketStore, run: int, rules: Rules = NATIONAL) -> DataFrame:
    """Recover what can be recovered; returns the records that this run added."""
    _session.checkpoint_dir(spark)
    quarantine, clean = store.read("quarantine"), store.read("clean")
    found = _session.stored(recoverable(quarantine, clean, rules).withColumn("bucket", F.date_format("date", "yyyy-MM")), "recovered")
    months = _buckets(found)
    if not months:
        return spark.createDataFrame([], RECOVERED)
    added = found.select(*schemas.CLEAN.fieldNames(), "bucket")
    kept = store.read("clean", months).withColumn("bucket", F.date_format("date", "yyyy-MM"))
    # Recovered records may lie in other months of the quarantine: their dates were unreadable.
    rows = quarantine.withColumn("bucket", month_bucket(F.col("date_key")))
    left = _buckets(rows.join(found.select("record_id"), "record_id", "left_semi"))
    stay = store.read("quarantine", left).withColumn("bucket", month_bucket(F.col("date_key"))).join(
        found.select("record_id"), "record_id", "left_anti")
    entries = (store.stage("clean", kept.unionByName(added), months) + store.stage("quarantine", stay, left)
               + store.stage("recovered", found.withColumn("bucket", F.lit(f"run-{run}")), [f"run-{run}"]))
    store.commit(run, entries)
    return store.read("recovered", [f"run-{run}"])
