"""Streaming cleaning of landed raw records.

State is a :class:`~tallyflow.streaming.state.BucketStore` bucketed by the
month of the record's date key (``invalid`` for keys that are not dates) and,
optionally, a hash of its corrected region code: with ``code_buckets`` above 1
a busy month is split into that many parts, so a batch rewrites only the parts
it touches.  Keep it at 1 for small volumes (fewer, larger files) and raise it
when a month's records no longer fit comfortably in one rewrite.  All records
of one corrected key share its date and its code, hence its bucket; each batch
adds its records to their buckets and reclassifies only those buckets.  A record
that lands late with a lower ``source_seq`` therefore takes its key over, and
the displaced record shows up in the quarantine as ``duplicate_key`` - exactly
as a full run would decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.functions.fixes import fixed_code
from tallyflow.operators import quality
from tallyflow.plans.incremental import month_bucket
from tallyflow.presets import NATIONAL, Rules
from tallyflow.streaming.state import BucketStore

RECORD_TABLES = {"records": schemas.SNAPSHOT_RECORDS, "clean": schemas.CLEAN,
                 "quarantine": schemas.QUARANTINE}


def record_bucket(date_key: Column, code: Column, code_buckets: int = 1) -> Column:
    """Bucket of a record: month of its date key and a hash of its corrected code."""
    if code_buckets <= 1:
        return month_bucket(date_key)
    part = F.pmod(F.xxhash64(code), F.lit(code_buckets)).cast("string")
    return F.concat(month_bucket(date_key), F.lit("-"), F.coalesce(part, F.lit("x")))


def records_store(spark: SparkSession, root: str) -> BucketStore:
    return BucketStore(spark, root, RECORD_TABLES)


def apply_records_batch(spark: SparkSession, store: BucketStore, batch: DataFrame,
                        batch_id: int, rules: Rules = NATIONAL, commit: bool = True,
                        code_buckets: int = 1, source: str = "") -> bool:
    """Add one batch of raw records and reclassify the buckets it touches.

    A batch of the same ``source`` and id is applied once.
    """
    if batch_id in store.committed_batches(source):
        return False
    _session.checkpoint_dir(spark)

    def bucket_of_raw(df: DataFrame) -> Column:
        return record_bucket(F.col("date_key"),
                             fixed_code("state_code", "state_name", "date_key", rules),
                             code_buckets)

    fresh = batch.select(*schemas.SNAPSHOT_RECORDS.fieldNames())
    fresh = _session.stored(fresh.withColumn("bucket", bucket_of_raw(fresh)), "landed-records")
    buckets = sorted(r[0] for r in fresh.select("bucket").distinct().collect())
    if not buckets:
        if commit:
            store.commit(batch_id, [], source)
        return True
    current = store.read("records", buckets)
    current = current.withColumn("bucket", bucket_of_raw(current))
    records = current.unionByName(fresh)
    tagged = quality.classify(records, rules, carry=None).withColumn(
        "bucket", record_bucket(F.col("date_key"), F.col("fixed_code"), code_buckets))
    clean = quality.clean_rows(tagged, extra=("bucket",))
    rejects = quality.rejected_rows(tagged, columns=(*quality.QUARANTINE_COLUMNS, "bucket"))
    entries = (store.stage("records", records, buckets)
               + store.stage("clean", clean, buckets)
               + store.stage("quarantine", rejects, buckets))
    if commit:
        store.commit(batch_id, entries, source)
    return True


def run_records_stream(spark: SparkSession, records_dir: str, state_root: str, checkpoint: str,
                       files_per_batch: int = 1, rules: Rules = NATIONAL,
                       code_buckets: int = 1) -> BucketStore:
    """Consume every raw-record file available now, then return the state.

    A new ``checkpoint`` starts a new source: its files are added to what the state holds.
    """
    store = records_store(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_records_batch(batch.sparkSession, store, batch, batch_id, rules,
                            code_buckets=code_buckets, source=checkpoint)

    stream = (spark.readStream.schema(schemas.SNAPSHOT_RECORDS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(records_dir))
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def clean_table(store: BucketStore) -> DataFrame:
    return store.read("clean").select(*schemas.CLEAN.fieldNames())


def quarantine_table(store: BucketStore) -> DataFrame:
    return store.read("quarantine").select(*schemas.QUARANTINE.fieldNames())
