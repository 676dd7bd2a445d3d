"""Repair of the loaded tables after files were found to be bad.

The clean table, the enriched table and the quarantine lie in one
:class:`~tallyflow.streaming.state.BucketStore`, by month. Taking files back removes their
records from the clean table. For each region-day that one of them held, the first valid record
of the other files takes over and leaves the quarantine, where it was a duplicate; the record
taken back goes there with its original values. Only months in which a row changes are
rewritten, all in one commit, so readers see the tables of before or after. Files once taken
back never return, and taking them back again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.operators import quality, series
from tallyflow.plans.daily import restated_months
from tallyflow.plans.incremental import month_bucket
from tallyflow.presets import NATIONAL, Rules
from tallyflow.streaming.state import BucketStore

#: Which of several valid records holds a region-day.
ORDER = ("source_seq", "record_pos", "record_id")

_L = T.LongType()
CLEAN = T.StructType([*schemas.CLEAN.fields, T.StructField("record_id", _L), T.StructField("source_seq", _L)])
CHANGES = T.StructType([
    *schemas.CLEAN.fields[:2], T.StructField("old_record_id", _L), T.StructField("new_record_id", _L),
    *schemas.CLEAN.fields[2:]])
TABLES = {"clean": CLEAN, "enriched": schemas.ENRICHED, "quarantine": schemas.QUARANTINE,
          "files_taken_back": T.StructType([T.StructField("source_seq", _L)]), "changes": CHANGES}


def _buckets(rows: DataFrame) -> list[str]:
    """The months that some rows touch, as many as the calendar has."""
    return sorted(r[0] for r in rows.select("bucket").distinct().collect())


def load(spark: SparkSession, root: str, records: DataFrame, rules: Rules = NATIONAL) -> BucketStore:
    """A new store with the tables built from all records."""
    _session.checkpoint_dir(spark)
    store = BucketStore(spark, root, TABLES)
    classified = quality.classify(records, rules, order=ORDER, carry=None)
    month = F.date_format("date", "yyyy-MM")
    clean = quality.clean_rows(classified, extra=("record_id", "source_seq")).withColumn("bucket", month)
    rejects = quality.rejected_rows(classified).withColumn("bucket", month_bucket(F.col("date_key")))
    entries = store.stage("clean", clean) + store.stage("quarantine", rejects)
    loaded = store.read("clean", staged=entries).select(*schemas.CLEAN.fieldNames())
    enriched = series.enrich(loaded.withColumn("state_code", F.col("state_code").cast("long"))).withColumn("bucket", month)
    store.commit(0, entries + store.stage("enriched", enriched))
    return store


def bad_files(records: DataFrame, share: float = 0.2, rules: Rules = NATIONAL) -> DataFrame:
    """``source_seq`` of files of whose distinct records at least this share breaks a rule."""
    ruled = quality.apply_row_rules(records, rules).groupBy("source_seq", "record_id").agg(
        F.max(F.col("reason").isNotNull().cast("int")).alias("_bad"))
    return ruled.groupBy("source_seq").agg(F.avg("_bad").alias("_share")).where(
        F.col("_share") >= share).select("source_seq")


def take_back(spark: SparkSession, store: BucketStore, records: DataFrame, files: DataFrame, run: int,
              rules: Rules = NATIONAL) -> DataFrame:
    """Take ``files`` (of ``source_seq``) back; returns the region-days whose record changed.

    ``records`` are the raw records of all files. ``run`` numbers this repair.
    """
    _session.checkpoint_dir(spark)
    month, key = F.date_format("date", "yyyy-MM"), ["state_code", "date"]
    # Kept as files, since their size tells Spark when to send them to the records instead of moving those.
    gone = _session.stored(files.select("source_seq").unionByName(store.read("files_taken_back")).distinct(), "bad-files")
    taken = _session.stored(store.read("clean").join(gone, "source_seq", "left_semi").select(
        *key, F.col("record_id").alias("old_record_id")), "taken-back")
    if taken.isEmpty():
        return spark.createDataFrame([], CHANGES)
    held = quality.valid_rows(records.join(gone, "source_seq", "left_anti"), rules, ORDER)
    values = F.struct("record_id", "source_seq", F.col("fixed_name").alias("state"), F.col("cured_value").alias("cured"),
                      F.col("death_value").alias("death"), F.col("positive_value").alias("positive"))
    heirs = (held.withColumn("state_code", F.col("fixed_code")).join(taken.select(*key), key, "left_semi")
             .groupBy(*key).agg(F.min_by(values, "place").alias("r")).select(*key, "r.*"))
    changes = _session.stored(taken.join(heirs.withColumnRenamed("record_id", "new_record_id"), key, "left").withColumn(
        "bucket", month), "changed-days")

    months = _buckets(changes)
    added = changes.where("new_record_id is not null").withColumnRenamed("new_record_id", "record_id")
    kept = store.read("clean", months).join(taken, key, "left_anti").unionByName(added.select(*CLEAN.fieldNames()))
    entries = store.stage("clean", kept.withColumn("bucket", month), months)
    entries += restated_months(store, changes, entries)[0]
    entries += _quarantined(store, records, changes)
    label = f"run-{run}"
    entries += store.stage("changes", changes.select(*CHANGES.fieldNames()).withColumn("bucket", F.lit(label)), [label])
    entries += store.stage("files_taken_back", gone.withColumn("bucket", F.lit("all")), ["all"])
    store.commit(run, entries)
    return store.read("changes", [label])


def _quarantined(store: BucketStore, records: DataFrame, changes: DataFrame) -> list:
    """Commit entries of the quarantine: records taken back join it, their successors leave it."""
    columns = schemas.QUARANTINE.fieldNames()
    old = changes.select(F.col("old_record_id").alias("record_id"))
    new = changes.where("new_record_id is not null").select(F.col("new_record_id").alias("record_id"))
    bucket = month_bucket(F.col("date_key"))
    texts = records.select(*[c for c in columns if c != "reason"], bucket.alias("bucket"))
    moved = _session.stored(texts.join(old.unionByName(new), "record_id", "left_semi"), "moved-records")
    months = _buckets(moved)
    back = moved.join(old, "record_id", "left_semi").dropDuplicates(["record_id"]).withColumn(
        "reason", F.lit("bad_file")).select(*columns)
    stored = store.read("quarantine", months)
    # One row of each successor leaves; further copies of it are duplicates still.
    copies = stored.join(new, "record_id", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = copies.where("_n > 1").withColumn("_n", F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))))
    rows = stored.join(new, "record_id", "left_anti").unionByName(copies.select(*columns)).unionByName(back)
    return store.stage("quarantine", rows.withColumn("bucket", bucket), months)
