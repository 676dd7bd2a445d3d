"""Incremental ingest: fetched envelopes applied batch by batch to durable state.

The result after all batches equals the full ingest on the same input: a later
fetch of a path replaces the document of the earlier one, and every affected
month of the clean table is reclassified from the current documents, so the
first-valid-record rule sees exactly what a full run sees (all records of one
key share its date, hence its month).

State lives in a :class:`~tallyflow.streaming.state.BucketStore` with three
tables bucketed by the month of the file's date key (``invalid`` for keys that
are not dates): ``documents`` (the chosen document per manifest file, decoded), ``clean``
and ``quarantine``.  A fourth, ``applied``, holds the ids of all applied fetches
by fetch day.  Progress is kept by fetch and not by batch: whatever arrives later,
in whichever batch and for whichever day, is applied once.  Each batch commits
once, after all its writes; a stopped batch is redone from scratch on restart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.functions.parsing import parse_date_key
from tallyflow.operators import decode, manifest, quality
from tallyflow.plans.ingest import (INGEST_QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, classify_decoded,
                                   quarantine_rows)
from tallyflow.presets import NATIONAL, Rules
from tallyflow.streaming.state import BucketStore, Entry

DOC_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("date_key", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("manifest_pos", T.IntegerType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("format", T.StringType()),
    T.StructField("current", T.ArrayType(decode.CURRENT_RECORD)),
    T.StructField("legacy", T.ArrayType(decode.LEGACY_RECORD)),
])
INGEST_TABLES = {"documents": DOC_SCHEMA, "clean": schemas.CLEAN, "quarantine": QUARANTINE_SCHEMA,
                 "applied": T.StructType([T.StructField("fetch_id", T.LongType())])}


def month_bucket(date_key: Column) -> Column:
    return F.when(parse_date_key(date_key).isNotNull(), F.substring(date_key, 1, 7)).otherwise(
        F.lit("invalid"))


def ingest_store(spark: SparkSession, root: str) -> BucketStore:
    """The state at ``root``. Earlier versions kept documents as texts (``docs``), which must be ingested anew."""
    store = BucketStore(spark, root, INGEST_TABLES)
    if store.current_folders("docs"):
        raise ValueError(f"{root} holds undecoded documents of an earlier version; ingest into a new folder")
    return store


def apply_envelope_batch(spark: SparkSession, store: BucketStore, files: DataFrame,
                         abbrevs: DataFrame, envelopes: DataFrame, batch: int,
                         rules: Rules = NATIONAL, commit: bool = True) -> bool:
    """Apply the envelopes that no earlier batch applied; returns False if there are none.

    ``files`` is the resolved manifest.  With ``commit=False`` the batch is
    written but not committed, as if the job had stopped mid-write.
    """
    entries = stage_envelope_batch(spark, store, files, abbrevs, envelopes, rules)
    if entries and commit:
        store.commit(batch, entries)
    return bool(entries)


def stage_envelope_batch(spark: SparkSession, store: BucketStore, files: DataFrame, abbrevs: DataFrame,
                         envelopes: DataFrame, rules: Rules = NATIONAL) -> list[Entry]:
    """Write what the envelopes change and return its commit entries, none if all of them
    were applied before."""
    _session.checkpoint_dir(spark)
    fresh = _session.stored(pending(store, envelopes).select("fetch_id", _day_bucket().alias("bucket")), "new-fetches")
    days = sorted(r[0] for r in fresh.select("bucket").distinct().collect())
    if not days:
        return []
    envelopes = envelopes.join(fresh.select("fetch_id"), "fetch_id", "left_semi")
    seen = [store.read("applied", [day]).withColumn("bucket", F.lit(day)) for day in days]
    applied = store.stage("applied", reduce(DataFrame.unionByName, seen, fresh), days)
    good = decode.usable(envelopes)
    latest = decode.latest_fetch_per_path(good)
    texts = good.select("fetch_id", "fetched_at",
                        F.array_join("payload.blob.rawLines", "").alias("text"))
    # A document is decoded when it arrives; later batches read its records from the state.
    cand = files.join(latest, on=["listing_id", "path"]).join(texts, on="fetch_id")
    cand = _session.stored(decode.with_format(cand).select(*DOC_SCHEMA.fieldNames()).withColumn(
        "bucket", month_bucket(F.col("date_key"))), "fetched-documents")
    buckets = sorted(r[0] for r in cand.select("bucket").distinct().collect())
    if not buckets:
        return applied

    current = store.read("documents", buckets).withColumn("bucket", month_bucket(F.col("date_key")))
    docs = (current.unionByName(cand)
            .groupBy("listing_id", "date_key")
            .agg(F.max_by(F.struct(*DOC_SCHEMA.fieldNames(), "bucket"), F.struct("fetched_at", "fetch_id")).alias("d"))
            .select("d.*"))
    kept = store.stage("documents", docs, buckets)

    formatted = store.read("documents", buckets, kept)
    records = decode.decoded_records(formatted, abbrevs)
    classified = classify_decoded(records, rules)
    clean = quality.clean_rows(classified).withColumn(
        "bucket", F.date_format("date", "yyyy-MM"))
    rejects = quarantine_rows(classified, formatted, abbrevs).select(
        *INGEST_QUARANTINE_COLUMNS).withColumn("bucket", month_bucket(F.col("date_key")))

    return (applied + kept + store.stage("clean", clean, buckets)
            + store.stage("quarantine", rejects, buckets))


def fetch_day(fetched_at: Column) -> Column:
    """Batch key of an envelope: the day (UTC) it was fetched, as days since 1970."""
    return F.unix_date(F.to_date(fetched_at)).cast("long")


def _day_bucket() -> Column:
    return F.date_format("fetched_at", "yyyy-MM-dd")


def pending(store: BucketStore, envelopes: DataFrame) -> DataFrame:
    """The envelopes that no committed batch has applied."""
    return envelopes.join(store.read("applied"), "fetch_id", "left_anti")


def run_batches(spark: SparkSession, listings: DataFrame, envelopes: DataFrame,
                abbrevs: DataFrame, root: str, max_batches: int | None = None,
                rules: Rules = NATIONAL) -> BucketStore:
    """Apply all envelopes not applied yet, day by day in fetch order.

    The fetch days are collected - one small value per day - and processed in
    ascending order; each batch is a distributed job.  With ``max_batches`` at
    most that many run before returning, which stops the job part way; calling
    again continues with what is left, including envelopes that arrived since for
    a day already begun.
    """
    store = ingest_store(spark, root)
    _session.checkpoint_dir(spark)
    files = _session.stored(manifest.resolve(listings, rules), "manifest")
    keyed = envelopes.withColumn("_batch", fetch_day(F.col("fetched_at")))
    days = sorted(r[0] for r in pending(store, keyed).select("_batch").distinct().collect())
    for day in days[:max_batches]:
        apply_envelope_batch(spark, store, files, abbrevs,
                             keyed.where(F.col("_batch") == day).drop("_batch"), day, rules)
    return store


def clean_table(store: BucketStore) -> DataFrame:
    return store.read("clean").select(*schemas.CLEAN.fieldNames())


def quarantine_table(store: BucketStore) -> DataFrame:
    return store.read("quarantine").select(*QUARANTINE_SCHEMA.fieldNames())
