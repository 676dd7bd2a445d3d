"""The ingest job: feed listings and fetched documents to the clean table.

Steps: resolve the manifest, choose each file's latest usable fetch, decode the
documents, classify every record in manifest order and write the outputs.  The
decoded documents and the classification are each kept once (persisted to
memory and local disk), so the clean table, the quarantine and the reports read
one result and no upstream work is repeated; both are deterministic, so a lost
block recomputes to the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import schemas
from tallyflow.operators import decode, manifest, quality
from tallyflow.presets import NATIONAL, Rules
from tallyflow.sources.quarantine import append_rejects, next_run, read_run
from tallyflow.sources.snapshot_files import read_snapshot_files

#: Order in which records compete for a key: listing, file rank, record position.
INGEST_ORDER = ("listing_id", "manifest_pos", "record_pos")

INGEST_QUARANTINE_COLUMNS = ("listing_id", "date_key", "source", "record_pos", "state_code",
                             "state_name", "cured", "death", "positive", "abbr", "reason")


class EmptyManifestError(RuntimeError):
    """No listing named any file; the clean table is left untouched."""


@dataclass
class IngestResult:
    clean: DataFrame
    rejects: DataFrame
    missing: DataFrame
    manifest: DataFrame


def decode_documents(spark: SparkSession, listings: DataFrame, envelopes: DataFrame,
                     rules: Rules = NATIONAL, materialize: bool = True):
    """Manifest and the formatted documents of its files (checkpointed once)."""
    files = manifest.resolve(listings, rules)
    docs = decode.with_format(decode.manifest_documents(files, envelopes)).drop("text")
    if materialize:
        docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    return files, docs


def classify_decoded(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    return quality.classify(records, rules, order=INGEST_ORDER, carry=None)


def quarantine_rows(classified: DataFrame, formatted: DataFrame, abbrevs: DataFrame) -> DataFrame:
    """Every rejected record, unknown abbreviation and unreadable document."""
    null = F.lit(None).cast("string")
    records = quality.rejected_rows(classified, columns=(
        "listing_id", "date_key", "source", "record_pos", "state_code", "state_name", "cured",
        "death", "positive", "reason")).withColumn("abbr", null)
    unknown = decode.legacy_records(formatted, abbrevs).where(F.col("reason").isNotNull()).select(
        "listing_id", "date_key", "source", "record_pos", "state_code", "state_name", "cured",
        "death", "positive", "abbr", "reason")
    broken = decode.malformed(formatted).select(
        "listing_id", "date_key", "source", F.lit(None).cast("int").alias("record_pos"),
        null.alias("state_code"), null.alias("state_name"), null.alias("cured"),
        null.alias("death"), null.alias("positive"), null.alias("abbr"), "reason")
    return (records.select(*INGEST_QUARANTINE_COLUMNS)
            .unionByName(unknown.select(*INGEST_QUARANTINE_COLUMNS))
            .unionByName(broken.select(*INGEST_QUARANTINE_COLUMNS)))


def ingest(spark: SparkSession, listings: DataFrame, envelopes: DataFrame, abbrevs: DataFrame,
           clean_path: str, quarantine_path: str, run: int | None = None,
           rules: Rules = NATIONAL, missing_path: str | None = None) -> IngestResult:
    """Replace the clean table and append the run's rejects to the quarantine.

    Fails with :class:`EmptyManifestError` before writing anything when no
    listing yields a file.  ``missing`` lists manifest files with no usable
    fetch, for refetching; with ``missing_path`` the list is stored there.  Without
    a number the run gets the next one that the quarantine lacks.
    """
    files, formatted = decode_documents(spark, listings, envelopes, rules)
    clean, rejects = load_documents(spark, formatted, abbrevs, clean_path, quarantine_path, run, rules,
                                    found=lambda: not files.isEmpty())
    missing = decode.missing_files(files, envelopes)
    if missing_path is not None:
        missing.write.mode("overwrite").parquet(missing_path)
        missing = spark.read.schema(missing.schema).parquet(missing_path)
    return IngestResult(clean=clean, rejects=rejects, missing=missing,
                        manifest=files)


def load_documents(spark: SparkSession, formatted: DataFrame, abbrevs: DataFrame, clean_path: str,
                   quarantine_path: str, run: int | None = None, rules: Rules = NATIONAL,
                   found: Callable[[], bool] | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the clean table by the records of persisted, formatted documents and append
    their rejects; returns both as read back.  ``found`` tells whether there is any file."""
    classified = None
    try:
        if not (found() if found else not formatted.isEmpty()):
            raise EmptyManifestError("there is no file to load; refusing to replace the clean table")
        run = next_run(spark, quarantine_path) if run is None else run
        records = decode.decoded_records(formatted, abbrevs)
        classified = classify_decoded(records, rules).persist(StorageLevel.MEMORY_AND_DISK)
        quality.clean_rows(classified).write.mode("overwrite").parquet(clean_path)
        append_rejects(quarantine_rows(classified, formatted, abbrevs), quarantine_path, run)
    finally:
        if classified is not None:
            classified.unpersist()
        formatted.unpersist()
    return (spark.read.schema(schemas.CLEAN).parquet(clean_path),
            read_run(spark, quarantine_path, QUARANTINE_SCHEMA, run))


def ingest_folder(spark: SparkSession, folder: str, abbrevs: DataFrame, clean_path: str,
                  quarantine_path: str, run: int | None = None, rules: Rules = NATIONAL) -> DataFrame:
    """Load a folder tree of snapshot files (see :mod:`tallyflow.sources.snapshot_files`)
    into the clean table, as :func:`ingest` does with a listing's files."""
    files = read_snapshot_files(spark, folder, rules)
    formatted = decode.with_format(files).drop("text").persist(StorageLevel.MEMORY_AND_DISK)
    return load_documents(spark, formatted, abbrevs, clean_path, quarantine_path, run, rules)[0]


_S = T.StringType()
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("date_key", _S),
    T.StructField("source", _S), T.StructField("record_pos", T.IntegerType()),
    *[T.StructField(c, _S) for c in ("state_code", "state_name", "cured", "death", "positive",
                                     "abbr", "reason")]])
