"""Durable, restartable state for incremental jobs, kept as bucketed Parquet.

Each table is split into buckets (for example the month of a record's date).
A batch never edits files: it writes the new contents of the buckets it
affects into a fresh folder of its own, then appends one small commit entry
naming those folders.  Commits are numbered in the order they happen, whatever
the batches' own ids; readers take, per table and bucket, the folder of the
latest commit.  One job at a time may write.  So:

* a batch stopped before its commit entry leaves only unreferenced folders;
  rerunning it writes new folders and commits them - nothing is half applied;
* a batch whose commit entry exists can be skipped when replayed; a batch is
  known by its id and its source (a stream's checkpoint, say), so the ids of a
  stream that starts afresh are not taken for those of an earlier one;
* the commit log doubles as the job's saved progress.

Folders of batches that never committed are not referenced and can be removed
by an operator; this module never deletes anything.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("sequence", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("folder", T.StringType()),
])

#: What a commit records: a table, one of its buckets and the folder that now holds it, if any.
Entry = tuple[str, str, str | None]


class BucketStore:
    """Bucketed tables under ``root`` with a shared commit log."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.log_path = os.path.join(root, "_commits")

    # ------------------------------------------------------------ commit log
    def log(self) -> DataFrame:
        try:
            df = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            df.schema
            return df
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def committed_batches(self, source: str = "") -> set[int]:
        """Ids of one source's committed batches (one small row per batch and bucket)."""
        own = self.log().where(F.col("source") == source)
        return {r[0] for r in own.select("batch").distinct().collect()}

    def current_folders(self, table: str) -> dict[str, str | None]:
        """Bucket -> folder of the latest commit that wrote the bucket.

        The map has one entry per bucket (months of the calendar, say), so it
        stays small whatever the data volume.
        """
        latest = (self.log().where(F.col("table") == table)
                  .groupBy("bucket").agg(F.max_by("folder", "sequence").alias("folder")))
        return {r["bucket"]: r["folder"] for r in latest.collect()}

    # ------------------------------------------------------------ reads
    def read(self, table: str, buckets: Iterable[str] | None = None,
             staged: Iterable[Entry] = ()) -> DataFrame:
        """Current rows of ``table`` (optionally only of some buckets), as they will be once
        the ``staged`` entries are committed."""
        schema = self.schemas[table]
        folders = self.current_folders(table) | {b: f for t, b, f in staged if t == table}
        wanted = folders if buckets is None else {b: folders.get(b) for b in buckets}
        paths = [os.path.join(f, f"bucket={b}") for b, f in wanted.items() if f]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ------------------------------------------------------------ writes
    def stage(self, table: str, rows: DataFrame,
              buckets: Iterable[str] | None = None) -> list[Entry]:
        """Write the new contents of ``buckets``, or of all that ``rows`` have, to a new folder.

        ``rows`` carries a ``bucket`` column.  Returns the commit entries: every
        listed bucket maps to the new folder, or to nothing when it is now empty.
        Which buckets have rows is seen from the names of the written files, without
        reading them.
        """
        folder = os.path.join(self.root, table, f"part-{uuid.uuid4().hex}")
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
        files = self.spark.read.schema(self.schemas[table]).parquet(folder).inputFiles()
        # Spark escapes values in folder names, and once more in the names of files.
        present = {unquote(unquote(f.split("/")[-2])).removeprefix("bucket=") for f in files}
        return [(table, b, folder if b in present else None) for b in (sorted(present) if buckets is None else buckets)]

    def commit(self, batch: int, entries: list[Entry], source: str = "") -> None:
        """Record the ``(table, bucket, folder)`` entries of one batch in one append."""
        last = self.log().agg(F.max("sequence")).first()[0] or 0
        rows = [(last + 1, source, batch, *e) for e in entries or [("_progress", "_", None)]]
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))
