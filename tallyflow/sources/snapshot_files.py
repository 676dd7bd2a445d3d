"""Snapshot files in a folder tree, read without a listing.

Each file stands in ``listing_id=<id>/``, is named ``path=<path as listed>``, with its special
characters as ``=`` and their hexadecimal bytes, and holds the fetched envelope as JSON:
``{"payload": {"blob": {"rawLines": [...]}}}``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.presets import NATIONAL, Rules


def write_snapshot_files(documents: DataFrame, folder: str) -> None:
    """Store ``(listing_id, path, payload)`` rows, one file each.

    The tasks write the files themselves: Spark's own writer would need a folder for every
    file.  A file gets its name once it is whole, so a repeated task only writes it again.
    """
    target = documents.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = target.getFileSystem(documents.sparkSession.sparkContext._jsc.hadoopConfiguration())
    root = store.makeQualified(target).toUri().toString()

    def write(rows: Iterable[Row]) -> None:
        files, top = fs.FileSystem.from_uri(root)
        made = set()
        for row in rows:
            parent, name = f"{top}/listing_id={row.listing_id}", "path=" + quote(row.path, safe="").replace("%", "=")
            if parent not in made:
                files.create_dir(parent, recursive=True)
                made.add(parent)
            unfinished = f"{parent}/.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as out:
                out.write(row.value.encode())
            files.move(unfinished, f"{parent}/{name}")

    documents.select("listing_id", "path", F.to_json(F.struct("payload")).alias("value")).foreachPartition(write)


def read_snapshot_files(spark: SparkSession, folder: str, rules: Rules = NATIONAL) -> DataFrame:
    """``(listing_id, date_key, path, source, manifest_pos, text)`` of the files to load.

    The date key is the first ten characters of the file's name.  Per listing and date key
    the last file by name, then path, counts; an aliased key takes the file of its alias.
    ``text`` is null where a file is no envelope.  Files rank by date key, so the order in
    which storage lists them does not matter.  Every file is opened once.
    """
    try:
        escaped = F.replace(F.substring("_metadata.file_name", len("path=") + 1, 10_000), F.lit("="), F.lit("%"))
        files = spark.read.schema("value string, listing_id bigint").text(folder, wholetext=True).select(
            "listing_id", F.url_decode(escaped).alias("path"), "value")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], "listing_id bigint, path string, value string")
    name = F.element_at(F.split("path", "/"), -1)
    key = F.substring(name, 1, 10)
    keys = [F.struct(key.alias("date_key"), F.lit(0).alias("aliased")),
            *[F.when(key == source, F.struct(F.lit(target).alias("date_key"), F.lit(1).alias("aliased")))
              for source, target in rules.manifest_aliases.items()]]
    keyed = files.select("*", name.alias("name"), F.explode(F.array_compact(F.array(*keys))).alias("k"))
    chosen = keyed.groupBy("listing_id", "k.date_key").agg(
        F.max_by(F.struct("path", "value"), F.struct("k.aliased", "name", "path")).alias("file"))
    rank = F.row_number().over(Window.partitionBy("listing_id").orderBy("date_key")) - 1
    envelope = F.from_json("file.value", schemas.SNAPSHOT_ENVELOPES["payload"].dataType.simpleString()
                           .join(("struct<payload:", ">")))
    return chosen.select(
        "listing_id", "date_key", "file.path", rank.cast("int").alias("manifest_pos"),
        F.array_join(envelope["payload"]["blob"]["rawLines"], "").alias("text"),
        F.concat_ws("/", F.lit(folder.rstrip("/")), "listing_id", "file.path").alias("source"),
        F.lit(None).cast("long").alias("fetch_id"))
