"""Spark session settings and the shared working folder.

Jobs that publish tables, cut lineage or keep streaming progress need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never guessed.  Only a
local session without that setting gets a fresh private folder, so tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job in this package expects.  ANSI mode stays on (Spark's
#: default); the cleaning rules rely on ``try_`` functions instead.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}

WORK_DIR_CONF = "tallyflow.work.dir"


def build_session(master: str | None = None, app_name: str = "tallyflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local
    session without one gets a new private folder; any other session must name
    one, because a machine-local folder is not visible to other executors.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if found:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(found)
        except Exception:
            pass
        return found
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    made = tempfile.mkdtemp(prefix="tallyflow-ckpt-")
    spark.sparkContext.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def work_dir(spark: SparkSession) -> str:
    """Root folder for this package's own outputs when the caller names none.

    ``tallyflow.work.dir`` wins when set; otherwise a ``tallyflow`` folder under
    the shared checkpoint folder is used.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit
    return os.path.join(checkpoint_dir(spark), "tallyflow")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under :func:`work_dir` for one run's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh location and read back.

    Cuts lineage like a checkpoint, but in compressed columns: it takes a fraction of the
    space, and each reader loads only the columns that it uses.
    """
    df.write.option("compression", "zstd").parquet(path := fresh_location(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
