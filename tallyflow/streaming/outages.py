"""When each feed published without interruption, followed as its records land.

Each micro-batch is reduced to its files' landing times and stored in a folder of its own,
which a replay after a failure writes again. These landings are few beside the records, and
keep sessions right whatever lands late or twice: a session ends where the next landing is
more than the allowed silence away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.functions.text import feed_of_source

LANDINGS = "feed string, landed_at timestamp, source_seq long"


def landings(records: DataFrame) -> DataFrame:
    """When each file of each feed landed."""
    return records.select(feed_of_source("source").alias("feed"), "landed_at",
                          F.col("source_seq").cast("long").alias("source_seq")).distinct()


def sessions(landed: DataFrame, silence_hours: int = 48) -> DataFrame:
    """Each feed's runs of landings that lie at most ``silence_hours`` apart, and when it resumed after each."""
    order = Window.partitionBy("feed").orderBy("landed_at")
    silent_until = F.lag("landed_at").over(order) + F.make_dt_interval(hours=F.lit(silence_hours))
    opened = landed.withColumn("_opens", (F.col("landed_at") > silent_until).cast("int"))
    # Landings at one time are peers in the window's range, so all get the number of their session.
    numbered = opened.withColumn("_session", F.coalesce(F.sum("_opens").over(order), F.lit(0)))
    found = numbered.groupBy("feed", "_session").agg(
        F.min("landed_at").alias("session_start"), F.max("landed_at").alias("session_end"),
        F.countDistinct("source_seq").alias("files"))
    resumed = F.lead("session_start").over(Window.partitionBy("feed").orderBy("session_start"))
    return found.select("feed", "session_start", "session_end", "files", resumed.alias("resumed_at"))


def run_outage_stream(spark: SparkSession, source_dir: str, location: str, checkpoint: str,
                      silence_hours: int = 48, files_per_batch: int = 1) -> DataFrame:
    """Take in every records file available now; returns the sessions of all that has landed so far."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        landings(batch).write.mode("overwrite").parquet(f"{location}/batch={batch_id}")

    stream = (spark.readStream.schema(schemas.SNAPSHOT_RECORDS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    landed = spark.read.schema(f"{LANDINGS}, batch long").parquet(location).drop("batch")
    return sessions(landed.distinct(), silence_hours)
