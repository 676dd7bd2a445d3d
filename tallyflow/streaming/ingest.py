"""Streaming ingest of fetched documents.

Envelopes arrive as files; each micro-batch is applied with
:func:`tallyflow.plans.incremental.apply_envelope_batch`.  The state knows which
fetches it holds, so a batch that Spark replays after a failure, or a new
checkpoint over old state, applies nothing twice and loses nothing: the clean table
after the whole stream equals the full ingest on the same input, late files and
revised refetches included (a newer fetch of a path replaces the older one
whenever it arrives).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.operators import manifest
from tallyflow.plans import incremental
from tallyflow.presets import NATIONAL, Rules
from tallyflow.streaming.state import BucketStore


def run_snapshot_stream(spark: SparkSession, envelope_dir: str, listings: DataFrame,
                        abbrevs: DataFrame, state_root: str, checkpoint: str,
                        files_per_batch: int = 1, rules: Rules = NATIONAL) -> BucketStore:
    """Consume every envelope file available now, then return the state.

    Run it again with the same ``checkpoint`` to pick up files that arrived
    since; the stream resumes after the last completed batch.  The listings
    are resolved into the manifest once, when the stream starts; restart the
    stream to pick up new listings.
    """
    _session.checkpoint_dir(spark)
    store = incremental.ingest_store(spark, state_root)
    files = _session.stored(manifest.resolve(listings, rules), "manifest")

    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.apply_envelope_batch(batch.sparkSession, store, files, abbrevs, batch,
                                         batch_id, rules)

    stream = (spark.readStream.schema(schemas.SNAPSHOT_ENVELOPES)
              .option("maxFilesPerTrigger", files_per_batch).parquet(envelope_dir))
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store
