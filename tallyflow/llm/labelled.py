"""Labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_remainder(key: Column | str, divisor: int) -> Column:
    """Remainder of the CRC-32 of the key's text: a stable split of the documents."""
    return F.crc32(F.col(key).cast("string").cast("binary") if isinstance(key, str)
                   else key.cast("string").cast("binary")) % divisor


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, keep: Column,
                   limit: int | None, groups: int) -> DataFrame:
    """``(doc_id, text, label, part)`` of documents whose label is known.

    ``keep`` is a condition on ``doc_id``. Documents labelled both ways are left out.
    At most ``limit`` documents are taken, in the order of a hash of their id, so the
    choice does not depend on how the rows are stored; they are dealt over ``groups``
    parts by another hash. Because of ``limit``, the side that is broadcast is small.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & keep)
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
             .where(F.col("label") == F.col("_most")).drop("_most"))
    if limit is not None:
        known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(groups)).cast("int").alias("part")
    return (documents.select("doc_id", "text").join(known, "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                    F.col("label").cast("int").alias("label"), part))
