"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents so far and the
folder of input tables; all but the last return documents with the columns they came with.
:func:`run` applies them to the ``documents`` table and stores what each step keeps.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import session
from tallyflow.llm import packing, quality_classifier, simhash, toxicity
from tallyflow.sources.tables import read_table


def _scored_rows(docs: DataFrame, score: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents whose score meets a condition. Columns of their own that are named like
    a score's are put aside meanwhile."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("score", "spans")}
    kept = score(docs.withColumnsRenamed(aside)).where(condition)
    return kept.select([F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"), "quality")
    return _scored_rows(docs, lambda d: quality_classifier.score(d, model, with_text=True), "score >= 0.5")


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a span that is more likely toxic than not."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), "toxic")
    return _scored_rows(docs, lambda d: toxicity.score(d, model, with_text=True), "score < 0.5")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates."""
    groups = simhash.groups(docs, shingle=4, distance=4)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of at most 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = packing.token_pieces(docs.select("doc_id", "text"), file.read(), capacity=2048)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        capacity=2048)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one stored."""
    docs = read_table(spark, sf_dir, "documents")
    folder = session.fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
