"""Token counts of texts, kept in a cache by the digests of text and tokenizer.

Each text is named by its SHA-256 digest, each tokenizer by that of its file. Texts
whose digest is in the cache are looked up; of all others each distinct text is encoded
once, and its count is appended to the cache. A new tokenizer version has a new digest
and so never meets old counts.

The cache is a Parquet table, partitioned by tokenizer, that all executors can reach.
Appended files appear when their job commits; counts that two runs append for one text
are equal, and readers take one of them.

A null text counts as empty: no bytes, no tokens. Repeated rows are counted each. Special
strings inside texts are handled as the tokenizer does by default.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from tokenizers import Tokenizer

from tallyflow import session
from tallyflow.llm.bpe import WORDS, Vocabulary
from tallyflow.llm.subwords import Remembered, is_latin, piece_text, pieces
from tallyflow.llm.words import slices

CACHE_SCHEMA = "content string, n_tokens long, tokenizer string"


def read_cache(documents: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """``(content, n_tokens)`` stored for one tokenizer; empty where nothing is stored yet."""
    spark = documents.sparkSession
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return (stored.where(F.col("tokenizer") == tokenizer).groupBy("content")
            .agg(F.max("n_tokens").alias("n_tokens")))


class TokenCounter:
    """Counts a text's tokens under a byte-level tokenizer, by its space-separated pieces.

    Latin pieces are encoded by the ``tiktoken`` library with the tokenizer's vocabulary, all
    others and texts with special strings by the ``tokenizers`` library; both agree.
    """

    def __init__(self, tokenizer_json: str):
        self._whole = Tokenizer.from_str(tokenizer_json)
        vocabulary = Vocabulary.from_json(tokenizer_json)
        self._specials = list(vocabulary.specials)
        ranks = {b: i for i, b in enumerate(vocabulary.token_bytes) if i not in vocabulary.specials.values()}
        self._encode = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._known = Remembered(self._piece)

    def _piece(self, piece: str) -> int:
        text = piece_text(piece)
        return len(self._encode(text)) if is_latin(text) else self._library(text)

    def _library(self, text: str) -> int:
        return len(self._whole.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        # Around a special string white space may split differently.
        if any(s in text for s in self._specials):
            return self._library(text)
        self._known.tidy()
        return sum(map(self._known.__getitem__, pieces(text)))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks of a worker."""
    return TokenCounter(tokenizer_json)


def encode_counts(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(content, n_tokens)`` of the texts; copies that come together are encoded once."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in slices(batches):
            texts = dict(zip(batch.column("content").to_pylist(), batch.column("text").to_pylist()))
            counts = [counter.count(t) for t in texts.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(counts, pa.int64())],
                                             ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(counted, "content string, n_tokens long")


def token_counts(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every document; encodes what the cache lacks."""
    session.checkpoint_dir(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    named = documents.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))
    keyed = named.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()
    # One document stands for each distinct text that the cache lacks.
    missing = (keyed.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
               .join(read_cache(documents, cache_path, version), "content", "left_anti"))
    chosen = missing.select(F.col("doc_id").alias("_doc_id"), F.col("content").alias("_content"))
    texts = named.join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("content") == F.col("_content")))
    # Copies that share an id, or have none, are all found; one count of them is kept.
    (encode_counts(texts, tokenizer_json).dropDuplicates(["content"]).withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_path))
    # Once the counts are stored by themselves, adaptive execution can split the join for a
    # text with very many copies.
    counts = read_cache(documents, cache_path, version).checkpoint()
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
