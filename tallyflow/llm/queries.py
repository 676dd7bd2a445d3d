"""Ready-to-run corpus queries: each takes a session and the folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import session
from tallyflow.llm import (
    bpe,
    conversation_trie,
    decontamination,
    html_wrappers,
    kneser_ney,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
)
from tallyflow.llm.labelled import crc_remainder
from tallyflow.sources.tables import read_table


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good text, learnt from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    fold = crc_remainder("doc_id", 3)
    model = quality_classifier.train(documents, read_table(spark, tables_dir, "labels"),
                                     "quality", keep=fold != 1)
    scored = quality_classifier.score(documents.withColumn("held_out", fold == 1), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it, with cutoffs that
    are proven to reject few good texts of any language."""
    session.checkpoint_dir(spark)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    counts = quality_rules.text_counts(documents).checkpoint()
    cutoffs = quality_rules.choose_cutoffs(counts, read_table(spark, tables_dir, "labels"), "lang")
    judged = quality_rules.judge(counts, cutoffs, "lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "failed_rules")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = simhash.groups(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being toxic and its toxic spans, learnt from four fifths
    of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    fold = crc_remainder("doc_id", 5)
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels"), "toxic", keep=fold != 0)
    scored = toxicity.score(documents.withColumn("held_out", fold == 0), model)
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _tokenizer_json(name: str) -> str:
    with open(_tokenizer(name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables_dir: str, cache_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more tokens than ``limit``.

    Without a ``cache_path`` the counts go to a new cache, so every text is encoded.
    """
    cache_path = cache_path or session.fresh_location(spark, "token-counts")
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"),
                                       _tokenizer("byte_bpe_50k.json"), cache_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as the number of tokens and digests of the
    ids and of the decoded text."""
    tokenizer = _tokenizer_json("byte_bpe_50k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, tokenizer).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 2048 tokens."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(documents, _tokenizer_json("word_bpe_49k.json"), capacity=2048)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("ids").alias("ids_crc32")), capacity=2048)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", crc_remainder("doc_id", 10) == 0)
    model = kneser_ney.train(documents.where("not held_out"))
    return kneser_ney.score(documents, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = html_wrappers.extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest others of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0, k=10)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words stand in passages of ten words or more that it
    shares with benchmark items, and which items those are."""
    found = decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def conversation_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a cache of shared beginnings would save, for each beginning of a conversation."""
    return conversation_trie.prefix_trie(read_table(spark, tables_dir, "conversations"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, where their tokens meet, and
    how common the pairs of tokens that this links are."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = token_alignment.align(read_table(spark, tables_dir, "documents"),
                                  _tokenizer_json("byte_bpe_50k.json"), model)
    return found.withColumnRenamed("groups", "groups_sha256")
