"""How the tokens of two tokenizers correspond, over a whole corpus.

A byte-level tokenizer (A, a JSON file of the ``tokenizers`` library) and a ``sentencepiece``
model (B) cut the same text at different places. Where a token of both ends at the same byte,
the text is cut into *groups*; every A token of a group is linked to every B token of it. A
pair of ids counts once for each document that holds it linked, and for each A id the pairs
with the highest count are its best translations.

Tasks work on Arrow columns: token lists are flattened with their parent indices, running
sums give each token's end within its document, and a hash join on ``(document, end)`` finds
the common ends. Linked pairs are stored with their documents, counted per task and added up
by Spark. The counts go back to the documents in two ways: the most frequent pairs, of a fixed
number, are handed to every task, all others are joined by Spark.

A reads each text after a space, because B puts one before it. A null or empty text has no
tokens, nor has one that B changes, so that its tokens do not spell the text. Strings of
special tokens are plain text. Rows are aligned each by itself, also where ids repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow import session
from tallyflow.llm.bpe import WORDS, Vocabulary
from tallyflow.llm.subwords import is_latin
from tallyflow.llm.words import slices

#: Pairs whose counts every task holds; 16 bytes each.
FREQUENT = 300_000

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<long>")


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, number: int) -> bytes:
    if model.is_byte(number):
        return bytes([int(model.id_to_piece(number)[1:-1], 16)])
    return model.id_to_piece(number).replace("▁", " ").encode()


def _marked(size: int, mark: str) -> list[str]:
    return [f"{i}{mark}" for i in range(size)]


class Aligner:
    """Encodes texts with both tokenizers and aligns what they give.

    For A, Latin texts go through the ``tiktoken`` library with the tokenizer's vocabulary,
    which gives equal ids faster, and all others through the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = Vocabulary.from_json(tokenizer_json)
        spelt_a, special = vocabulary.token_bytes, set(vocabulary.specials.values())
        self._latin = tiktoken.Encoding(
            "latin", pat_str=WORDS, special_tokens={},
            mergeable_ranks={b: i for i, b in enumerate(spelt_a) if i not in special}).encode_ordinary
        spelt_b = [_piece_bytes(self._b, i) for i in range(self._b.get_piece_size())]
        self._spelt = [pa.array(s, pa.large_binary()) for s in (spelt_a, spelt_b)]
        self._size = len(spelt_a), len(spelt_b)
        # An id is written with the mark that follows it, within a group or at its end.
        self._written = pa.array(_marked(len(spelt_a), ",") + _marked(len(spelt_a), "|")
                                 + _marked(len(spelt_b), ",") + _marked(len(spelt_b), ";"), pa.large_string())

    def _ids(self, text: str) -> list[int]:
        return self._latin(text) if is_latin(text) else self._a.encode(text, add_special_tokens=False).ids

    def _tokens(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        a = [self._ids(" " + t) if t else [] for t in texts]
        b = self._b.encode(texts, num_threads=1)
        kind = pa.large_list(pa.int64())
        lists = [pa.array(a, kind), pa.array(b, kind)]
        wrong = {i for ids, spelt in zip(lists, self._spelt) for i in self._misspelt(ids, spelt, texts)}
        if wrong:
            lists = [pa.array([[] if i in wrong else ids for i, ids in enumerate(found)], kind) for found in (a, b)]
        return lists[0], lists[1]

    @staticmethod
    def _misspelt(ids: pa.Array, spelt: pa.Array, texts: list[str]) -> Iterator[int]:
        """Texts that the joined bytes of their tokens do not give after a space."""
        joined = spelt.take(ids.flatten())
        at = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[ids.offsets.to_numpy()]
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        for i, text in enumerate(texts):
            if text and data[at[i]:at[i + 1]] != b" " + text.encode():
                yield i

    def _ends(self, ids: pa.Array, side: int) -> pa.Table:
        """Every token's document, end within it, id and position."""
        token, doc = ids.flatten(), pc.list_parent_indices(ids)
        total = pc.cumulative_sum(pc.cast(pc.binary_length(self._spelt[side].take(token)), pa.int64()))
        before = np.concatenate([[0], total.to_numpy()])[ids.offsets.to_numpy()[:-1]]
        end = pc.subtract(total, pa.array(before, pa.int64()).take(doc))
        return pa.table({"doc": doc, "end": end, "token": token, "at": np.arange(len(token))})

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns of :data:`ALIGNED` from ``n_a`` on."""
        lists = self._tokens(texts)
        a, b = (self._ends(ids, side) for side, ids in enumerate(lists))
        common = a.select(["doc", "end", "at"]).join(
            b.select(["doc", "end", "at"]), ["doc", "end"], join_type="inner", right_suffix="_b",
            use_threads=False).sort_by("at")
        last = [common["at"].to_numpy(), common["at_b"].to_numpy()]
        group_doc = common["doc"].to_numpy()
        groups = [np.searchsorted(ends, np.arange(t.num_rows)) for ends, t in zip(last, (a, b))]
        links = self._links(a, b, groups, group_doc)
        sums = links.group_by("doc", use_threads=False).aggregate([("times", "sum"), ("pair", "count")])
        n_links, n_pairs = (np.zeros(len(texts), np.int64) for _ in range(2))
        n_links[sums["doc"].to_numpy()] = sums["times_sum"].to_numpy()
        n_pairs[sums["doc"].to_numpy()] = sums["pair_count"].to_numpy()
        offsets = pa.array(np.concatenate([[0], np.cumsum(n_pairs)]).astype(np.int32))
        return {"n_a": pc.list_value_length(lists[0]), "n_b": pc.list_value_length(lists[1]),
                "n_groups": pa.array(np.bincount(group_doc, minlength=len(texts))), "n_links": pa.array(n_links),
                "groups": self._digests(lists, groups, last),
                **{name: pa.ListArray.from_arrays(offsets, links[c].combine_chunks())
                   for name, c in (("pairs", "pair"), ("times", "times"))}}

    @staticmethod
    def _links(a: pa.Table, b: pa.Table, groups: list[np.ndarray], group_doc: np.ndarray) -> pa.Table:
        """``(doc, pair, times)``: the linked id pairs of each document, in its order.

        Most groups have one token of each side. In the others equal tokens are counted before
        they are linked, so that a long group of few different tokens stays small."""
        single = np.logical_and(*[np.bincount(g, minlength=len(group_doc)) == 1 for g in groups])
        tokens = [t["token"].to_numpy() for t in (a, b)]
        pairs = tokens[0][single[groups[0]]] << 32 | tokens[1][single[groups[1]]]
        alone = pa.table({"doc": group_doc[single], "pair": pairs, "times": np.ones(len(pairs), np.int64)})
        sides = [pa.table({"group": g[~single[g]], "token": t[~single[g]]})
                 .group_by(["group", "token"], use_threads=False).aggregate([([], "count_all")])
                 for g, t in zip(groups, tokens)]
        linked = sides[0].join(sides[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
        pair = pc.bit_wise_or(pc.shift_left(linked["token"], 32), linked["token_b"])
        doc = pa.array(group_doc, pa.int64()).take(linked["group"])
        table = pa.table({"doc": doc, "pair": pair, "times": pc.multiply(linked["count_all"], linked["count_all_b"])})
        return (pa.concat_tables([alone, table]).group_by(["doc", "pair"], use_threads=False)
                .aggregate([("times", "sum")])
                .rename_columns(["doc", "pair", "times"]).sort_by("doc"))

    def _digests(self, lists: tuple[pa.Array, pa.Array], groups: list[np.ndarray],
                 last: list[np.ndarray]) -> pa.Array:
        """Digest of each document's groups as text, ``a1,a2|b1;a3|b2,b3``."""
        size_a, size_b = self._size
        a, b = (ids.flatten().to_numpy() for ids in lists)
        before_b = np.concatenate([[0], last[1] + 1])
        order = np.zeros(len(a) + len(b), np.int64)
        closes = [np.isin(np.arange(len(t)), ends, assume_unique=True) for t, ends in zip((a, b), last)]
        order[np.arange(len(a)) + before_b[groups[0]]] = a + size_a * closes[0]
        order[np.arange(len(b)) + last[0][groups[1]] + 1] = b + 2 * size_a + size_b * closes[1]
        text = self._written.take(pa.array(order))
        at = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
        at = at[sum(ids.offsets.to_numpy() for ids in lists)]
        data = memoryview(text.buffers()[2] or b"")
        return pa.array([hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(at, at[1:])])


@lru_cache(maxsize=2)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(tokenizer_json, model)


def aligned_documents(documents: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Each document's numbers of tokens, groups and links, the digest of its groups, and its
    linked pairs (A id times 2**32, plus B id) with how often each is linked."""
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in slices(batches):
            found = aligner.align(pc.fill_null(batch.column("text"), "").to_pylist())
            found = {name: pc.cast(c, pa.int64()) if name.startswith("n_") else c for name, c in found.items()}
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "doc_id": batch.column("doc_id"), **found})

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, documents)``: how many documents hold each pair linked."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.table({"pair": pc.list_flatten(batch.column("pairs"))}).group_by(
                "pair", use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["pair", "documents"]).to_batches()

    return aligned.select("pairs").mapInArrow(counted, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def align(documents: DataFrame, tokenizer_json: str, model: bytes, frequent: int = FREQUENT) -> DataFrame:
    """Per document: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to a best
    translation of their A id), ``count_sum`` (the counts of all links) and ``groups``."""
    spark = documents.sparkSession
    folder = session.fresh_location(spark, "token-alignment")
    aligned = _stored(aligned_documents(documents, tokenizer_json, model), f"{folder}/documents")
    counts = _stored(pair_counts(aligned), f"{folder}/pairs")
    a_id = F.shiftright("pair", 32)
    # One row per A id: as many as the tokenizer has.
    best = counts.groupBy(a_id.alias("a")).agg(F.max("documents").alias("most")).toPandas()
    most = np.zeros(int(best["a"].max()) + 1 if len(best) else 1, np.int64)
    most[best["a"].to_numpy(np.int64)] = best["most"].to_numpy(np.int64)
    common = counts.orderBy(F.desc("documents"), "pair").limit(frequent).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((common["pair"].to_numpy(np.int64), common["documents"].to_numpy(np.int64),
                                           most))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, most = shared.value
        for batch in batches:
            pair, times = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("pairs", "times"))
            row = pc.list_parent_indices(batch.column("pairs")).to_numpy()
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            count = documents[at[known]]
            is_best = count == most[pair[known] >> 32]
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], row[known], times[known] * is_best)
            np.add.at(sums[1], row[known], times[known] * count)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))])
            offsets = pa.array(offsets.astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in batch.schema.names},
                "pairs": pa.ListArray.from_arrays(offsets, pa.array(pair[~known])),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times[~known])),
                "n_best": sums[0], "count_sum": sums[1]})

    partly = _stored(aligned.mapInArrow(looked_up, ALIGNED + ", n_best long, count_sum long"), f"{folder}/counted")
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("documents").alias("most"))
    rest = partly.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    rest = rest.join(counts, "pair").join(highest, F.shiftright("pair", 32) == F.col("a")).groupBy("row").agg(
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("documents")).alias("more_sum"))
    return partly.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups")
