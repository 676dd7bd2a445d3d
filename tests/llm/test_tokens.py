import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow import session
from tallyflow.llm import bpe, packing, token_counts
from tallyflow.llm.word_tokens import WordEncoder
from tests.llm.rows import ODD_TEXTS, documents, sentence

PARTS = [" ", "  ", "\n", "\t", "A", "aa", "b", "'s", "1", "É", "!", "<|endoftext|>", "<|EndOfText|>", "\xa0", "ing",
         "the", "　", "\x1f", "İ", "ΑΣ", "ß", "́", "漢字", "😀", "½", "\x00", "_"]


def tokenizer_path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def source(name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def mixed_texts():
    """Corrupted text made up for the test: any order of characters that tokenizers treat specially."""
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(4000)] + [t or "" for t in ODD_TEXTS]


def test_pair_index_encodes_as_the_library_and_decodes_back(mixed_texts):
    library, codec = Tokenizer.from_str(source("byte_bpe_50k.json")), bpe.Codec(source("byte_bpe_50k.json"))
    for text, ids in zip(mixed_texts, codec.encode(mixed_texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids.tolist()) == text


def test_pieces_are_counted_as_the_library_does(mixed_texts):
    library = Tokenizer.from_str(source("byte_bpe_50k.json"))
    counter = token_counts.TokenCounter(source("byte_bpe_50k.json"))
    assert [counter.count(t) for t in mixed_texts] == \
        [len(library.encode(t, add_special_tokens=False)) for t in mixed_texts]


def test_words_are_encoded_as_the_library_does(mixed_texts):
    library, words = Tokenizer.from_str(source("word_bpe_49k.json")), WordEncoder(source("word_bpe_49k.json"))
    for text in mixed_texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoded_documents_decode_to_their_texts(spark):
    docs = documents(spark, [*ODD_TEXTS, *ODD_TEXTS], ids="other", n_tokens=3)
    encoded = bpe.encode(docs, source("byte_bpe_50k.json"))
    rows = bpe.decode(encoded, source("byte_bpe_50k.json")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate((t or "") for t in 2 * ODD_TEXTS))
    assert bpe.encode(docs.limit(0), source("byte_bpe_50k.json")).count() == 0


def test_only_texts_that_the_cache_lacks_are_encoded(spark):
    path, cache = tokenizer_path("byte_bpe_50k.json"), session.fresh_location(spark, "counts")
    library = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "twice", "twice"]

    def want(texts):
        return {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                for i, t in enumerate(texts)}

    def got(texts):
        rows = token_counts.token_counts(documents(spark, texts, content="x", n_tokens=9), path, cache).collect()
        return {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows}

    assert got([]) == {}
    assert got(texts) == want(texts)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() == len({t or "" for t in texts})
    assert got([*texts, "new"]) == want([*texts, "new"])
    assert spark.read.parquet(cache).count() == stored.count() + 1
    # A stored count is used as it is, for its own tokenizer only.
    fake = [("twice", 77, "another tokenizer"), ("twice", 78, spark.read.parquet(cache).first()["tokenizer"])]
    other = spark.createDataFrame(fake, "text string, n_tokens long, tokenizer string")
    (other.select(F.sha2("text", 256).alias("content"), "n_tokens", "tokenizer")
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    assert got(["twice"]) == {0: (5, 78)}


def test_texts_without_an_id_are_counted(spark):
    path, cache = tokenizer_path("byte_bpe_50k.json"), session.fresh_location(spark, "counts")
    rows = [(None, "without"), (None, "without"), (None, "nor this"), (1, "twice"), (1, "twice"), (2, "without")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    library = Tokenizer.from_file(path)
    want = [(i, len(t), len(library.encode(t, add_special_tokens=False).ids)) for i, t in rows]
    got = map(tuple, token_counts.token_counts(docs, path, cache).collect())
    assert sorted(got, key=str) == sorted(want, key=str)
    assert spark.read.parquet(cache).count() == 3


def fewest(lengths, capacity):
    """The fewest sequences that hold all lengths, by trying everything."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in {r: j for j, r in enumerate(rooms) if r >= lengths[i]}.values():
            place(i + 1, [r - lengths[i] if k == j else r for k, r in enumerate(rooms)])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_place_every_piece_and_fixed_sequences_lose_nothing():
    rng = np.random.default_rng(1)
    for _ in range(250):
        capacity = int(rng.integers(4, 40))
        lengths = np.sort(rng.integers(1, capacity + 1, int(rng.integers(1, 9))))[::-1]
        values, counts = np.unique(lengths, return_counts=True)
        plan = packing.Plan(dict(zip(values.tolist(), counts.tolist())), capacity)
        rank = np.concatenate([np.arange(c) for c in counts])
        length = np.repeat(values, counts)
        sequence, offset = plan.positions(length, rank)
        for s in range(plan.sequences):
            own = np.flatnonzero(sequence == s)
            own = own[np.argsort(offset[own])]
            assert len(own) and (offset[own] == np.cumsum([0, *length[own][:-1]])).all()
            assert length[own].sum() <= capacity
        rest = length[sequence >= plan.fixed].tolist()[::-1]
        assert plan.fixed + fewest(rest, capacity) == fewest(lengths.tolist(), capacity)


def test_documents_are_cut_and_packed_whole(spark):
    docs = documents(spark, [*ODD_TEXTS, *(sentence(i, 5 + i % 90) for i in range(200))], length=1, extra="x")
    pieces = packing.token_pieces(docs, source("word_bpe_49k.json"), capacity=512)
    rows = packing.pack(pieces, capacity=512).collect()
    library = Tokenizer.from_str(source("word_bpe_49k.json"))
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for d in docs.collect():
        own = sorted(by_document[d["doc_id"]], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*library.encode(d["text"] or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == list(range(0, len(ids), 512)) and own[0]["extra"] == "x"
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) <= 512
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 512) + 1
    assert packing.pack(pieces.limit(0), capacity=512).count() == 0
