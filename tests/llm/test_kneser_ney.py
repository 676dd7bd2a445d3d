import tracemalloc
from collections import Counter
from dataclasses import replace
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import kneser_ney, shared_arrays
from tests.llm.rows import ODD_TEXTS, documents, sentence


def pairs_of(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return list(zip(["<s>", *words], [*words, "</s>"]))


def test_scores_equal_a_plain_model(spark):
    texts = [*ODD_TEXTS, *(sentence(i, 30) for i in range(120)), sentence(1, 30)]
    docs = documents(spark, texts, score=1.0).withColumn("held_out", F.col("doc_id") % 7 == 0)
    model = kneser_ney.train(docs.where("not held_out"))
    rows = {r["doc_id"]: r for r in kneser_ney.score(docs, model).collect()}

    pairs = Counter(p for i, t in enumerate(texts) if i % 7 for p in pairs_of(t))
    words, before = Counter(), Counter()
    for (_, w), n in pairs.items():
        words[w] += n
        before[w] += 1
    total, size = sum(words.values()), len(words)
    assert (model.tokens, model.vocabulary, model.pairs) == (total, size, len(pairs))
    by_pair, by_word = (kneser_ney.discounts([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)])
                        for c in (pairs, before))

    def taken(n, by):
        return by[min(n, 3) - 1] if n else 0

    def chance(a, b):
        spare = sum(taken(n, by_word) for n in before.values()) / len(pairs)
        alone = (before[b] - taken(before[b], by_word)) / len(pairs) + spare / (size + 1)
        follow = [n for (x, _), n in pairs.items() if x == a]
        if not follow:
            return alone
        n = pairs[a, b]
        return (n - taken(n, by_pair)) / sum(follow) + sum(taken(m, by_pair) for m in follow) / sum(follow) * alone

    for i in (*range(10), 14, 21, 50, len(texts) - 1):
        own = pairs_of(texts[i])
        assert rows[i]["n_tokens"] == len(own) and rows[i]["n_known"] == sum(b in words for _, b in own)
        assert isclose(rows[i]["base_score"],
                       sum(log10((words[b] + 0.1) / (total + 0.1 * (size + 1))) for _, b in own), rel_tol=1e-9)
        assert isclose(rows[i]["score"], sum(log10(chance(a, b)) for a, b in own), rel_tol=1e-9, abs_tol=1e-9)


def test_without_training_texts_every_token_has_probability_one(spark):
    docs = documents(spark, ODD_TEXTS)
    model = kneser_ney.train(docs.limit(0))
    assert {r["score"] for r in kneser_ney.score(docs, model).collect()} == {0.0}
    assert kneser_ney.score(docs.limit(0), model).count() == 0


def test_counts_beyond_32_bits_are_kept(tmp_path):
    folder, bits, word, n = str(tmp_path), 1, np.array([5], dtype=np.uint64), 4_000_000_000
    one = np.array([1], "<u4").tobytes()
    packed = kneser_ney._pack(word)
    part = {"cell": 0, "before": packed, "runs": one, "after": packed, "counts": np.array([n], "<u4").tobytes()}
    numbers = kneser_ney._store_cell(folder, bits)(pa.Table.from_pylist([part] * 3))
    # Another cell's numbers of the same word.
    sums = kneser_ney._store_words(folder)(pa.concat_tables([numbers, numbers]))
    assert sums.column("sums")[0].as_py()[0] == 6 * n
    model = kneser_ney.Model(folder, shared_arrays.names(folder), bits, 6 * n, 1, 1, (0.5, 1, 1.5), (0.5, 1, 1.5), 0.5)
    found = kneser_ney._word_numbers(model, word)
    assert found["count"].tolist() == found["followed"].tolist() == [6 * n]
    assert kneser_ney._pair_counts(model, kneser_ney._pair_keys(word, word, bits)).tolist() == [3 * n]


def test_a_missing_part_is_an_error(spark):
    docs = documents(spark, [sentence(i) for i in range(5)])
    model = kneser_ney.train(docs)
    assert "://" in model.folder or model.folder.startswith("file:")
    elsewhere = replace(model, folder=model.folder + "-of-another-machine")
    with pytest.raises(Exception, match="is missing in"):
        kneser_ney.score(docs, elsewhere).collect()


def test_counting_pairs_takes_few_times_the_memory_of_the_texts():
    words = np.random.default_rng(1).integers(0, 20_000, (9_000, 300)).astype(str)
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(w) for w in words])], ["text"])
    tracemalloc.start()
    try:
        for _ in kneser_ney._count_pairs(4)(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 18 * batch.nbytes
    finally:
        tracemalloc.stop()
