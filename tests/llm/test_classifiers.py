import numpy as np
import pytest

from tallyflow.llm import quality_classifier, toxicity
from tallyflow.llm.labelled import crc_remainder
from tests.llm.rows import ODD_TEXTS, documents, labels, sentence

INSULTS = ["blockhead", "nitwit", "dunce"]  # made up for the test


def test_quality_is_learnt_for_documents_held_out(spark):
    texts = [sentence(i) if i % 3 else " ".join(w.upper() + "!!" for w in sentence(i).split()) for i in range(300)]
    docs = documents(spark, texts, score=7.0, label="kept")
    known = labels(spark, [(i, int(i % 3 > 0)) for i in range(300)], "quality")
    model = quality_classifier.train(docs, known, keep=crc_remainder("doc_id", 3) != 1)
    rows = quality_classifier.score(docs.withColumn("held_out", crc_remainder("doc_id", 3) == 1), model).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == 300 and len(held) > 50
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in held)
    assert rows[0]["label"] == "kept"


def test_toxic_words_are_tagged_where_they_stand(spark):
    def text(i):
        words = sentence(i, 40).split()
        if i % 4 == 0:
            words[i % 40] = INSULTS[i // 4 % 3]
        return " ".join(words)

    docs = documents(spark, [text(i) for i in range(400)])
    known = labels(spark, [(i, int(i % 4 == 0)) for i in range(400)], "toxic")
    model = toxicity.train(docs, known, keep=crc_remainder("doc_id", 5) != 0)
    rows = toxicity.score(docs, model, with_text=True).where(crc_remainder("doc_id", 5) == 0).collect()
    assert len(rows) > 50
    for r in rows:
        spans = [r["text"].encode()[s["start"]:s["end"]].decode() for s in r["spans"]]
        assert (r["score"] >= 0.5) == (r["doc_id"] % 4 == 0)
        assert spans == [w for w in r["text"].split() if w in INSULTS]


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(5)
    lengths = [1, 3, 0, 6, 2]
    first = np.cumsum([0, *lengths])
    weight, transitions = rng.normal(size=first[-1]) * 2, rng.normal(size=(2, 2))
    got = toxicity.marginals(weight, first[:-1], transitions)[0]
    for a, n in zip(first, lengths):
        total = np.zeros(2 ** n)
        tags = (np.arange(2 ** n)[:, None] >> np.arange(n)) & 1
        total += tags @ weight[a:a + n]
        for i in range(1, n):
            total += transitions[tags[:, i - 1], tags[:, i]]
        p = np.exp(total) / np.exp(total).sum()
        assert np.allclose(got[a:a + n], p @ tags)


def test_marginals_of_a_text_longer_than_a_block_do_not_depend_on_blocks():
    rng = np.random.default_rng(6)
    weight, transitions = rng.normal(size=2000), rng.normal(size=(2, 2))
    got = toxicity.marginals(weight, np.array([0]), transitions)[0]
    forward, t = np.ones((2000, 2)), np.exp(transitions)
    for i in range(2000):
        forward[i] = (forward[i - 1] @ t if i else np.ones(2)) * [1, np.exp(weight[i])]
        forward[i] /= forward[i].sum()
    back = np.ones(2)
    for i in range(1999, -1, -1):
        p = forward[i] * back
        assert np.isclose(got[i], p[1] / p.sum())
        back = t @ (back * [1, np.exp(weight[i])])
        back /= back.sum()


@pytest.mark.parametrize("operator,label", [(quality_classifier, "quality"), (toxicity, "toxic")])
def test_odd_texts_and_missing_labels_give_a_score(spark, operator, label):
    docs = documents(spark, [*ODD_TEXTS, *ODD_TEXTS[:3]])
    none = labels(spark, [(0, None), (1, 0), (1, 1)], label)
    scores = [r["score"] for r in operator.score(docs, operator.train(docs, none)).collect()]
    assert len(scores) == len(ODD_TEXTS) + 3 and all(0 <= s <= 1 for s in scores)
    known = labels(spark, [(i, i % 2) for i in range(len(ODD_TEXTS))], label)
    assert operator.score(docs, operator.train(docs, known)).count() == len(scores)
    empty = docs.limit(0)
    assert operator.score(empty, operator.train(empty, known)).count() == 0
