from math import comb

from pyspark.sql import functions as F

from tallyflow.llm import quality_rules as rules
from tests.llm.rows import ODD_TEXTS, documents, labels, sentence


def test_a_limit_is_proven_by_the_exact_binomial_chance():
    for good, rejected, limit in ((100, 0, 0.05), (300, 4, 0.05), (300, 9, 0.05), (50, 1, 0.1)):
        chance = sum(comb(good, i) * limit ** i * (1 - limit) ** (good - i) for i in range(rejected + 1))
        assert rules.proven(rejected, good, limit, chance * 1.01)
        assert not rules.proven(rejected, good, limit, chance * 0.99)
    assert not rules.proven(0, 0, 0.05, 0.05)


def test_cutoffs_reject_bad_texts_of_strata_with_enough_labels_only(spark):
    noisy = [" ".join(w + "###" for w in sentence(i).split()) for i in range(60)]
    docs = documents(spark, [*(sentence(i) for i in range(1200)), *noisy, *noisy])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 1260, "aa").otherwise("bb"))
    known = labels(spark, [(i, int(i < 1200)) for i in range(1320)], "quality")
    counts = rules.text_counts(docs)
    cutoffs = rules.choose_cutoffs(counts, known, "lang")
    assert {(s, r) for s, r, _ in cutoffs} >= {("aa", "symbols_per_word")}
    kept = {r["doc_id"]: r["kept"] for r in rules.judge(counts, cutoffs, "lang").collect()}
    assert all(kept[i] for i in range(1200))
    assert not any(kept[i] for i in range(1200, 1260))
    assert all(kept[i] for i in range(1260, 1320))  # no good text of this language is known


def test_odd_texts_have_counts_and_a_verdict(spark):
    docs = documents(spark, ODD_TEXTS, n_words=5, lang="aa")
    for table in (docs, docs.limit(0)):
        counts = rules.text_counts(table)
        cutoffs = rules.choose_cutoffs(counts, labels(spark, [], "quality"), "lang")
        rows = {r["doc_id"]: r for r in rules.judge(counts, cutoffs, "lang").collect()}
        assert len(rows) == table.count()
    rows = {r["doc_id"]: r for r in rules.judge(rules.text_counts(docs), [], "lang").collect()}
    assert rows[0]["n_words"] == 0 and rows[0]["base_failed"] and not rows[0]["kept"]
    assert rows[10]["n_words"] == rows[10]["n_repeat_words"] == 30_000
