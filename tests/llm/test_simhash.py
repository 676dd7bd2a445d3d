import numpy as np
import xxhash

from tallyflow.llm import simhash
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    for text in ("Ab cd", "one", "a B c D e f a b c d", sentence(4)):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_every_value_is_within_one_bit_of_its_first_anchor():
    steps = simhash.steps_to_anchors(21)
    for value in np.random.default_rng(2).integers(0, 1 << 21, 300).tolist():
        syndrome = 0
        for i in range(15):
            syndrome ^= (i + 1) * (value >> i & 1)
        assert steps[syndrome][0].bit_count() <= 1


def test_links_connect_exactly_what_lies_within_the_distance(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 12).tolist()
    points = []
    for seed in seeds:
        value = seed
        for _ in range(25):  # chains of near values, four or five bits apart
            for bit in rng.choice(64, int(rng.integers(3, 6)), replace=False).tolist():
                value ^= 1 << bit
            points.append(value)
    points = sorted(set(points))
    table = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(points)],
                                  "node long, fingerprint long")
    block = simhash.BLOCK
    want = _components(len(points), [(i, j) for i, p in enumerate(points) for j in range(i)
                                     if (p ^ points[j]).bit_count() <= 4])
    try:
        for simhash.BLOCK in (block, 1):  # whole anchors, then anchors cut into blocks
            edges = [(r["a"], r["b"]) for r in simhash.links(table, 4).collect()]
            assert _components(len(points), edges) == want
    finally:
        simhash.BLOCK = block


def _components(n, edges):
    label = list(range(n))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in edges:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def test_copies_and_near_copies_form_groups(spark):
    long = sentence(1, 400).split()
    near = " ".join([*long[:200], "other", *long[201:]])
    texts = [*ODD_TEXTS, " ".join(long), near, " ".join(long).upper(), sentence(2, 400)]
    rows = {r["doc_id"]: r["component_id"] for r in simhash.groups(documents(spark, texts, node=1)).collect()}
    n = len(ODD_TEXTS)
    assert len(rows) == len(texts)
    assert rows[0] == rows[1] == rows[2] == rows[3] == 0
    assert rows[n] == rows[n + 1] == rows[n + 2] == n and rows[n + 3] == n + 3
    assert simhash.groups(documents(spark, [])).count() == 0
