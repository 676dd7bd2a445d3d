"""Small tables that the tests build, odd rows among them."""

import random

WORDS = "the of and to in river stone garden window letter morning travel winter music paper engine".split()


def sentence(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


#: Texts that break careless code: missing, empty, blank, short, foreign, very long.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "é", "日本語 テキスト", "x\x00y", "a  b\n\n c ", "😀 " * 50,
             "word " * 30_000, "unbroken" * 5_000]


def documents(spark, texts, **columns):
    """``doc_id`` from 0 on, ``text`` and further columns with one value for all rows."""
    rows = [(i, t, *columns.values()) for i, t in enumerate(texts)]
    kinds = {int: "long", str: "string", float: "double"}
    more = "".join(f", {n} {kinds[type(v)]}" for n, v in columns.items())
    return spark.createDataFrame(rows, f"doc_id long, text string{more}")


def labels(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")
