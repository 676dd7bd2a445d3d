import re

import pytest

from tallyflow.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def brute_force(docs, benchmark, window):
    """``(n_words, n_hit, items)`` of every document, by looking everywhere."""
    windows = {}
    for item, text in enumerate(benchmark):
        found = words(text)
        width = min(window, len(found))
        for i in range(len(found) - width + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + width]), set()).add(str(item))
    out = []
    for text in docs:
        found, hit, named = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(found) - width + 1):
                held = windows.get(tuple(found[i:i + width]))
                if held:
                    hit |= set(range(i, i + width))
                    named |= held
        out.append((len(found), len(hit), sorted(named)))
    return out


def check(spark, docs, benchmark, window=10):
    got = decontamination.find_leaks(documents(spark, docs), items(spark, benchmark), window=window).collect()
    got = [(r.n_words, r.n_hit, r.item_ids) for r in sorted(got, key=lambda r: r.doc_id)]
    assert got == brute_force(docs, benchmark, window)
    return got


def test_planted_passages_are_found_and_others_left_alone(spark):
    item = sentence(1, 25)
    nine, ten = " ".join(item.split()[3:12]), " ".join(item.split()[3:13])
    docs = [f"{sentence(2)} {item} {sentence(3)}", f"{sentence(4)} {ten.upper()}!", f"{nine} {sentence(5)}",
            sentence(6), f"{ten} and {ten}", ten.replace(" ", ", ")]
    found = check(spark, docs, [item, sentence(7, 12), "Short ITEM", ""])
    assert [r[1] for r in found] == [25, 10, 0, 0, 20, 10]


@pytest.mark.parametrize("window", [3, 7, 12])
def test_repeating_words_and_other_windows(spark, window):
    docs = ["a a a a a b a a a a a a a a a a a a", "b a b a b a b a b a b a b", "a b", "x " * 40]
    check(spark, docs, ["a a a a a a a a a a a a a", "a b a b a b a b a b a b a", "b a", "x x x x x x x x x x"], window)


def test_odd_texts_on_both_sides(spark):
    check(spark, ODD_TEXTS, ODD_TEXTS)


def test_rows_without_ids_repeated_rows_and_clashing_columns(spark):
    item = sentence(1, 12)
    rows = [(None, item), (None, "clean"), (5, item), (5, item)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, words int, row int")
    benchmark = spark.createDataFrame([(None, item, 3), (4, item, 3), (4, item, 3)], "item_id long, text string, width int")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_hit, tuple(r.item_ids)) for r in found) == [
        (0, 0, ()), (0, 12, ("4",)), (5, 12, ("4",)), (5, 12, ("4",))]


def test_empty_tables(spark):
    assert decontamination.find_leaks(documents(spark, []), items(spark, ["a"])).count() == 0
    assert [r.n_hit for r in decontamination.find_leaks(documents(spark, ["a b"]), items(spark, [])).collect()] == [0]
