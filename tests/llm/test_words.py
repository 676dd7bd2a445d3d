import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.quality_rules import _counts
from tallyflow.llm.words import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = st.text(st.sampled_from("ab# \n\té日\x0b\x1f"), max_size=40)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), max_size=6))
def test_words_equal_those_of_the_pattern(texts):
    found = Texts(pa.array(texts, pa.string()))
    data = found.data.tobytes()
    words = [data[a:b].decode() for a, b in zip(found.starts, found.ends)]
    by_text = [words[a:b] for a, b in zip(found.first_word, found.first_word[1:])]
    assert by_text == [WORD.findall(t or "") for t in texts]
    same = {}
    for word, value in zip(words, found.hashes.tolist()):
        assert same.setdefault(word, value) == value
    assert len(set(same.values())) == len(same)


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_counts_equal_a_plain_count(texts):
    found = _counts(Texts(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = {r for r, n in Counter(runs).items() if n > 1}
        covered = {j + k for j, r in enumerate(runs) if r in often for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": text.count("#"),
                "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_lines": len(lines)}
        assert {k: int(found[k][i]) for k in want} == want


def test_slices_of_a_column_are_read_from_their_own_offset():
    column = pa.array(["one two", "three", None, "four five six"]).slice(1)
    assert np.diff(Texts(column).first_word).tolist() == [1, 0, 3]
