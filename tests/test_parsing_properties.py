"""Property checks of the strict parsers against a plain-Python statement of the
rules, on generated text (all values are made up for the test)."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.functions.parsing import parse_date_key, strict_int

PIECES = st.sampled_from(["", " ", "  ", "+", "-", "0", "7", "12", "007", "2147483647",
                          "2147483648", "-2147483648", "-2147483649", "1,234", "12.0", "1_000",
                          "\t", "\n", "１２", "٣", "e", "n/a", "x"])
TEXTS = st.lists(PIECES, min_size=0, max_size=4).map("".join)
DATES = st.one_of(
    st.dates(min_value=datetime.date(1, 1, 1)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.tuples(st.integers(1, 9999), st.integers(1, 12), st.integers(1, 28)).map(
        lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.text(alphabet="0123456789-/ ", max_size=12))


def python_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text, flags=re.ASCII):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXTS), min_size=50, max_size=200))
def test_strict_int_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int("t")).collect()]
    assert got == [python_int(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), DATES), min_size=50, max_size=200))
def test_date_key_matches_the_rule(spark, texts):
    texts = [t for t in texts if t is None or not t.startswith("0000")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_key(F.col("t"))).collect()]
    assert got == [python_date(t) for t in texts]
