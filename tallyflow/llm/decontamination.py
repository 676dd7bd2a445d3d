"""Benchmark passages inside training documents, found by a prefix-filtered set join.

A benchmark item leaks into a document where ten of its words in a row occur there; an item
of fewer words leaks where all of it does. These item-sized windows are joined to the
documents by shingles of five words (all of a window that has fewer):

1. Every place of a document whose shingle some item holds is kept, with the text of the
   shingle. This is the only step that reads the documents.
2. The shingles are ordered by rarity, counted over all documents. A window can only occur
   where its rarest shingle does, so that alone is its prefix in the join.
3. The place of the shingle within the window gives the one place where the window would
   start; it must lie inside the document and leave room for the window.
4. There the window is verified word for word: the shingles that cover it must all be found
   at their places.

Everything is a DataFrame expression. Words are runs of ASCII digits, letters and of any
characters beyond ASCII, with A to Z in lower case. A null or empty text has no words: such a
document holds nothing, such an item occurs nowhere. Each row is judged by itself, also where
ids repeat or are null. Items that share an id count as one; the words of an item without an
id are found, but it is not listed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow import session

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _from_each(found: Column, n: int) -> Column:
    """For each word the ``n`` words from it on, null beyond the end."""
    later = [F.slice(found, i + 1, F.size(found)) for i in range(1, n)]
    return F.arrays_zip(found.alias("0"), *[part.alias(str(i)) for i, part in enumerate(later, 1)])


def _joined(run: str, n: int) -> Column:
    """The first ``n`` words of a run as text; null where it has fewer."""
    parts = []
    for i in range(n):
        parts += [F.lit(" "), F.col(run)[str(i)]]
    return F.concat(*parts[1:])


def item_windows(items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """``(item_id, passage, width, offset, shingle)``: every window of every item with each
    of its shingles."""
    found = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = found.withColumn("width", F.least(F.size("words"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    cut = sized.select("item_id", "width", "words", F.explode(starts).alias("start")).select(
        "item_id", "width", F.slice("words", F.col("start"), F.col("width")).alias("words"))
    offsets = F.sequence(F.lit(0), F.col("width") - F.least(F.col("width"), F.lit(shingle)))
    placed = cut.select("item_id", "width", "words", F.explode(offsets).alias("offset"))
    part = F.slice("words", F.col("offset") + 1, F.least(F.col("width"), F.lit(shingle)))
    return placed.select("item_id", F.array_join("words", " ").alias("passage"), "width", "offset",
                         F.array_join(part, " ").alias("shingle"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as written to the shared folder, so that later joins know its true size."""
    path = session.fresh_location(df.sparkSession, "decontamination")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_places(documents: DataFrame, shingles: DataFrame, shingle: int = 5) -> DataFrame:
    """``(row, doc_id, n_words, place, shingle)``: where documents hold one of the shingles.

    Each document also has one row for itself, with a null ``shingle``.
    """
    sizes = sorted(r[0] for r in shingles.select(
        F.size(F.split("shingle", " "))).distinct().collect()) or [shingle]
    read = documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                            words(F.col("text")).alias("words"))
    runs = read.select("row", "doc_id", F.size("words").alias("n_words"),
                       F.posexplode_outer(_from_each(F.col("words"), sizes[-1])).alias("place", "run"))
    texts = F.array(*[_joined("run", n) for n in sizes])
    if len(sizes) > 1:
        runs = runs.select("row", "doc_id", "n_words", "place", F.posexplode(texts).alias("kind", "text"))
    else:
        runs = runs.select("row", "doc_id", "n_words", "place", F.lit(0).alias("kind"), texts[0].alias("text"))
    known = shingles.select(F.xxhash64("shingle").alias("known")).distinct()
    met = runs.join(known, F.xxhash64("text") == F.col("known"), "left")
    itself = (F.coalesce("place", F.lit(0)) == 0) & (F.col("kind") == 0)
    held = F.col("known").isNotNull() & F.col("text").isNotNull()
    rows = F.array_compact(F.array(F.when(itself, F.struct(F.lit(None).cast("string").alias("shingle"))),
                                   F.when(held, F.struct(F.col("text").alias("shingle")))))
    return met.where(itself | held).select("row", "doc_id", "n_words", "place", F.inline(rows))


def found_windows(places: DataFrame, windows: DataFrame) -> DataFrame:
    """``(row, start, width, passage)``: every verified occurrence of a window."""
    places = places.where("shingle is not null")
    counts = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    distinct = windows.select("passage", "width", "offset", "shingle").distinct()
    # A window with a shingle that no document holds occurs nowhere.
    known = distinct.join(counts, "shingle", "left").groupBy("passage", "width").agg(
        F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("rarest"),
        F.collect_list(F.struct("offset", "shingle")).alias("shingles"))
    prefixes = known.where("rarest.times > 0").select(
        "passage", "width", "shingles", F.col("rarest.shingle").alias("shingle"), "rarest.offset")
    start = F.col("place") - F.col("offset")
    candidates = places.join(prefixes, "shingle").where(
        (start >= 0) & (start + F.col("width") <= F.col("n_words"))).select(
        "row", start.alias("start"), "width", "passage", "shingles")
    wanted = candidates.select("row", "start", "width", "passage", F.size("shingles").alias("n"),
                               F.inline("shingles"))
    wanted = wanted.withColumn("place", F.col("start") + F.col("offset"))
    verified = wanted.join(places.select("row", "place", "shingle"), ["row", "place", "shingle"])
    return (verified.groupBy("row", "start", "width", "passage", "n").agg(F.count(F.lit(1)).alias("found"))
            .where("found = n").select("row", "start", "width", "passage"))


def find_leaks(documents: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark passage) and
    ``item_ids`` (the items found, as sorted texts)."""
    windows = _stored(item_windows(items, window, shingle))
    places = _stored(shared_places(documents, windows, shingle))
    found = _stored(found_windows(places, windows))

    end = F.col("start") + F.col("width")
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.groupBy("row", "start").agg(F.max("width").alias("width"))
    new = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    hit = spans.select("row", F.greatest(new, F.lit(0)).alias("new")).groupBy("row").agg(
        F.sum("new").alias("n_hit"))
    named = windows.select("item_id", "passage").where("item_id is not null").distinct()
    listed = (found.select("row", "passage").distinct().join(named, "passage").groupBy("row")
              .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    every = places.where("shingle is null").select("row", "doc_id", F.col("n_words").cast("long").alias("n_words"))
    return every.join(hit, "row", "left").join(listed, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
