"""Text probabilities under a word-pair model with interpolated modified Kneser-Ney smoothing.

Spark counts the word pairs of the training texts. Each task reduces its texts to
distinct pairs first; pairs are then summed in cells, set by the leading bits of both
words' hashes, so that even the most frequent word's pairs lie in many cells. From the
sums follow each word's own numbers: how often it occurs, how many different words
precede it, and how many follow it once, twice or more often.

Pairs and words are stored as sorted arrays of hashes, one file a cell, in the folder
that all executors share. Workers map these files into memory and look up the distinct
words and pairs of some texts at a time in sorted order, so they read the pages that
hold them and never hold the model. No count is dropped.

A pair's probability is its discounted share of what follows the first word, plus the
mass left over times the second word's share of all different pairs, itself discounted
and interpolated with an even share for each word known and one for all unknown ones.
Hashes are cut to 48 bits a word; an accidental meeting of two words is that unlikely.

A null or empty text consists of its end alone. Repeated rows count and are scored each.
Without training texts every token is unknown and has probability one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import session
from tallyflow.llm import shared_arrays
from tallyflow.llm.words import Texts, mix, slices

START, END = 1, 2  # stand before and after each text's words
_BITS = 48
_COUNT_BYTES = 16_000_000  # texts reduced to distinct pairs at once
_NUMBERS = ("count", "followed", "once", "twice", "more", "preceded")


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and its end, what stands before each, and where texts begin."""
    words = texts.hashes >> np.uint64(64 - _BITS)
    first = texts.first_word + np.arange(len(texts) + 1)
    after = np.full(len(words) + len(texts), END, dtype=np.uint64)
    inner = np.ones(len(after), dtype=bool)
    inner[first[1:] - 1] = False
    after[inner] = words
    before = np.empty_like(after)
    before[1:] = after[:-1]
    before[first[:-1]] = START
    return before, after, first


def _pair_keys(before: np.ndarray, after: np.ndarray, bits: int) -> np.ndarray:
    """64-bit keys of pairs whose leading bits are those of both words: the pair's cell."""
    b, shift = np.uint64(bits), np.uint64(_BITS - bits)
    cell = (before >> shift) << b | after >> shift
    rest = mix(before * np.uint64(0x9E3779B97F4A7C15) + after) >> np.uint64(2 * bits)
    return cell << np.uint64(64 - 2 * bits) | rest if bits else rest


def _pack(values: np.ndarray) -> bytes:
    """The lower 48 bits of each number."""
    return values.astype("<u8").view("<u2").reshape(-1, 4)[:, :3].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 4), dtype="<u2")
    wide[:, :3] = np.frombuffer(data, dtype="<u2").reshape(-1, 3)
    return wide.view("<u8").ravel()


def _by_prefix(prefix: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(prefix, from, to)`` of each run in a sorted array."""
    cuts = [0, *(np.flatnonzero(prefix[1:] != prefix[:-1]) + 1).tolist(), len(prefix)]
    for i, j in zip(cuts, cuts[1:]):
        if j > i:
            yield int(prefix[i]), i, j


@dataclass(frozen=True)
class Model:
    folder: str
    files: frozenset          #: names of the parts; cells and shards without words have none
    bits: int                 #: leading bits of a word that set its row of cells
    tokens: int               #: training tokens, ends included
    vocabulary: int           #: distinct training tokens
    pairs: int                #: distinct training pairs
    pair_discounts: tuple     #: for pairs seen once, twice, more often
    word_discounts: tuple     #: for words with one, two, more different predecessors
    spare: float              #: mass that the word discounts leave


def discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many things were seen once to four times."""
    n = [max(c, 1) for c in counts_of_counts]
    y = n[0] / (n[0] + 2 * n[1])
    found = (k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
    return tuple(min(max(d, 0.1), k) for k, d in enumerate(found, start=1))


def _count_pairs(bits: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _mapped.cache_clear()  # models that this worker has read for earlier jobs
        for batch in slices(batches, max_bytes=_COUNT_BYTES):
            parts = [_tokens(Texts(b.column("text"), lower=True))[:2] for b in slices([batch])]
            before, after = (np.concatenate(x) for x in zip(*parts))
            del parts
            # Words are looked up rather than numbered by unique(), which takes several times the memory.
            words = np.unique(np.concatenate([before, after]))
            pair = np.searchsorted(words, before).astype(np.uint64)
            pair <<= np.uint64(32)
            pair |= np.searchsorted(words, after).astype(np.uint64)
            pair.sort()
            at = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            count = np.diff(np.append(at, len(pair))).astype("<u4")
            pair = pair[at]
            del at
            before, after = words[pair >> np.uint64(32)], words[pair & np.uint64(0xFFFFFFFF)]
            del pair
            shift = np.uint64(_BITS - bits)
            cell = ((before >> shift) << np.uint64(bits) | after >> shift).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            rows = []
            for name, i, j in _by_prefix(cell[order]):
                own = order[i:j]
                new = np.flatnonzero(np.append(True, before[own][1:] != before[own][:-1]))
                rows.append((name, _pack(before[own][new]), np.diff(np.append(new, j - i)).astype("<u4").tobytes(),
                             _pack(after[own]), count[own].tobytes()))
            names = ["cell", "before", "runs", "after", "counts"]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    return counted


def _store_cell(folder: str, bits: int):
    """Sum the pairs of one cell, store them, and pass on what they say about each word."""

    def stored(group: pa.Table) -> pa.Table:
        cell = group.column("cell")[0].as_py()
        before = np.concatenate([np.repeat(_unpack(b), np.frombuffer(r, "<u4")) for b, r in
                                 zip(group.column("before").to_pylist(), group.column("runs").to_pylist())])
        after = np.concatenate([_unpack(a) for a in group.column("after").to_pylist()])
        count = np.frombuffer(b"".join(group.column("counts").to_pylist()), "<u4").astype(np.int64)
        keys = _pair_keys(before, after, bits)
        order = np.argsort(keys)
        at = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        count = np.add.reduceat(count[order], at)
        first = order[at]
        keys, before, after = keys[first], before[first], after[first]
        once = count == 1
        shared_arrays.write(folder, f"pairs-{cell}", {
            "once": keys[once], "more": keys[~once], "counts": count[~once].astype(np.uint64)})
        words = np.unique(np.concatenate([before, after]))
        a, b = np.searchsorted(words, after), np.searchsorted(words, before)
        total = {"count": np.bincount(a, count, len(words)), "followed": np.bincount(b, count, len(words)),
                 "once": np.bincount(b[once], minlength=len(words)),
                 "twice": np.bincount(b[count == 2], minlength=len(words)),
                 "more": np.bincount(b[count > 2], minlength=len(words)),
                 "preceded": np.bincount(a, minlength=len(words))}
        shard = (words >> np.uint64(_BITS - 2 * bits)).astype(np.int64)
        rows = [(name, _pack(words[i:j]), *(total[n][i:j].astype("<u8").tobytes() for n in _NUMBERS),
                 [*np.bincount(np.minimum(count, 5), minlength=6)[1:5].tolist(), 1] if i == 0 else [0] * 5)
                for name, i, j in _by_prefix(shard)]
        return pa.table([pa.array(x) for x in zip(*rows)], ["shard", "words", *_NUMBERS, "seen"])

    return stored


def _store_words(folder: str):
    """Sum and store the numbers of a shard of words; returns totals over them."""

    def stored(group: pa.Table) -> pa.Table:
        words = np.concatenate([_unpack(w) for w in group.column("words").to_pylist()])
        order = np.argsort(words)
        at = np.flatnonzero(np.append(True, words[order][1:] != words[order][:-1]))
        total = {n: np.add.reduceat(np.frombuffer(b"".join(group.column(n).to_pylist()), "<u8")
                                    .astype(np.int64)[order], at) for n in _NUMBERS}
        shared_arrays.write(folder, f"words-{group.column('shard')[0].as_py()}",
                            {"words": words[order][at], **{n: v.astype(np.uint64) for n, v in total.items()}})
        preceded = total["preceded"]
        seen = np.sum(group.column("seen").to_pylist(), axis=0)
        sums = [total["count"].sum(), (total["count"] > 0).sum(), preceded.sum(), (preceded > 2).sum(),
                *np.bincount(np.minimum(preceded, 5), minlength=6)[1:5], *seen]
        return pa.table([pa.array([[int(x) for x in (*sums, 1)]])], ["sums"])

    return stored


def train(texts: DataFrame, folder: str | None = None) -> Model:
    """Count the texts' word pairs and store the model in a new folder, by default under
    the session's shared one. The number of files follows ``spark.sql.shuffle.partitions``.

    Fails if the folder does not hold every file that the tasks wrote, for example because it
    is not shared."""
    spark = texts.sparkSession
    folder = shared_arrays.address(spark, folder or session.fresh_location(spark, "kneser-ney"))
    bits = max(1, round(np.log2(int(spark.conf.get("spark.sql.shuffle.partitions"))) / 2))
    pairs = texts.select("text").mapInArrow(
        _count_pairs(bits), "cell long, before binary, runs binary, after binary, counts binary")
    numbers = pairs.groupBy("cell").applyInArrow(
        _store_cell(folder, bits),
        f"shard long, words binary, {', '.join(f'{n} binary' for n in _NUMBERS)}, seen array<long>")
    rows = numbers.groupBy("shard").applyInArrow(_store_words(folder), "sums array<long>")
    totals = rows.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    n = [0] * 14
    for row in totals:
        n[row["pos"]] = row["n"]
    files = shared_arrays.names(folder)
    if len(files) != n[12] + n[13]:
        raise FileNotFoundError(f"{folder} holds {len(files)} of {n[12] + n[13]} parts; do all workers share it?")
    by_word, by_pair = discounts(n[4:8]), discounts(n[8:12])
    spare = (by_word[0] * n[4] + by_word[1] * n[5] + by_word[2] * n[3]) / max(n[2], 1)
    return Model(folder, files, bits, n[0], n[1], n[2], by_pair, by_word, spare if n[2] else 1.0)


@lru_cache(maxsize=1 << 17)
def _mapped(folder: str, name: str) -> dict[str, np.ndarray]:
    return shared_arrays.read(folder, name)


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are there, and where."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), dtype=bool), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    there = sorted_keys[at] == wanted
    return there, at[there]


def _word_numbers(model: Model, words: np.ndarray) -> dict[str, np.ndarray]:
    found = {n: np.zeros(len(words)) for n in _NUMBERS}
    shard = words >> np.uint64(_BITS - 2 * model.bits)
    for name, i, j in _by_prefix(shard):
        if f"words-{name}" in model.files:
            stored = _mapped(model.folder, f"words-{name}")
            there, at = _find(stored["words"], words[i:j])
            for n in _NUMBERS:
                found[n][i:j][there] = stored[n][at]
    return found


def _pair_counts(model: Model, keys: np.ndarray) -> np.ndarray:
    found = np.zeros(len(keys))
    for name, i, j in _by_prefix(keys >> np.uint64(64 - 2 * model.bits)):
        if f"pairs-{name}" in model.files:
            stored = _mapped(model.folder, f"pairs-{name}")
            found[i:j][_find(stored["once"], keys[i:j])[0]] = 1
            there, at = _find(stored["more"], keys[i:j])
            found[i:j][there] = stored["counts"][at]
    return found


def _discounted(count: np.ndarray, by: tuple) -> np.ndarray:
    return np.maximum(count - np.array([0.0, *by])[np.minimum(count, 3).astype(int)], 0)


def _scores(texts: Texts, model: Model) -> dict[str, np.ndarray]:
    before, after, first = _tokens(texts)
    words, number = np.unique(np.concatenate([before, after]), return_inverse=True)
    b, a = number[:len(before)], number[len(before):]
    w = _word_numbers(model, words)
    pair, pair_of = np.unique(b.astype(np.uint64) << np.uint64(32) | a.astype(np.uint64), return_inverse=True)
    keys = _pair_keys(words[pair >> np.uint64(32)], words[pair & np.uint64(0xFFFFFFFF)], model.bits)
    order = np.argsort(keys)
    count = np.empty(len(keys))
    count[order] = _pair_counts(model, keys[order])
    even = 1 / (model.vocabulary + 1)
    alone = _discounted(w["preceded"], model.word_discounts) / max(model.pairs, 1) + model.spare * even
    d = model.pair_discounts
    followed = np.maximum(w["followed"], 1)
    left = np.where(w["followed"] > 0, (d[0] * w["once"] + d[1] * w["twice"] + d[2] * w["more"]) / followed, 1)
    chance = _discounted(count, d)[pair_of] / followed[b] + left[b] * alone[a]
    base = np.log10((w["count"] + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))
    return {"n_tokens": np.diff(first), "n_known": texts.sums(w["count"][a] > 0, first),
            "base_score": _by_text(base[a], first), "score": _by_text(np.log10(chance), first)}


def _by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums per text; each has a token at least."""
    return np.add.reduceat(values, first[:-1]) if len(first) > 1 else np.zeros(0)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """The documents without their texts, with ``n_tokens``, ``n_known``, ``base_score`` (of
    single words with a tenth added to each count) and ``score``, as decimal logarithms.

    A text's perplexity is ``10 ** (-score / n_tokens)``.
    """
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
             T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())]
    kept = [f for f in documents.schema.fields if f.name not in ("text", *(a.name for a in added))]
    names = [f.name for f in kept]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _scores(Texts(batch.column("text"), lower=True), model)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *map(pa.array, found.values())],
                                             [*names, *found])

    return documents.select(*names, "text").mapInArrow(scored, T.StructType([*kept, *added]))
