"""Toxic spans and documents by a linear-chain conditional random field.

Each word of a text is tagged clean or toxic. A tag's weight comes from hashed
features of the word (its letters, its beginnings, its length), the weights of
neighbouring tags from a transition table; the forward-backward recursion turns them
into each word's chance of being toxic. Documents are scored by these marginals, and
words above a threshold give the offending character offsets.

Training needs tagged words. Where only documents are labelled, words are tagged
first: those that labelled-toxic documents hold so much more often than clean ones
that chance would not explain a single such word in the whole vocabulary. In toxic
documents these words are toxic, all others are clean. Texts that are copies of one
another count once there, or every word of a much-copied text would stand out.

A bounded sample of labelled texts is dealt over groups; Spark trains a model in each
and the driver joins the weights. Scoring covers whole texts of any length: the
recursion runs over blocks of words at once and is exact.

Null and empty texts score zero. Repeated rows are scored each. Further columns are
passed through; ``score`` and ``spans`` are replaced. Without toxic labels every score
is that of a model that has seen clean words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import session
from tallyflow.llm.labelled import labelled_texts
from tallyflow.llm.words import Texts, mix, slices


@dataclass(frozen=True)
class Settings:
    bits: int = 18               #: the model has two to this power feature weights
    max_documents: int = 20_000  #: labelled texts to learn from, at most
    groups: int = 8              #: models trained side by side
    passes: int = 6
    batch: int = 32              #: texts per step
    rate: float = 0.5
    l2: float = 1e-4


@dataclass(frozen=True)
class Model:
    weights: np.ndarray      #: of the toxic tag, by feature; the clean tag has none
    transitions: np.ndarray  #: [tag before, tag], as logarithms


_PARAMETERS = 5  # intercept and the four transitions, kept behind the feature weights
_BLOCK = 256


def letters(texts: Texts) -> np.ndarray:
    """A hash of each word without the signs that follow its letters."""
    d = texts.data
    letter = (d >= 128) | ((d >= 97) & (d <= 122)) | ((d >= 48) & (d <= 57))
    return texts.span_hashes(texts.starts, np.where(letter, d, 255))


def features(texts: Texts, words: np.ndarray, bits: int) -> np.ndarray:
    """Feature numbers of each word, one row per kind of feature."""
    d = texts.data.astype(np.uint64)
    length = (texts.ends - texts.starts).astype(np.uint64)
    begin, beginnings = np.zeros(len(words), np.uint64), []
    for i in range(7):
        at = np.minimum(texts.starts + i, texts.ends - 1)
        begin = begin * np.uint64(257) + np.where(length > i, d[at] + np.uint64(1), np.uint64(0))
        if i in (3, 6):
            beginnings += [mix(begin + np.uint64(i << 56)), mix(begin * np.uint64(64) + np.minimum(length, 63))]
    return (np.stack([words, *beginnings]) >> np.uint64(64 - bits)).astype(np.int64)


def _ratios(m00: np.ndarray, m01: np.ndarray, m10: np.ndarray, m11: np.ndarray) -> np.ndarray:
    """``x[t] = (m10 + m11 x[t-1]) / (m00 + m01 x[t-1])``, from x = 1 on.

    The steps of a block combine into one such map, for all blocks at once; with each
    block's start known, all blocks then run side by side.
    """
    n = len(m00)
    blocks = -(-n // _BLOCK)
    pad = [np.concatenate([m, np.full(blocks * _BLOCK - n, v)]).reshape(blocks, _BLOCK).T.copy()
           for m, v in ((m00, 1.0), (m01, 0.0), (m10, 0.0), (m11, 1.0))]
    a, b, c, d = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for p, q, r, s in zip(*pad):
        a, b, c, d = p * a + q * c, p * b + q * d, r * a + s * c, r * b + s * d
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    x, starts = 1.0, np.empty(blocks)
    for i, (e, f, g, h) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        starts[i] = x
        x = (g + h * x) / (e + f * x)
    found = np.empty((_BLOCK, blocks))
    x = starts
    for i, (p, q, r, s) in enumerate(zip(*pad)):
        x = found[i] = (r + s * x) / (p + q * x)
    return found.T.ravel()[:n]


def marginals(weight: np.ndarray, first_word: np.ndarray, transitions: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and the forward and backward ratios.

    ``weight`` is the toxic tag's weight per word; texts end where the next one's first
    word stands, and nothing passes from one to the next.
    """
    if not len(weight):
        return weight, weight, weight
    e, t = np.exp(np.clip(weight, -30, 30)), np.exp(transitions)
    start = np.zeros(len(e) + 1, dtype=bool)
    start[first_word] = True
    first, last = start[:-1], start[1:].copy()
    last[-1] = True
    forward = _ratios(np.where(first, 1, t[0, 0]), np.where(first, 0, t[1, 0]),
                      e * np.where(first, 1, t[0, 1]), e * np.where(first, 0, t[1, 1]))
    after = np.append(e[1:], 1.0)
    backward = _ratios(*(x[::-1] for x in (
        np.where(last, 1, t[0, 0]), np.where(last, 0, t[0, 1] * after),
        np.where(last, 1, t[1, 0]), np.where(last, 0, t[1, 1] * after))))[::-1]
    odds = forward * backward
    return odds / (1 + odds), forward, backward


def _telling_words(rows: DataFrame) -> np.ndarray:
    """Hashes of the words that mark toxic texts beyond chance."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"), lower=True)
            label = batch.column("label").to_numpy()
            at, runs = texts.windows(2)
            least = np.full(len(texts), 2**64 - 1, dtype=np.uint64)
            np.minimum.at(least, texts.text_of_word[at], runs)
            pairs = np.unique(np.stack([texts.text_of_word.astype(np.uint64), letters(texts)]), axis=1)
            owner = pairs[0].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[1].view(np.int64)), pa.array(least.view(np.int64)[owner]),
                 pa.array(label[owner].astype(np.int32))], ["word", "origin", "label"])

    # Copies share their least pair of words, so a word counts once for all of them.
    seen = rows.select("text", "label").mapInArrow(counted, "word long, origin long, label int").distinct()
    totals = {r["label"]: r["n"] for r in
              seen.groupBy("label").agg(F.count_distinct("origin").alias("n")).collect()}
    if not totals.get(1) or not totals.get(0):
        return np.zeros(0, np.uint64)
    share = totals[1] / (totals[0] + totals[1])
    counts = seen.groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    vocabulary = counts.count()
    p = F.col("toxic") / F.col("all")
    # Chernoff bound of the chance to see so many toxic texts among those with the word.
    surprise = F.col("all") * (p * F.log(p / share) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - share)))
                               .otherwise(0.0))
    found = counts.where((p > 0.5) & (surprise > float(np.log(vocabulary)))).select("word").toPandas()
    return np.sort(found["word"].to_numpy(np.int64).view(np.uint64))


def _train_group(rows: pd.DataFrame, telling: np.ndarray, s: Settings) -> pd.DataFrame:
    """Gradient ascent on the tags' likelihood, with a rate of its own for each weight."""
    rows = rows.sort_values("doc_id", kind="stable")
    steps = []
    for at in range(0, len(rows), s.batch):
        part = rows.iloc[at:at + s.batch]
        texts = Texts(pa.array(part["text"], pa.large_string()), lower=True)
        words = letters(texts)
        tags = np.isin(words, telling) & (part["label"].to_numpy() == 1)[texts.text_of_word]
        steps.append((features(texts, words, s.bits), texts.first_word, tags.astype(float)))
    size = 1 << s.bits
    w, n = np.zeros(size + _PARAMETERS), np.full(size + _PARAMETERS, 1e-8)
    w[size] = -3.0
    order = np.random.default_rng(0)
    for _ in range(s.passes):
        for i in order.permutation(len(steps)):
            where, first_word, tags = steps[i]
            if not len(tags):
                continue
            transitions = w[size + 1:].reshape(2, 2)
            p, forward, backward = marginals(w[where].sum(axis=0) + w[size], first_word, transitions)
            off = (p - tags) / np.sqrt(len(tags))
            used, at = np.unique(where, return_inverse=True)
            g = np.bincount(at.ravel(), np.tile(off, len(where)), minlength=len(used)) + s.l2 * w[used]
            edge = _transition_surplus(w, where, size, first_word, tags, forward, backward, transitions)
            used = np.concatenate([used, np.arange(size, size + _PARAMETERS)])
            g = np.concatenate([g, [off.sum()], edge / np.sqrt(len(tags))])
            n[used] += g * g
            w[used] -= s.rate * g / np.sqrt(n[used])
    used = np.flatnonzero(n > 1e-8)
    return pd.DataFrame({"feature": used, "weight": w[used], "say": n[used]})


def _transition_surplus(w, where, size, first_word, tags, forward, backward, transitions) -> np.ndarray:
    """Expected less seen numbers of each pair of neighbouring tags."""
    inner = np.ones(len(tags), dtype=bool)
    inner[first_word[first_word < len(tags)]] = False
    at = np.flatnonzero(inner)
    e = np.exp(np.clip(w[where[:, at]].sum(axis=0) + w[size], -30, 30))
    t = np.exp(transitions)
    before = np.stack([np.ones(len(at)), forward[at - 1]])
    after = np.stack([np.ones(len(at)), e * backward[at]])
    joint = before[:, None] * t[:, :, None] * after[None]
    expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    seen = np.bincount((2 * tags[at - 1] + tags[at]).astype(int), minlength=4).reshape(2, 2)
    return (expected - seen).ravel()


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic",
          keep: Column | None = None, settings: Settings = Settings()) -> Model:
    """Learn from the documents that ``keep`` (a condition on doc_id) holds for."""
    session.checkpoint_dir(documents.sparkSession)
    rows = labelled_texts(documents, labels, label, F.lit(True) if keep is None else keep,
                          settings.max_documents, settings.groups).checkpoint()
    telling = _telling_words(rows)
    learnt = (rows.groupBy("part").applyInPandas(lambda x: _train_group(x, telling, settings),
                                                 "feature long, weight double, say double")
              .groupBy("feature").agg(F.sum(F.col("weight") * F.col("say")).alias("total"),
                                      F.sum("say").alias("say"))
              .select("feature", (F.col("total") / F.col("say")).alias("weight"))
              .where("abs(weight) > 1e-4").toPandas())
    size = 1 << settings.bits
    weights = np.zeros(size + _PARAMETERS)
    weights[size] = -3.0
    weights[learnt["feature"].to_numpy(np.int64)] = learnt["weight"].to_numpy(np.float64)
    return Model(weights[:size + 1].astype(np.float32), weights[size + 1:].reshape(2, 2))


def score(documents: DataFrame, model: Model, threshold: float = 0.5, with_text: bool = False) -> DataFrame:
    """The documents, with or without their texts, and ``score`` and ``spans``.

    ``score`` is the chance that the text holds a toxic word, taken as its most suspect
    word's. ``spans`` lists ``(start, end)`` in bytes of UTF-8 of runs of words whose
    chance is at least ``threshold``.
    """
    kept = [f for f in documents.schema.fields
            if f.name not in ("score", "spans") and (with_text or f.name != "text")]
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType()),
                           T.StructField("spans", T.ArrayType(span))])
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names, size = [f.name for f in kept], len(model.weights) - 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches):
            texts = Texts(batch.column("text"), lower=True)
            where = features(texts, letters(texts), size.bit_length() - 1)
            weight = m.weights[size] + m.weights[where].sum(axis=0, dtype=np.float64)
            chance, _, _ = marginals(weight, texts.first_word, m.transitions)
            most = np.zeros(len(texts))
            np.maximum.at(most, texts.text_of_word, chance)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(most), _spans(texts, chance >= threshold)],
                [*names, "score", "spans"])

    return documents.select(*dict.fromkeys([*names, "text"])).mapInArrow(scored, schema)


def _spans(texts: Texts, toxic: np.ndarray) -> pa.Array:
    hit = np.flatnonzero(toxic)
    owner = texts.text_of_word[hit]
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (np.diff(hit) > 1) | (np.diff(owner) > 0)
    last = np.append(new[1:], True) if len(hit) else new
    base = texts.offsets[owner[new]]
    pairs = pa.StructArray.from_arrays([pa.array(texts.starts[hit[new]] - base),
                                        pa.array(texts.ends[hit[last]] - base)], ["start", "end"])
    offsets = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pairs)
