"""Text quality by logistic regression on hashed word n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of weights,
once as they are written and once by their shape (letter case, digits, signs), so
that words never seen in training still tell something.
Training follows the regularised leader (FTRL-proximal: a learning rate for each
weight and an L1 penalty that keeps rare n-grams at zero). A bounded sample of
labelled texts is dealt over a few groups; Spark trains a model in each and the
driver joins their weights, giving each group's weight the say that its gradients
earned. A text's score is the sparse dot product of its n-gram counts, divided by
the root of their number, with the weights.

Null and empty texts score by the intercept alone. Repeated rows are scored each.
Further columns are passed through; one named ``score`` is replaced.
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

from tallyflow.llm.labelled import labelled_texts
from tallyflow.llm.words import Texts, mix, slices


@dataclass(frozen=True)
class Settings:
    bits: int = 18            #: the model has two to this power weights
    max_documents: int = 20_000  #: labelled texts to learn from, at most
    groups: int = 8           #: models trained side by side
    passes: int = 3
    rate: float = 0.5
    l1: float = 0.05
    l2: float = 0.01


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    intercept: float


def features(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, text)`` of every word and every pair of words, as written and by shape."""
    shapes = mix(texts.shape_hashes)
    pair_at, pairs = texts.windows(2)
    found = np.concatenate([texts.hashes, shapes, pairs, texts.windows(2, shapes)[1]])
    one, two = texts.text_of_word, texts.text_of_word[pair_at]
    return (found >> np.uint64(64 - bits)).astype(np.int64), np.concatenate([one, one, two, two])


def _train_group(rows: pd.DataFrame, settings: Settings) -> pd.DataFrame:
    """FTRL-proximal over one group's texts, in the order of a hash of their text."""
    rows = rows.sort_values("doc_id", kind="stable")
    examples = []
    for at in range(0, len(rows), 500):
        part = rows.iloc[at:at + 500]
        texts = Texts(pa.array(part["text"], pa.large_string()))
        buckets, owner = features(texts, settings.bits)
        order = np.argsort(owner, kind="stable")
        buckets, ends = buckets[order], np.searchsorted(owner[order], np.arange(len(part) + 1))
        for i, label in enumerate(part["label"]):
            where, count = np.unique(buckets[ends[i]:ends[i + 1]], return_counts=True)
            examples.append((where, count / np.sqrt(max(count.sum(), 1)), int(label)))
    size = 1 << settings.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for i in order.permutation(len(examples)):
            where, x, label = examples[i]
            where, x = np.append(where, size), np.append(x, 1.0)
            w = _weights(z[where], n[where], settings)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - label) * x
            z[where] += g - (np.sqrt(n[where] + g * g) - np.sqrt(n[where])) / settings.rate * w
            n[where] += g * g
    w = _weights(z, n, settings)
    used = np.flatnonzero(n)
    return pd.DataFrame({"bucket": used, "weight": w[used], "say": n[used]})


def _weights(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    pull = np.sign(z) * s.l1 - z
    return np.where(np.abs(z) <= s.l1, 0.0, pull / ((1 + np.sqrt(n)) / s.rate + s.l2))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality",
          keep: Column | None = None, settings: Settings = Settings()) -> Model:
    """Learn ``label`` from the documents that ``keep`` (a condition on doc_id) holds for.

    Without any labelled text the model gives every text a score of 0.5.
    """
    rows = labelled_texts(documents, labels, label, F.lit(True) if keep is None else keep,
                          settings.max_documents, settings.groups)
    learnt = (rows.groupBy("part").applyInPandas(lambda x: _train_group(x, settings),
                                                 "bucket long, weight double, say double")
              .groupBy("bucket").agg(F.sum(F.col("weight") * F.col("say")).alias("total"),
                                     F.sum("say").alias("say"))
              .select("bucket", (F.col("total") / F.col("say")).alias("weight"))
              .where("weight != 0").toPandas())
    weights = np.zeros((1 << settings.bits) + 1)
    weights[learnt["bucket"].to_numpy(np.int64)] = learnt["weight"].to_numpy(np.float64)
    return Model(weights[:-1].astype(np.float32), float(weights[-1]))


def score(documents: DataFrame, model: Model, with_text: bool = False) -> DataFrame:
    """The documents, with or without their texts, and ``score``: the chance of label 1."""
    kept = [f for f in documents.schema.fields if f.name != "score" and (with_text or f.name != "text")]
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)
    bits = int(len(model.weights)).bit_length() - 1
    names = [f.name for f in kept]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value.weights, shared.value.intercept
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            buckets, owner = features(texts, bits)
            dot = np.bincount(owner, weights[buckets], minlength=len(texts))
            count = np.bincount(owner, minlength=len(texts))
            margin = intercept + dot / np.sqrt(np.maximum(count, 1))
            value = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(value)],
                                             [*names, "score"])

    return documents.select(*dict.fromkeys([*names, "text"])).mapInArrow(scored, schema)
