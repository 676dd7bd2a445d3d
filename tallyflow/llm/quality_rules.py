"""Quality rules whose cutoffs are chosen under a guarantee.

Each text gets counts (words, signs, repeated lines and words, capitals) and from
them a rate per rule; a rule rejects texts whose rate lies above its cutoff. The
cutoffs are not set by hand. For each stratum (a language, say) and rule, cutoffs
are tried on labelled texts from the loosest to the strictest. A cutoff is allowed
while the exact (Clopper-Pearson) upper bound of the share of good texts that it
rejects stays within the limit; the first one that fails ends the sequence. The
error chance is divided by the number of rules and strata (Bonferroni), so with
the chosen confidence every limit holds at once. Of the allowed cutoffs the one
that rejects the most bad texts less good ones is taken, the loosest of equals; a rule that
catches no bad text, or has too few labels to prove anything, is not used.

Counts cover whole texts; a null text has no words. Rows are counted each, so
repeated rows get equal verdicts. A null stratum is a stratum of its own. With an
empty labels table only the base rules reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.llm.words import Texts, repeated, repeats_earlier, slices, within

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals")


def _per(count: str, of: str) -> Column:
    return F.col(count) / F.greatest(F.col(of), F.lit(1))


#: Each rule's rate (one count per another) and the cutoffs to try, from the loosest to the strictest.
RULES: dict[str, tuple[str, str, tuple[float, ...]]] = {
    "symbols_per_word": ("n_symbols", "n_words", tuple(2.0 * 0.85 ** i for i in range(32))),
    "duplicate_line_share": ("n_dup_lines", "n_lines", tuple(1 - i / 32 for i in range(1, 32))),
    "repeated_word_share": ("n_repeat_words", "n_words", tuple(1 - i / 32 for i in range(1, 32))),
    "capital_share": ("n_capitals", "word_chars", tuple(1 - i / 32 for i in range(1, 32))),
    "chars_per_word": ("word_chars", "n_words", tuple(40.0 * 0.93 ** i for i in range(32))),
}


@dataclass(frozen=True)
class Guarantee:
    most_rejected: float = 0.05  #: share of a stratum's good texts that all rules together may reject
    error: float = 0.05          #: chance that any of the limits does not hold


def text_counts(documents: DataFrame) -> DataFrame:
    """The documents without their texts, with the counts of :data:`COUNTS`."""
    kept = [f for f in documents.schema.fields if f.name != "text" and f.name not in COUNTS]
    names = [f.name for f in kept]
    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _counts(Texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *(pa.array(found[c], pa.int64()) for c in COUNTS)],
                [*names, *COUNTS])

    return documents.select(*names, "text").mapInArrow(counted, schema)


def _counts(texts: Texts) -> dict[str, np.ndarray]:
    data, size = texts.data, len(texts)
    at, hashes = texts.windows(3)
    hits = at[repeated(within(hashes, texts.text_of_word[at]))]
    covered = np.zeros(len(texts.starts), dtype=bool)
    for i in range(3):
        covered[hits + i] = True
    line_text, line_hash = texts.lines
    copies = repeats_earlier(within(line_hash, line_text))
    characters = texts.in_word & ((data & 0xC0) != 0x80)
    return {
        "n_words": np.diff(texts.first_word),
        "word_chars": texts.sums(characters, texts.offsets),
        "n_symbols": texts.sums(SYMBOLS[data], texts.offsets),
        "n_dup_lines": np.bincount(line_text[copies], minlength=size),
        "n_repeat_words": texts.sums(covered),
        "n_lines": np.bincount(line_text, minlength=size),
        "n_capitals": texts.sums((data >= 65) & (data <= 90), texts.offsets),
    }


def base_failed() -> Column:
    """Too short, or mostly made of repeated runs of words."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def proven(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether the exact upper bound of the rejected share lies within ``limit``.

    That is so when at most ``rejected`` of ``good`` would be seen with a chance of at
    most ``error`` if the true share were ``limit``.
    """
    if good <= 0 or rejected >= good:
        return False
    if rejected > limit * good:
        return False
    terms = [lgamma(good + 1) - lgamma(i + 1) - lgamma(good - i + 1)
             + i * log(limit) + (good - i) * log1p(-limit) for i in range(rejected + 1)]
    top = max(terms)
    return top + log(sum(exp(t - top) for t in terms)) <= log(error)


def _exceeded(rate: Column, cutoffs: tuple[float, ...]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: rate > cutoff))


def choose_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str,
                   guarantee: Guarantee = Guarantee()) -> list[tuple]:
    """``(stratum, rule, cutoff)`` of every rule in use.

    Spark counts the labelled texts by stratum, label, rule and the number of cutoffs
    they exceed; only these counts, whose number does not depend on that of the texts,
    come to the driver.
    """
    known = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("good"), F.max("quality").alias("_most"))
             .where("good = _most").drop("_most"))
    exceeded = [F.struct(F.lit(rule).alias("rule"), _exceeded(_per(n, of), cutoffs).alias("over"))
                for rule, (n, of, cutoffs) in RULES.items()]
    rows = (counts.where(~base_failed()).join(known, "doc_id")
            .select(F.col(stratum).alias("stratum"), "good", F.inline(F.array(*exceeded)))
            .groupBy("stratum", "good", "rule", "over").count().collect())
    strata = {r["stratum"] for r in rows}
    limit, error = (guarantee.most_rejected / len(RULES),
                    guarantee.error / (len(RULES) * max(len(strata), 1)))
    seen: dict[tuple, np.ndarray] = {}
    for r in rows:
        size = len(RULES[r["rule"]][2]) + 1
        seen.setdefault((r["stratum"], r["rule"], r["good"]), np.zeros(size, np.int64))[r["over"]] += r["count"]
    chosen = []
    for stratum_value in sorted(strata, key=lambda x: (x is None, str(x))):
        for rule, (_, _, cutoffs) in RULES.items():
            none = np.zeros(len(cutoffs) + 1, np.int64)
            good, bad = (seen.get((stratum_value, rule, g), none) for g in (1, 0))
            best, gain = None, 0
            for i, cutoff in enumerate(cutoffs):
                # A text over this cutoff is also over every stricter one.
                lost, caught = (int(x[len(cutoffs) - i:].sum()) for x in (good, bad))
                if not proven(lost, int(good.sum()), limit, error):
                    break
                if caught - lost > gain:
                    best, gain = cutoff, caught - lost
            if best is not None:
                chosen.append((stratum_value, rule, float(best)))
    return chosen


def judge(counts: DataFrame, cutoffs: list[tuple], stratum: str) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules`` (names of the rules that reject)."""
    by_rule = {rule: F.coalesce(*(F.when(F.col(stratum).eqNullSafe(F.lit(s)), F.lit(cut))
                                  for s, r, cut in cutoffs if r == rule), F.lit(float("inf")))
               for rule in {r for _, r, _ in cutoffs}}
    failed = [F.when(_per(*RULES[rule][:2]) > cut, F.lit(rule)) for rule, cut in sorted(by_rule.items())]
    failed = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return (counts.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
