"""Near-duplicate texts by SimHash fingerprints, linked through anchor points.

A text's fingerprint holds, for each of 64 bits, the majority among the hashes of its
word shingles. Texts whose fingerprints differ in few bits are linked, and linked
texts form groups.

To find the links without comparing all pairs, the 64 bits are cut into parts, so
many that two linked fingerprints differ by at most one bit in some part. In each part
the words of a covering code are the anchors: a Hamming code on 15 bits, the other
bits as they are, so every value lies within one bit of its nearest anchor. A
fingerprint goes to every anchor within the covering radius plus one, and its nearest
anchor is its home. Two linked fingerprints thus meet at the home of either, where
all 64 bits are compared.

Equal fingerprints are linked through one representative. An anchor with very many
fingerprints is cut into blocks that are compared pairwise in separate tasks, and each
task returns a spanning forest of the links it found, never all pairs.

A null text counts as empty; texts without words have the fingerprint zero and are
linked like any other. Repeated ``doc_id`` values belong to one node: links of either
row hold for both. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import session
from tallyflow.llm.words import slices
from tallyflow.operators.graph import connected_components

#: Fingerprints that an anchor's block holds, at most on average.
BLOCK = 4096
_PAIRS_AT_ONCE = 2_000_000
_CODED = 15  # bits under the Hamming code


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles under XXH64 with seed 42."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    first = starts[:max(len(words) - shingle + 1, 1)].tolist()
    last = (starts[min(shingle, len(words)):] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], 42) for i, j in zip(first, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint's 64 bits as a signed long."""
    key = documents.schema["doc_id"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(
        hashed, T.StructType([key, T.StructField("fingerprint", T.LongType())]))


def parts(distance: int) -> list[tuple[int, int]]:
    """``(first bit, bits)`` of so many parts that one of them differs by one bit at most."""
    n = distance // 2 + 1
    if 64 // n < _CODED:
        raise ValueError(f"a distance of {distance} bits leaves parts of under {_CODED} bits")
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def steps_to_anchors(bits: int) -> list[list[int]]:
    """For each syndrome of the Hamming code, the bits to flip to reach each anchor within
    two bits; the nearest anchor comes first."""
    flips = [0, *(1 << i for i in range(bits)),
             *(1 << i | 1 << j for i in range(bits) for j in range(i))]
    found: list[list[int]] = [[] for _ in range(_CODED + 1)]
    for flip in flips:
        syndrome = 0
        for i in range(_CODED):
            syndrome ^= (i + 1) * (flip >> i & 1)
        found[syndrome].append(flip)
    return found


def _syndrome(value: Column) -> Column:
    """Which of the 15 coded bits to flip to reach a word of the code; 0 for none."""
    total = F.lit(0)
    for k in range(4):
        mask = sum(1 << i for i in range(_CODED) if (i + 1) >> k & 1)
        total = total + F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    return total


def near_anchors(points: DataFrame, distance: int) -> DataFrame:
    """Each ``(node, fingerprint)`` at all its anchors: ``(part, anchor, home, ...)``."""
    placed = []
    for number, (first, bits) in enumerate(parts(distance)):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << bits) - 1))
        table = F.array(*(F.array(*map(F.lit, flips)) for flips in steps_to_anchors(bits)))
        flips = F.element_at(table, (_syndrome(value) + 1).cast("int"))
        placed.append(_placed(flips, value, number))
    return points.select("node", "fingerprint", F.inline(F.concat(*placed)))


def _placed(flips: Column, value: Column, part: int) -> Column:
    return F.transform(flips, lambda flip, i: F.struct(
        F.lit(part).alias("part"), value.bitwiseXOR(flip.cast("long")).alias("anchor"),
        (i == 0).alias("home")))


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Cut anchors with many fingerprints into blocks: homes of block i meet all of block j."""
    crowded = (placed.groupBy("part", "anchor").count().where(F.col("count") > BLOCK)
               .select("part", "anchor", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)

    def cell(i: Column, j: Column, home: Column, other: bool) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), home.alias("home"), F.lit(other).alias("other"))

    no = F.lit(False)
    cells = F.when(F.col("blocks").isNull(), F.array(cell(F.lit(0), F.lit(0), F.col("home"), True)))
    cells = cells.otherwise(F.concat(
        F.transform(every, lambda i: cell(i, own, no, True)),
        F.when(F.col("home"), F.transform(every, lambda j: cell(own, j, F.col("home"), False)))
        .otherwise(F.array().cast("array<struct<i:int,j:int,home:boolean,other:boolean>>"))))
    return (placed.join(crowded, ["part", "anchor"], "left")
            .select("part", "anchor", "node", "fingerprint", F.inline(cells)))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each end of the edges to the smallest one it reaches: as many edges as needed."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[u], label[v])
        new = label.copy()
        for x in (u, v, label[u], label[v]):
            np.minimum.at(new, x, least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _meetings(key_starts: np.ndarray, home: np.ndarray, other: np.ndarray,
              fingerprint: np.ndarray, node: np.ndarray, distance: int) -> Iterator[tuple]:
    """Links between the homes and the other rows of each anchor, some pairs at a time."""
    group = np.cumsum(key_starts) - 1
    homes, others = np.flatnonzero(home), np.flatnonzero(other)
    first = np.searchsorted(group[others], group[homes], side="left")
    count = np.searchsorted(group[others], group[homes], side="right") - first
    total = np.cumsum(count)
    at = 0
    while at < len(homes):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _PAIRS_AT_ONCE)))
        n = count[at:end]
        left = np.repeat(homes[at:end], n)
        right = others[np.arange(n.sum()) + np.repeat(first[at:end] - (np.cumsum(n) - n), n)]
        near = np.bitwise_count(fingerprint[left] ^ fingerprint[right]) <= distance
        near &= node[left] != node[right]
        if near.any():
            yield forest(node[left[near]], node[right[near]])
        at = end


def links(points: DataFrame, distance: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all ``(node, fingerprint)`` within ``distance`` bits."""
    key = ["part", "anchor", "i", "j"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _then_none(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                table = table if rest is None else pa.concat_tables([rest, table])
            elif rest is not None:
                table = rest
            else:
                return
            keys = np.stack([table.column(k).to_numpy().astype(np.int64) for k in key])
            new = np.ones(table.num_rows, dtype=bool)
            new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
            # The last anchor may go on in the next batch.
            end = table.num_rows if batch is None else int(np.flatnonzero(new)[-1])
            rest = table.slice(end)
            ready = table.slice(0, end)
            home, other, bits, node = (ready.column(c).to_numpy() for c in
                                       ("home", "other", "fingerprint", "node"))
            found = list(_meetings(new[:end], home, other, bits.view(np.uint64), node, distance))
            if found:
                a, b = forest(*(np.concatenate(x) for x in zip(*found)))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (_in_blocks(near_anchors(points, distance)).repartition(*key)
            .sortWithinPartitions(*key).mapInArrow(compared, "a long, b long"))


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest ``doc_id`` that chains of
    links reach from each document, itself included. ``doc_id`` must be a long."""
    session.checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle).checkpoint()
    points = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(links(points, distance), "a", "b")
    component = points.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
