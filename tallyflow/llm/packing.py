"""Pack documents into as few token sequences of a fixed capacity as possible.

Documents are encoded, ended by one separator token, and cut only where they are longer
than a sequence. Which pieces share a sequence depends on their lengths alone, so Spark
counts the pieces of each length and the driver plans with these counts, whose number
is bounded by the capacity and not by the corpus:

1. Reduction by dominance (Martello and Toth). A piece that nothing fits beside stays
   alone. Two pieces that fill a sequence exactly dominate whatever else could go with
   either. If no two further pieces fit beside a piece, the longest that fits does, too;
   likewise if two fit but no two of them use more room than the longest one. These
   sequences are fixed and their pieces removed, until no rule applies.
2. Best fit for the rest, longest first: each piece goes where it leaves the least room.

The plan handles all pieces of one length together, as ranges of their ranks. Ranks are
given out in parallel: pieces of a length are dealt over buckets by hash, numbered
within them, and moved up by the sizes of the buckets before.

A null or empty text is a piece with the separator only. Repeated rows are packed each.
An empty table gives no sequences. Columns of other names are passed through.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow import session
from tallyflow.llm.word_tokens import word_encoder
from tallyflow.llm.words import slices

#: Buckets that number the pieces of one length side by side.
BUCKETS = 64


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = 2048,
                 separator: int = 0) -> DataFrame:
    """One row per piece: the document's columns but its text, and ``piece``, ``start``,
    ``length`` and ``ids`` (unsigned 32-bit little-endian numbers).

    The tokenizer must drop white space, so that words can be encoded one by one.
    """
    added = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
             T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]
    kept = [f for f in documents.schema.fields if f.name not in ("text", *(a.name for a in added))]
    names = [f.name for f in kept]
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end, room = np.uint32(separator).tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in slices(batches):
            row, piece, ids = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                whole = encoder.encode(text or "") + end
                for k, at in enumerate(range(0, len(whole), room)):
                    row.append(i)
                    piece.append(k)
                    ids.append(whole[at:at + room])
            piece = np.array(piece, dtype=np.int64)
            columns = batch.select(names).take(pa.array(row)).columns
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(piece, pa.int32()), pa.array(piece * capacity),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                [*names, *(a.name for a in added)])

    return documents.select(*names, "text").mapInArrow(cut, T.StructType([*kept, *added]))


class Plan:
    """Where each piece goes, by its length and its rank among the pieces of that length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = {n: c for n, c in counts.items() if c > 0}
        self._placed = dict.fromkeys(counts, 0)
        self._rows: list[tuple[int, int, int, int, int]] = []
        self.reduce()
        self.fixed = self.sequences
        self.best_fit()
        rows = sorted(self._rows) or [(0, 0, 0, 0, 0)]
        self.length, self.rank, self.sequence, self.offset, self.each = np.array(rows, np.int64).T

    def _place(self, length: int, count: int, sequence: int, offset: int, each: int = 1) -> None:
        """Put the next ``count`` pieces of a length, ``each`` in a row, into sequences from
        this one on."""
        self._rows.append((length, self._placed[length], sequence, offset, each))
        self._placed[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def _fix(self, lengths: tuple[int, ...], count: int) -> None:
        offset = 0
        for length in lengths:
            self._place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def reduce(self) -> None:
        """Fix sequences that dominate all others with one of their pieces."""
        for length in sorted(self.left, reverse=True):
            other = self.capacity - length
            if other in self.left and length in self.left:
                pairs = self.left[length] // 2 if other == length else min(self.left[length], self.left[other])
                if pairs:
                    self._fix((length, other), pairs)
        while self.left:
            lengths = sorted(self.left)
            longest = lengths[-1]
            room = self.capacity - longest
            smallest = self._smallest(3, beside=longest)
            if not smallest or smallest[0] > room:
                self._fix((longest,), self.left[longest])
                continue
            partner = lengths[bisect_left(lengths, room + 1) - 1]
            if partner == longest and self.left[longest] < 2:
                partner = lengths[-2]
            one_only = len(smallest) < 2 or smallest[0] + smallest[1] > room
            two_at_most = len(smallest) < 3 or sum(smallest) > room
            if not (one_only or two_at_most and self._best_pair(lengths, room) <= partner):
                break
            same = partner == longest
            self._fix((longest, partner), self.left[longest] // 2 if same else
                      min(self.left[longest], self.left[partner]))

    def _smallest(self, n: int, beside: int) -> list[int]:
        """The ``n`` shortest pieces other than one of length ``beside``."""
        found: list[int] = []
        for length in sorted(self.left):
            found += [length] * min(n, self.left[length] - (length == beside))
            if len(found) >= n:
                break
        return found[:n]

    def _best_pair(self, lengths: list[int], room: int) -> int:
        """The most room that two pieces use, at most ``room``."""
        best, j = 0, len(lengths) - 1
        for i, length in enumerate(lengths):
            while j >= 0 and length + lengths[j] > room:
                j -= 1
            if j < i:
                break
            if j > i or self.left[length] > 1:
                best = max(best, length + lengths[j])
            elif j > 0:
                best = max(best, length + lengths[j - 1])
        return best

    def best_fit(self) -> None:
        """Longest pieces first, each where it leaves the least room."""
        open_by_room: dict[int, list[tuple[int, int]]] = {}
        rooms: list[int] = []

        def add(room: int, first: int, count: int) -> None:
            if room and count:
                if room not in open_by_room:
                    open_by_room[room] = []
                    insort(rooms, room)
                open_by_room[room].append((first, count))

        for length in sorted(self.left, reverse=True):
            while length in self.left:
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, count = open_by_room[room].pop()
                    if not open_by_room[room]:
                        del open_by_room[room]
                        rooms.pop(at)
                    used = min(count, self.left[length])
                    self._place(length, used, first, self.capacity - room)
                    add(room - length, first, used)
                    add(room, first + used, count - used)
                    continue
                each = self.capacity // length
                count = self.left[length]
                full, rest = divmod(count, each)
                if full:
                    self._place(length, full * each, self.sequences, 0, each)
                    add(self.capacity - each * length, self.sequences, full)
                    self.sequences += full
                if rest:
                    self._place(length, rest, self.sequences, 0, rest)
                    add(self.capacity - rest * length, self.sequences, 1)
                    self.sequences += 1

    def positions(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of pieces given by length and rank."""
        key = self.length << 44 | self.rank
        row = np.searchsorted(key, length << 44 | rank, side="right") - 1
        further, place = np.divmod(rank - self.rank[row], self.each[row])
        return self.sequence[row] + further, self.offset[row] + place * length


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without gathering a length in one task."""
    same = F.xxhash64(*pieces.columns)  # rows that are equal throughout may swap places
    dealt = pieces.withColumn("_bucket", F.pmod(same, F.lit(BUCKETS)).cast("int"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(same, *pieces.columns))
    return (dealt.withColumn("_within", within - 1).join(sizes, ["length", "_bucket"])
            .select(*pieces.columns, (F.col("_before") + F.col("_within")).alias("_rank")))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``."""
    session.checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    shared = pieces.sparkSession.sparkContext.broadcast(Plan(counts, capacity))
    names = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            sequence, offset = shared.value.positions(length.astype(np.int64), rank.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                [*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return _ranked(pieces).mapInArrow(placed, schema)
