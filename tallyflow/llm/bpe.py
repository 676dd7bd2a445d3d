"""Byte-pair encoding and decoding with an index of where each pair occurs.

The texts of a slice of a partition are cut into words, and the words' bytes are laid
out as one row of symbols. An index maps each mergeable pair to all its positions. The
ranks present are taken in ascending order: each merges at all its positions at once,
and the pairs that this makes enter the lists of their own ranks. Words do not touch
each other, so this gives every word the tokens of the usual word-by-word procedure.

Works for byte-level tokenizers of the ``tokenizers`` library (their JSON file gives
vocabulary, merges and special strings), which encode exactly the same. Null and empty
texts have no tokens; special strings inside texts become their one token.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyflow.llm.subwords import PieceEncoder, piece_text, pieces
from tallyflow.llm.words import slices

#: How byte-level tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SLICE_BYTES = 4_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Merges by rank and the bytes of each token."""

    token_bytes: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray        #: left and right token of each rank's merge, as one sorted number
    rank_of_pair: np.ndarray
    merged: np.ndarray       #: token that each rank makes
    left: np.ndarray
    right: np.ndarray
    specials: dict[str, int]

    @classmethod
    def from_json(cls, source: str) -> Vocabulary:
        data = json.loads(source)
        ids, merges = data["model"]["vocab"], data["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        value = {c: b for b, c in enumerate(byte_characters())}
        token_bytes = [b""] * (max(*ids.values(), *specials.values(), 0) + 1)
        for token, number in ids.items():
            if token not in specials:
                token_bytes[number] = bytes(value[c] for c in token)
        for token, number in specials.items():
            token_bytes[number] = token.encode()
        left, right = (np.array([ids[m[i]] for m in merges], dtype=np.int64) for i in (0, 1))
        pairs = left << 32 | right
        order = np.argsort(pairs)
        return cls(token_bytes, np.array([ids[c] for c in byte_characters()]), pairs[order], order,
                   np.array([ids["".join(m)] for m in merges], dtype=np.int64), left, right, specials)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where it never merges."""
        if not len(self.pairs):
            return np.full(len(left), -1)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_of_pair[at], -1)


class PairIndex:
    """The symbols of many words, and where each mergeable pair of them occurs."""

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        self.symbol = vocabulary.byte_ids[data]
        size = len(data)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        self.after = np.arange(1, size + 1)
        self.after[ends[ends > 0] - 1] = -1
        self.before = np.arange(-1, size - 1)
        self.before[ends[ends < size]] = -1
        self.alive = np.ones(size, dtype=bool)
        self.places: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active: list[int] = []
        self._add(np.flatnonzero(self.after >= 0))

    def _add(self, at: np.ndarray) -> None:
        """Enter the pairs that start at these positions."""
        ranks = self.vocabulary.ranks(self.symbol[at], self.symbol[self.after[at]])
        known = ranks >= 0
        at, ranks = at[known], ranks[known]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(at)]
        for rank, i, j in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self.places:
                heapq.heappush(self.active, rank)
            self.places[rank].append(at[i:j])

    def merge_all(self) -> np.ndarray:
        """Apply the active ranks in ascending order; returns the positions that remain."""
        v = self.vocabulary
        while self.active:
            rank = heapq.heappop(self.active)
            places = self.places.pop(rank)
            at = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
            left, right = v.left[rank], v.right[rank]
            after = self.after[at]
            # Earlier merges may have used either symbol.
            still = self.alive[at] & (self.symbol[at] == left) & (after >= 0)
            still &= self.symbol[after] == right
            at = at[still]
            if left == right and len(at) > 1:
                at = self._without_overlaps(at)
            if not len(at):
                continue
            gone = self.after[at]
            self.symbol[at] = v.merged[rank]
            self.alive[gone] = False
            following = self.after[gone]
            self.after[at] = following
            inner = following >= 0
            self.before[following[inner]] = at[inner]
            previous = self.before[at]
            self._add(np.concatenate([at[inner], previous[previous >= 0]]))
        return np.flatnonzero(self.alive)

    def _without_overlaps(self, at: np.ndarray) -> np.ndarray:
        """In a run of equal symbols, pair them off from the left."""
        kept, used = [], -1
        for i, j in zip(at.tolist(), self.after[at].tolist()):
            if i != used:
                kept.append(i)
                used = j
        return np.array(kept, dtype=np.int64)


class Codec:
    """Encodes and decodes the texts of one task."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = Vocabulary.from_json(tokenizer_json)
        self._words = regex.compile(WORDS).findall
        self._pieces = PieceEncoder(self._encode_pieces)
        specials = sorted(self.vocabulary.specials, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    def _encode_pieces(self, new: list[str]) -> list[bytes]:
        words = [self._words(piece_text(p)) for p in new]
        index = PairIndex([w.encode() for w in chain.from_iterable(words)], self.vocabulary)
        kept = index.merge_all()
        lengths = np.fromiter((len(piece_text(p).encode()) for p in new), np.int64, len(new))
        ends = (4 * np.searchsorted(kept, np.cumsum(lengths))).tolist()
        ids = index.symbol[kept].astype(np.int32).tobytes()
        return [ids[i:j] for i, j in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text, as 32-bit numbers."""
        parts, owners = [], []
        for text in texts:
            own = self._special.split(text) if self._special else [text]
            owners.append(own)
            parts += [pieces(p) if i % 2 == 0 and p else [] for i, p in enumerate(own)]
        encoded = self._pieces(parts)
        for own in owners:
            ids = [np.int32(self.vocabulary.specials[part]).tobytes() if i % 2 else b"".join(found)
                   for i, (part, found) in enumerate(zip(own, encoded))]
            yield np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> Codec:
    """One codec for all tasks of a worker."""
    return Codec(tokenizer_json)


def encode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """The documents without their texts, with ``ids``: the token ids of each text."""
    kept = [f for f in documents.schema.fields if f.name not in ("text", "ids")]
    names = [f.name for f in kept]
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            ids = list(codec.encode([t or "" for t in batch.column("text").to_pylist()]))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), lists], [*names, "ids"])

    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return documents.select(*names, "text").mapInArrow(encoded, schema)


def decode(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """The rows of :func:`encode` with their ``text`` again; null ids give an empty text."""
    kept = [f for f in tokens.schema.fields if f.name != "text"]
    names = [f.name for f in kept]
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            texts = [codec.decode(row.values.to_numpy().tolist()) for row in ids]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())],
                                             [*names, "text"])

    return tokens.select(*names).mapInArrow(decoded, T.StructType([*kept, T.StructField("text", T.StringType())]))
