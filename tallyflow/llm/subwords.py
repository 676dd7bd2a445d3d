"""Encode texts by their space-separated pieces, each distinct piece only once.

Byte-pair tokenizers that split on white space never join characters across the
boundary before a single space that a word follows. A text's tokens are thus those of
its pieces, cut at these boundaries, in order. Words repeat, so a task encodes each
distinct piece once and looks the others up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: White space after white space or at the end: texts to cut by pattern.
_IRREGULAR = re.compile(r"\s(?:\s|\Z)").search
_CUT = re.compile(r" (?=\S)").split


def pieces(text: str) -> list[str]:
    """The text's pieces without the space before them; the first, which has none, is
    marked by one. Only a first piece starts with white space."""
    found = _CUT(text) if _IRREGULAR(text) else text.split(" ")
    found[0] = " " + found[0]
    return found


def piece_text(piece: str) -> str:
    """The characters that a piece stands for."""
    return piece[1:] if piece[:1] == " " else " " + piece


#: Latin letters, digits, signs and white space, which libraries treat alike: Unicode
#: versions do not differ on them, NFC leaves them, and their lower case is one character.
is_latin = re.compile("[\t-\r -~À-įı-ſ]*").fullmatch


class Remembered(dict):
    """Computes the value of a key when it is first looked up.

    Keys are remembered in two generations of about ``kept`` each; one that is used again
    moves to the younger, so frequent keys stay while memory is bounded.
    """

    def __init__(self, compute: Callable, kept: int = 200_000):
        super().__init__()
        self._compute, self._kept, self._older = compute, kept, {}

    def __missing__(self, key):
        found = self._older.get(key)
        if found is None:
            found = self._compute(key)
        self[key] = found
        return found

    def tidy(self) -> None:
        """Let the younger generation age once it is full; call between texts."""
        if len(self) > self._kept:
            self._older = dict(self)
            self.clear()


class PieceEncoder:
    """Values of pieces, computed by ``encode`` for many new ones at once.

    Beyond the texts at hand, pieces are remembered as :class:`Remembered` does.
    """

    def __init__(self, encode: Callable[[list[str]], list], kept: int = 200_000):
        self._encode, self._kept, self._known, self._older = encode, kept, {}, {}

    def __call__(self, texts: list[list[str]]) -> Iterator[list]:
        """One list of values per list of pieces."""
        if len(self._known) > self._kept:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        new = set().union(*texts).difference(known)
        again = new.intersection(older)
        known.update((piece, older[piece]) for piece in again)
        new = list(new - again)
        known.update(zip(new, self._encode(new)))
        for found in texts:
            yield list(map(known.__getitem__, found))
