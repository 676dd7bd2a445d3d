"""Token ids of single words under a lower-casing tokenizer that drops white space.

Such a tokenizer (NFC, lower case, a pattern that splits letters, digits and signs, and
byte pairs with an end-of-word mark) encodes each word by itself. Latin words go the short
way: the ``tiktoken`` library merges their bytes, with the byte 255, which no text holds, as
the end of a word. Every other word goes through the ``tokenizers`` library. Both give the
same ids.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

from tallyflow.llm.bpe import byte_characters
from tallyflow.llm.subwords import Remembered, is_latin

_MARK, _END = "</w>", b"\xff"


class WordEncoder:
    """Encodes texts word by word, as unsigned 32-bit little-endian numbers."""

    def __init__(self, tokenizer_json: str):
        data = json.loads(tokenizer_json)
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._split = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        specials = {t["content"] for t in data["added_tokens"]}
        value = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(value[c] for c in token.removesuffix(_MARK)) + (_END if token.endswith(_MARK) else b""): number
                 for token, number in data["model"]["vocab"].items() if token not in specials}
        self._merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                        special_tokens={})._core_bpe.encode_single_piece
        self._known = Remembered(self._packed)

    def _packed(self, word: str) -> bytes:
        ids = self._ids(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, word: str) -> list[int]:
        if "<" in word or not is_latin(word):
            return self._whole.encode(word, add_special_tokens=False).ids
        if word.isalpha():
            return self._merge(word.lower().encode() + _END)
        return [i for part in self._split(word.lower()) for i in self._merge(part.encode() + _END)]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if text.isascii() and "<" not in text:  # special strings keep their letter case
            text = text.lower()
        self._known.tidy()
        return b"".join(map(self._known.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(tokenizer_json)
