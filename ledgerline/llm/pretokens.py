"""Token ids of texts by a word-level BPE file, through bounded caches of pre-tokens.

A BPE never merges across pre-tokens, so the ids of a text are those of its
pre-tokens in a row, and natural text repeats its pre-tokens. A worker therefore
encodes each of them once and looks up the rest. Words as they stand between
spaces, with punctuation, are kept in the same way.

The splitting is done here only for texts of characters on which it is known to
agree with the library. A text with other characters, or with a special token
written in it, is encoded by the library as a whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers split texts.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 700_000
LONGEST_KEY = 64
#: Characters outside Latin, Greek, Cyrillic and common punctuation, control characters, and the
#: capital sigma, whose lower case depends on its place in a word.
_OTHER = re.compile("[^\t\n\r -~\xa0-\u03a2\u03a4-\u0557\u2010-\u2027\u20a0-\u20bf]")


class BoundedCache(dict):
    """Computes missing values. Starts again from `seed` when it is full, so memory stays bounded."""

    def __init__(self, compute: Callable, seed: dict | None = None, limit: int = CACHED):
        super().__init__(seed or {})
        self._compute, self._seed, self._limit = compute, seed or {}, limit + len(seed or {})

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= LONGEST_KEY:
            if len(self) >= self._limit:
                self.clear()
                self.update(self._seed)
            self[key] = value
        return value


def byte_characters() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in set(own) else chr(next(rest)) for b in range(256)]


class WordTokenizer:
    """Encodes texts by a tokenizer file (its content, as bytes) exactly as the library does.

    `lengths`: numbers of tokens of frequent pre-tokens, known beforehand.

    Broadcast the tokenizer itself. Each Python worker then builds its own from the file, and
    drops it with its caches once it gets a task that doesn't use the broadcast.
    """

    def __init__(self, spec: bytes, lengths: dict[str, int] | None = None):
        self._made_of = spec, lengths
        self.library = Tokenizer.from_str(spec.decode("utf-8"))
        config = json.loads(spec)
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        kinds = [x["type"] for x in (config["normalizer"] or {}).get("normalizers", [])]
        self._own = kinds == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in steps] == ["Split", "ByteLevel"]
        if self._own:
            self._pattern = regex.compile(steps[0]["pattern"]["Regex"])
        special = [re.escape(x["content"]) for x in config["added_tokens"]]
        self._special = re.compile("|".join(special)) if special else None
        self._characters = byte_characters()
        self._packed = [i.to_bytes(4, "little") for i in range(1 + max(self.library.get_vocab().values()))]
        self._ids = BoundedCache(self._chunk_ids)
        self._counts = BoundedCache(self._chunk_count, seed=lengths)

    def __reduce__(self) -> tuple:
        return WordTokenizer, self._made_of

    def _chunk_ids(self, chunk: str) -> bytes:
        if chunk.isalpha() or len(words := self._pattern.findall(chunk)) == 1 and words[0] == chunk:
            return b"".join(map(self._packed.__getitem__, self.word_ids(chunk)))
        return b"".join(map(self._ids.__getitem__, words))

    def _chunk_count(self, chunk: str) -> int:
        if chunk.isalpha() or len(words := self._pattern.findall(chunk)) == 1 and words[0] == chunk:
            return len(self.library.model.tokenize(self._written(chunk)))
        return sum(map(self._counts.__getitem__, words))

    def _written(self, word: str) -> str:
        """A pre-token as the vocabulary writes its bytes."""
        return word if word.isascii() else "".join(map(self._characters.__getitem__, word.encode("utf-8")))

    def word_ids(self, word: str) -> list[int]:
        return [t.id for t in self.library.model.tokenize(self._written(word))]

    def _chunks(self, text: str) -> list[str] | None:
        """The lower-cased text between spaces, or None if the library has to encode it."""
        if not self._own or self._special and self._special.search(text):
            return None
        text = unicodedata.normalize("NFC", text)
        return None if _OTHER.search(text) else text.lower().split(" ")

    def pretokens(self, text: str) -> list[str]:
        """The pre-tokens of a text, or none if the library has to encode it as a whole."""
        return [w for chunk in self._chunks(text) or () for w in self._pattern.findall(chunk)]

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers, without added special tokens."""
        chunks = self._chunks(text)
        if chunks is None:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self._ids.__getitem__, chunks))

    def count(self, text: str) -> int:
        chunks = self._chunks(text)
        if chunks is None:
            return len(self.library.encode(text, add_special_tokens=False).ids)
        return sum(map(self._counts.__getitem__, chunks))


def worker_tokenizer(spec: bytes, table: bytes = b"") -> WordTokenizer:
    """A tokenizer to broadcast to Python workers.

    `table`: JSON of the numbers of tokens of frequent pre-tokens.
    """
    return WordTokenizer(spec, json.loads(table) if table else None)
