"""Byte-level BPE by a rank file: encoding with a segment tree, and exact decoding.

Merging is always at the leftmost pair of the lowest rank. A segment tree over
the byte positions holds that minimum at its root, and a merge changes three
leaves, so a piece of n bytes takes O(n log n) however long it is.
"""

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.pretokens import BoundedCache

_NONE = 1 << 30  # above any rank


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece of text."""
    n = len(piece)
    if n < 2:
        return [ranks[piece]] if n else []
    rank = ranks.get
    size = 1 << (n - 1).bit_length()
    # A leaf stands for the token that starts at its byte and the one after it.
    tree = [_NONE] * (2 * size)
    tree[size:size + n - 1] = [rank(piece[i:i + 2], _NONE) for i in range(n - 1)]
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a <= b else b
    end, before = list(range(1, n + 1)), list(range(-1, n))
    while (lowest := tree[1]) < _NONE:
        i = 1
        while i < size:
            i += i
            if tree[i] != lowest:
                i += 1
        i -= size
        gone = end[i]
        end[i] = stop = end[gone]
        before[stop] = i
        left = before[i]
        tree[gone + size] = _NONE
        tree[i + size] = rank(piece[i:end[stop]], _NONE) if stop < n else _NONE
        if left >= 0:
            tree[left + size] = rank(piece[left:stop], _NONE)
        for leaf in (gone, i, left) if left >= 0 else (gone, i):
            leaf = (leaf + size) >> 1
            while leaf:
                a, b = tree[leaf + leaf], tree[leaf + leaf + 1]
                if b < a:
                    a = b
                if tree[leaf] == a:
                    break
                tree[leaf] = a
                leaf >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class ByteBpe:
    """Encodes and decodes by a rank file (its content) and the pattern that splits texts into pieces."""

    def __init__(self, spec: bytes, pattern: str):
        lines = (line.split() for line in spec.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._pieces = regex.compile(pattern)
        # A space only ever opens a piece, so text cut before its spaces has the same pieces,
        # unless white space stands in a row.
        self._parts = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
        self._spaced = regex.compile(r"\s\s")
        self._cache = BoundedCache(self._part)

    def _part(self, part: str) -> bytes:
        pieces = self._pieces.findall(part)
        if len(pieces) != 1 or pieces[0] != part:
            return b"".join(map(self._cache.__getitem__, pieces))
        raw = part.encode("utf-8")
        known = self.ranks.get(raw)
        return np.array([known] if known is not None else merge_pairs(raw, self.ranks), "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        if self._spaced.search(text):
            parts = self._parts.findall(text)
        else:
            first, *rest = text.split(" ")
            parts = [first, *(" " + x for x in rest)]
        return np.frombuffer(b"".join(map(self._cache.__getitem__, parts)), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def worker_bpe(spec: bytes, pattern: str) -> "ByteBpe":
    """The codec of this Python worker, kept with its caches from task to task."""
    return ByteBpe(spec, pattern)


def encoded(spark: SparkSession, rank_file: str, pattern: str, schema: str = "array<int>",
            derive: Callable[[np.ndarray, ByteBpe], object] | None = None) -> Callable[[Column], Column]:
    """A column function that encodes texts by a rank file.

    `pattern` splits a text into the pieces that are merged separately. Special
    tokens are not written, and their strings in a text are ordinary text. A null
    text counts as empty and has no ids. The driver reads the rank file and
    broadcasts it; its size is fixed.

    The result is the array of ids. `derive`, called with the ids and the codec,
    can give a tuple of columns of `schema` instead. It is worked out where the
    ids are made, so that only what is wanted leaves the worker.
    """
    shared = spark.sparkContext.broadcast((Path(rank_file).read_bytes(), pattern))

    def arrays(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = worker_bpe(*shared.value)
        for texts in batches:
            yield pd.Series([codec.encode(x or "") for x in texts], dtype=object)

    def derived(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = worker_bpe(*shared.value)
        for texts in batches:
            yield pd.DataFrame([derive(codec.encode(x or ""), codec) for x in texts])

    return F.pandas_udf(derived if derive else arrays, schema)


def decoded(spark: SparkSession, rank_file: str) -> Callable[[Column], Column]:
    """A column function that gives the bytes an array of ids stands for; null ids stand for none."""
    shared = spark.sparkContext.broadcast((Path(rank_file).read_bytes(), ""))

    @F.pandas_udf("binary")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = worker_bpe(*shared.value)
        for rows in batches:
            yield pd.Series([codec.decode(x) if x is not None else b"" for x in rows], dtype=object)

    return texts
