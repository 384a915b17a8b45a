"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, each in its own way. A token of one is linked to
every token of the other that shares bytes with it, and the counts of linked pairs over
the whole corpus say which tokens stand for each other.

Copies of a text have the same tokens, so the corpus is first reduced to its distinct
texts, by a shuffle of the full texts. Each of them is tokenised and aligned once, its
links count as often as the text occurs, and what was measured is joined back to the rows.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.byte_bpe import merge_pairs
from ledgerline.llm.pretokens import BYTE_LEVEL_PATTERN, byte_characters
from ledgerline.session import cut_lineage

#: Pairs of tokens whose counts are broadcast, the commonest first; counts of others are joined.
BROADCAST_PAIRS = 1_000_000
TEXTS_AT_ONCE = 400
PAIRS_AT_ONCE = 4_000_000
_LONG_SPACE = re.compile(r"\s{10000}")
_BYTE_PIECE = {f"<0x{b:02X}>": bytes([b]) for b in range(256)}


class TokenPair:
    """Two tokenizers, by the contents of their files, and the bytes of each of their tokens.

    The first is a byte-level BPE file of the tokenizers library, whose ids have to follow
    the order of its merges, the second a sentencepiece model that writes a space before each text.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        config = json.loads(byte_level)
        vocabulary, of = config["model"]["vocab"], {c: b for b, c in enumerate(byte_characters())}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in config["model"]["merges"]]
        if config["pre_tokenizer"]["type"] != "ByteLevel" or config["normalizer"] or merged != sorted(merged):
            raise ValueError("not a byte-level BPE file with ids in the order of merges")
        self.ranks = ranks = {bytes(map(of.__getitem__, token)): i for token, i in vocabulary.items()}
        # Without special tokens, their strings in a text are ordinary text.
        self.a = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.a_bytes[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [_BYTE_PIECE.get(x) or x.replace("▁", " ").encode() for x in names]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in xs]) for xs in (self.a_bytes, self.b_bytes))
        # Each id as it is written before another token of its kind, and at the end of its kind's part of a group.
        marks = ((self.a_bytes, ","), (self.a_bytes, "|"), (self.b_bytes, ","), (self.b_bytes, ";"))
        self.written = [f"{i}{mark}".encode() for tokens, mark in marks for i in range(len(tokens))]

    def _byte_level(self, text: str) -> list[int]:
        if not _LONG_SPACE.search(text):
            return self.a.encode_ordinary(text)
        # The library's own pattern matching runs out of stack here.
        pieces = (x.encode() for x in regex.findall(BYTE_LEVEL_PATTERN, text))
        return [i for x in pieces for i in ([self.ranks[x]] if x in self.ranks else merge_pairs(x, self.ranks))]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of both tokenizers for each text; none if its tokens don't spell a space and the text."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, raw = self._byte_level(" " + text), f" {text}".encode()
            # The first tokenizer never changes a text.
            same = len(raw) > 1 and b"".join(map(self.b_bytes.__getitem__, b)) == raw
            out.append((a, b) if same else ([], []))
        return out


@lru_cache(maxsize=1)
def worker_pair(byte_level: bytes, pieces: bytes) -> TokenPair:
    """The tokenizers of this Python worker, kept from task to task."""
    return TokenPair(byte_level, pieces)


def token_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How tokens of these sizes in bytes, which cover the same bytes, meet.

    Returns the positions of both ends of each link, and the group of each token on
    either side. A group ends where tokens of both sides end.
    """
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    first = np.searchsorted(b_end, a_end - a_sizes, "right")
    n = np.searchsorted(b_end - b_sizes, a_end, "left") - first
    a = np.repeat(np.arange(len(a_end)), n)
    b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first, n)
    common = np.intersect1d(a_end, b_end, assume_unique=True)
    return a, b, np.searchsorted(common, a_end), np.searchsorted(common, b_end)


def _written_groups(pair: TokenPair, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> list[bytes]:
    """All tokens, group by group, each with the mark that follows it."""
    a_last, b_last = np.append(a_group[1:] != a_group[:-1], True), np.append(b_group[1:] != b_group[:-1], True)
    out = np.empty(len(a) + len(b), np.int64)
    out[np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")] = a + a_last * len(pair.a_bytes)
    out[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
        2 * len(pair.a_bytes) + b + b_last * len(pair.b_bytes))
    return list(map(pair.written.__getitem__, out.tolist()))


def _aligned(pair: TokenPair, texts: list[str]) -> pd.DataFrame:
    coded = pair.encode(texts)
    n_a, n_b = np.array([len(a) for a, _ in coded]), np.array([len(b) for _, b in coded])
    a = np.fromiter(chain.from_iterable(ids for ids, _ in coded), np.int64, n_a.sum())
    b = np.fromiter(chain.from_iterable(ids for _, ids in coded), np.int64, n_b.sum())
    a_stop, b_stop = np.cumsum(n_a), np.cumsum(n_b)
    digests, n_groups = [""] * len(texts), np.zeros(len(texts), np.int64)
    if len(a):
        _, _, a_group, b_group = token_links(pair.a_sizes[a], pair.b_sizes[b])  # texts end groups on both sides
        parts = _written_groups(pair, a, b, a_group, b_group)
        for i in np.flatnonzero(n_a):
            n_groups[i] = a_group[a_stop[i] - 1] - a_group[a_stop[i] - n_a[i]] + 1
            written = b"".join(parts[a_stop[i] - n_a[i] + b_stop[i] - n_b[i]:a_stop[i] + b_stop[i]])
            digests[i] = hashlib.sha256(written[:-1]).hexdigest()
    # Two groups that follow each other share no link, and each token but a group's first adds one.
    return pd.DataFrame({
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_a + n_b - n_groups, "groups_sha256": digests,
        "a": [x.astype("<u4").tobytes() for x in np.split(a, a_stop[:-1])],
        "b": [x.astype("<u4").tobytes() for x in np.split(b, b_stop[:-1])]})


def _stored_links(pair: TokenPair, a: pd.Series, b: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Each link of stored tokens as one number for its pair of ids, and the row it is in."""
    n_a = np.array([len(x) // 4 for x in a])
    a, b = (np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in (a, b))
    left, right, _, _ = token_links(pair.a_sizes[a], pair.b_sizes[b])
    return a[left] * len(pair.b_bytes) + b[right], np.repeat(np.arange(len(n_a)), n_a)[left]


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
                   broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of `docs`.

    n_a and n_b count the tokens of the two tokenizers, n_groups the shortest stretches
    that tokens of both fill, and n_links the pairs of tokens that share bytes. A pair of
    ids counts as often as it is linked in all rows. n_best is the number of a row's links
    whose pair is the commonest of its second id, ties included, and count_sum adds
    up the counts of its links. groups_sha256 digests the ids of all groups, written like
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either tokenizer changes, has no tokens: its
    numbers are zero and its digest is empty. Repeated rows each count and are each
    returned, whatever their keys.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    digest = F.sha2("text", 256)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = worker_pair(*shared.value)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i:i + TEXTS_AT_ONCE].reset_index(drop=True)
                yield pd.concat([part[["id", "copies"]], _aligned(pair, part["text"].tolist())], axis=1)

    texts = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = cut_lineage(texts.select(digest.alias("id"), "copies", "text").mapInPandas(
        align, "id string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "a binary, b binary"))
    stored = aligned.where("n_a > 0")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, held, size = worker_pair(*shared.value), [], 0
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i:i + TEXTS_AT_ONCE]
                links, row = _stored_links(pair, part["a"], part["b"])
                held.append(_summed(links, part["copies"].to_numpy()[row]))
                size += len(held[-1][0])
                if size > PAIRS_AT_ONCE:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if 2 * size > PAIRS_AT_ONCE:
                        yield pd.DataFrame({"pair": held[0][0], "n": held[0][1]})
                        held, size = [], 0
        if held:
            pairs, n = _summed(*map(np.concatenate, zip(*held)))
            yield pd.DataFrame({"pair": pairs, "n": n})

    b_ids = F.lit(SentencePieceProcessor(model_file=piece_file).vocab_size())
    counts = (stored.select("copies", "a", "b").mapInPandas(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")))
    counts = cut_lineage(counts.select("pair", "n", (F.col("n") == F.max("n").over(
        Window.partitionBy(F.col("pair") % b_ids))).alias("best")))
    common = counts.orderBy(F.desc("n"), "pair").limit(broadcast_pairs).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over the links of common pairs, and a row for each other pair of a text."""
        pair, (pairs, n, best) = worker_pair(*shared.value), known.value
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i:i + TEXTS_AT_ONCE]
                links, row = _stored_links(pair, part["a"], part["b"])
                place = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                found = pairs[place] == links
                total = np.zeros(len(part), np.int64)
                np.add.at(total, row[found], n[place[found]])
                yield pd.DataFrame({"id": part["id"], "pair": None, "links": 0, "count_sum": total, "n_best": np.bincount(
                    row[found], best[place[found]], len(part)).astype(np.int64)}).astype({"pair": "Int64"})
                if not found.all():
                    rest, times = np.unique(np.stack([row[~found], links[~found]]), axis=1, return_counts=True)
                    yield pd.DataFrame({"id": part["id"].to_numpy()[rest[0]], "pair": rest[1], "links": times,
                                        "count_sum": 0, "n_best": 0}).astype({"pair": "Int64"})

    parts = cut_lineage(stored.select("id", "a", "b").mapInPandas(
        measure, "id string, pair long, links long, count_sum long, n_best long"))
    rare = parts.where("pair is not null").select("id", "pair", "links").join(counts, "pair").select(
        "id", (F.col("links") * F.col("n")).alias("count_sum"), (F.col("links") * F.col("best").cast("long")).alias("n_best"))
    sums = (parts.where("pair is null").select("id", "count_sum", "n_best").union(rare)
            .groupBy("id").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    measures = aligned.drop("copies", "a", "b").join(sums, "id", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return (rows.select("_key", digest.alias("id")).join(measures, "id", "left")
            .select(F.col("_key").alias(key), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def _summed(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and the sum of the weights of each."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]
