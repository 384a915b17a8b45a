"""Telling prose from junk without labelled documents.

Simple heuristics each vote good, bad or not at all. Expectation-maximisation
estimates how often each of them is right from where they agree, which gives every
document of a sample a probability of being good. A linear scorer over hashed
features learns these probabilities and then judges all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sampling import bounded_sample

SAMPLE_DOCUMENTS = 8_000
BUCKETS = 1024
KEEP_FROM = 0.5


@dataclass(frozen=True)
class Labeller:
    """Votes good if its signal is at most `good`, bad if it is at least `bad`, and abstains between."""

    signal: str
    good: float
    bad: float


SIGNALS = ("symbols", "sign_kinds", "capitals", "shouting", "repeats", "sameness", "separators", "long_words")
LABELLERS = (
    Labeller("symbols", 0.02, 0.08),
    Labeller("sign_kinds", 0.2, 0.4),
    Labeller("capitals", 0.2, 0.5),
    Labeller("shouting", 0.05, 0.3),
    Labeller("repeats", 0.05, 0.15),
    Labeller("sameness", 0.6, 0.85),
    Labeller("separators", 0.02, 0.1),
    Labeller("long_words", 0.2, 0.6),
)

# Byte classes: 0 white space, 1 small letters and bytes beyond ASCII, 2 capitals, 3 digits, from 4 each other sign.
_MARKS = b".,;:!?'\"()-"
_SIGNS = _MARKS + bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _MARKS)
_CLASS = bytes(0 if b <= 32 or b == 127 else 4 + _SIGNS.index(b) if b in _SIGNS else 3 if chr(b).isdigit() and b < 128
               else 2 if 65 <= b <= 90 else 1 for b in range(256))
_SIGN_FROM, _CLASSES, _SHOUT = 4 + len(_MARKS), 4 + len(_SIGNS), 4 + _MARKS.index(b"!")
#: Before any votes are seen, a labeller that doesn't abstain is taken to be right nine times in ten.
_TRUST = 0.02 * np.array([[[0.5, 0.45, 0.05]], [[0.5, 0.05, 0.45]]])


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


_LEVELS = np.array([[_bucket(f"{s}={level}") for level in range(11)] for s in SIGNALS])
# Trigrams of byte classes are spread over the buckets by a multiplicative hash.
_SHAPES = ((np.arange(_CLASSES ** 3, dtype=np.uint64) * np.uint64(2654435761)) % np.uint64(1 << 32)
           // np.uint64((1 << 32) // BUCKETS)).astype(np.int32)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The signals of a text (shares from 0 to 1) and its hashed features."""
    words = text.split()
    n = max(len(words), 1)
    kinds = np.frombuffer(text.encode("utf-8").translate(_CLASS), np.uint8)
    seen = np.bincount(kinds, minlength=_CLASSES)
    written = max(int(seen[1:].sum()), 1)
    letters = int(seen[1] + seen[2])
    bare = sum(len(w) == 1 and not w.isalnum() for w in words)
    signals = np.array([
        seen[_SIGN_FROM:].sum() / written,
        np.count_nonzero(seen[_SIGN_FROM:]) / 10,
        seen[2] / max(letters, 1),
        seen[_SHOUT] / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / min(n, 200) if n >= 20 else 0,
        bare / n,
        sum(len(w) > 12 for w in words) / n,
    ]).clip(0, 1)
    hashed = np.zeros(BUCKETS)
    if len(kinds) > 2:
        k = kinds.astype(np.int32)
        shapes = np.bincount(_SHAPES[(k[:-2] * _CLASSES + k[1:-1]) * _CLASSES + k[2:]], minlength=BUCKETS)
        hashed = np.sqrt(shapes / len(kinds))
    np.add.at(hashed, _LEVELS[np.arange(len(SIGNALS)), (10 * signals).astype(int)], 1)
    return signals, hashed


def votes(signals: np.ndarray) -> np.ndarray:
    """One column for each labeller: 1 good, 0 bad, -1 no vote."""
    out = np.full((len(signals), len(LABELLERS)), -1)
    for i, x in enumerate(LABELLERS):
        value = signals[:, SIGNALS.index(x.signal)]
        out[value <= x.good, i] = 1
        out[value >= x.bad, i] = 0
    return out


def label_model(ballots: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each document is good, and each labeller's accuracy among its votes.

    A labeller has a chance of its own for each vote on good and on bad documents.
    A bad vote starts out as a strong hint, since each labeller knows one kind of junk.
    """
    good = np.where((ballots == 0).any(axis=1), 0.1, 0.95)
    cast = np.stack([ballots == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        prior = np.clip(good.mean(), 0.01, 0.99)
        chance = [np.einsum("d,dlv->lv", w, cast) + len(good) * t for w, t in zip((1 - good, good), _TRUST)]
        chance = [c / c.sum(axis=1, keepdims=True) for c in chance]
        bad_log, good_log = (np.einsum("dlv,lv->d", cast, np.log(c)) for c in chance)
        good = 1 / (1 + np.exp(np.clip(bad_log - good_log + np.log((1 - prior) / prior), -50, 50)))
    right = (good @ cast[:, :, 2].reshape(len(good), -1)) + ((1 - good) @ cast[:, :, 1].reshape(len(good), -1))
    return good, right / np.maximum((ballots >= 0).sum(axis=0), 1)


def train_scorer(hashed: np.ndarray, good: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for the probabilities `good`; the last one is the constant."""
    weights, mean, spread = (np.zeros(hashed.shape[1] + 1) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(hashed @ weights[:-1] + weights[-1], -30, 30))) - good
        slope = np.append(error @ hashed, error.sum()) / len(good) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Train on about `sample` documents, chosen by a hash of `key` and `text`; no labels are read.

    The driver gets the features of the sample, of a fixed size each. Without any
    text the scorer is undecided and keeps everything that has words.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[part.astype("<f4").tobytes() for part in features(x)] for x in batch[text] if x.strip()]
            yield pd.DataFrame(found, columns=["signals", "hashed"], dtype=object)

    rows = bounded_sample(docs.select(key, text), sample).where(F.col(text).isNotNull())
    found = rows.select(text).mapInPandas(measure, "signals binary, hashed binary").toPandas()
    if found.empty:
        return np.zeros(BUCKETS + 1)
    signals = np.frombuffer(b"".join(found["signals"]), "<f4").reshape(-1, len(SIGNALS))
    hashed = np.frombuffer(b"".join(found["hashed"]), "<f4").reshape(-1, BUCKETS)
    return train_scorer(hashed, label_model(votes(signals))[0])


def quality_of(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """A column for `docs`: the probability from 0 to 1 that the text is good; 0 if it is null or has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            raw = [features(x)[1] @ w[:-1] + w[-1] if x and x.strip() else -np.inf for x in texts]
            yield pd.Series(1 / (1 + np.exp(-np.array(raw, float).clip(-700, 700)))).where(np.isfinite(raw), 0.0)

    return scored(F.col(text))
