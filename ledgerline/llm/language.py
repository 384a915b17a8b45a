"""The languages of a text, as a mixture.

Each word has a likelihood under each language, from the character trigrams it is
made of. A text is taken as words drawn from a mixture of languages, and
expectation-maximisation finds the proportions. A language joins the mixture only
if it raises the likelihood by more than a penalty that grows with the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sampling import bounded_sample

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 8_000
SMOOTHING = 0.5
ROUNDS = 8
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 1 << 16
# Texts below this familiarity are in no learned language, or in none at all.
FAMILIAR_FROM = 0.5
_LETTERS = regex.compile(r"\p{L}+")


def _letters(text: str) -> str:
    """The letters of a word that stands between white space; empty if it has none."""
    return text if text.isalpha() else "  ".join(_LETTERS.findall(text))


def trigrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character trigrams of all words in one array, as numbers, and how many each word has.

    A trigram is a letter with its neighbours, where a space stands for the edge of
    a run of letters. So a word has as many trigrams as letters.
    """
    runs = [_letters(w) for w in words]
    letter = np.frombuffer(f" {'  '.join(runs)} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    middle = np.flatnonzero(letter != ord(" "))
    codes = letter[middle - 1] << 42 | letter[middle] << 21 | letter[middle + 1]
    return codes, np.array([len(r) - r.count(" ") for r in runs], np.int64)


@dataclass
class LanguageModel:
    """Log-likelihoods of `grams` (sorted) in each of `languages`; the last row of `table` is for unseen ones."""

    languages: list[str]
    grams: np.ndarray
    table: np.ndarray
    _words: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, repr=False)

    def _score(self, words: Sequence[str]) -> np.ndarray:
        """The log-likelihood of each word in each language, NaN for a word without letters, and its letters."""
        codes, sizes = trigrams(words)
        scores = np.full((len(words), len(self.languages)), np.nan)
        if len(codes):
            row = np.searchsorted(self.grams, codes)
            row[np.append(self.grams, -1)[row] != codes] = len(self.grams)
            some = sizes > 0
            scores[some] = np.add.reduceat(self.table[row], (np.cumsum(sizes) - sizes)[some])
        return np.column_stack([scores, sizes])

    def _familiarity(self, per_letter: np.ndarray) -> np.ndarray:
        """0 for the log-likelihood of trigrams that were never seen, 1 for that of the texts learned from."""
        unseen, typical = self.table[-1].max(), (np.exp(self.table) * self.table).sum(axis=0).min()
        return (per_letter - unseen) / max(typical - unseen, 1e-9)

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text, the share of each language, whether it has any letters, and how familiar its words are."""
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
            self._scores.clear()
        known, places, counts, sizes = self._words, [], [], []
        before = len(known)
        for text in texts:
            words = Counter((text or "").lower().split())
            places += [known.setdefault(w, len(known)) for w in words]
            counts += words.values()
            sizes.append(len(words))
        new = islice(known, before, None)
        while some := list(islice(new, WORDS_AT_ONCE)):
            self._scores.append(self._score(some))
        shares = np.zeros((len(sizes), len(self.languages)))
        if not places:
            return shares, np.zeros(len(sizes), bool), np.zeros(len(sizes))
        self._scores = [np.concatenate(self._scores)]
        found, count = self._scores[0][places], np.array(counts, np.float64)
        scores, letters = found[:, :-1], found[:, -1]
        lettered = ~np.isnan(scores[:, 0])
        text_of = np.repeat(np.arange(len(sizes)), sizes)[lettered]
        familiar = np.zeros(len(sizes))
        if len(text_of):
            some, place = np.unique(text_of, return_inverse=True)
            shares[some] = mixtures(scores[lettered], count[lettered], place)
            best, n = scores[lettered].max(axis=1), count[lettered]
            familiar[some] = self._familiarity(np.bincount(place, best * n) / np.bincount(place, letters[lettered] * n))
        return shares, np.bincount(text_of, minlength=len(sizes)) > 0, familiar


def _fit(likelihood: np.ndarray, count: np.ndarray, starts: np.ndarray, sizes: np.ndarray, among: np.ndarray):
    """Proportions of the languages in `among` for each text, and the log-likelihood of its words."""
    share = among / among.sum(axis=1, keepdims=True)
    total = np.add.reduceat(count, starts)
    for _ in range(ROUNDS):
        part = likelihood * np.repeat(share, sizes, axis=0)
        whole = part.sum(axis=1)
        share = np.add.reduceat(part * (count / np.maximum(whole, 1e-300))[:, None], starts) / total[:, None]
    whole = (likelihood * np.repeat(share, sizes, axis=0)).sum(axis=1)
    return share, np.add.reduceat(count * np.log(np.maximum(whole, 1e-300)), starts)


def mixtures(scores: np.ndarray, count: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """The language shares of each text. `text_of`: the text of each word, in order, from 0.

    Starts with the best single language and adds the one with the most to gain,
    as long as the penalised likelihood rises.
    """
    starts = np.flatnonzero(np.append(True, text_of[1:] != text_of[:-1]))
    sizes = np.diff(np.append(starts, len(text_of)))
    single = np.add.reduceat(scores * count[:, None], starts)
    penalty = 0.5 * np.log(np.add.reduceat(count, starts) + 1)
    best = single.argmax(axis=1)
    share = np.eye(scores.shape[1])[best]
    likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
    base = np.add.reduceat(count * scores.max(axis=1), starts)
    reached, among = single.max(axis=1), share.copy()
    open_ = np.arange(len(starts))
    while open_.size and among.shape[1] > 1:
        # No language can add more than the words it explains better than all those chosen.
        word = np.repeat(np.isin(np.arange(len(starts)), open_), sizes)
        n = sizes[open_]
        first = np.append(0, np.cumsum(n)[:-1])
        chosen = np.repeat(among[open_], n, axis=0) > 0
        top = np.where(chosen, scores[word], -np.inf).max(axis=1)
        gain = np.add.reduceat(np.maximum(scores[word] - top[:, None], 0) * count[word][:, None], first)
        gain[among[open_] > 0] = -1
        more = gain.max(axis=1) > penalty[open_]
        word = word.copy()
        word[word] = np.repeat(more, n)
        gain, open_, n = gain[more], open_[more], n[more]
        if not open_.size:
            break
        trial = among[open_]
        trial[np.arange(len(open_)), gain.argmax(axis=1)] = 1
        found, value = _fit(likelihood[word], count[word], np.append(0, np.cumsum(n)[:-1]), n, trial)
        value += base[open_]
        better = value - reached[open_] > penalty[open_]
        open_ = open_[better]
        among[open_], share[open_], reached[open_] = trial[better], found[better], value[better]
        open_ = open_[among[open_].min(axis=1) == 0]
    return share


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from about `sample` rows with a text and a language, chosen by a hash of `key` and `text`.

    Spark counts the trigrams; the driver gets one row for each trigram and
    language of the sample. Without any labelled text there are no languages, and
    every text is unknown.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby(lang)[text]:
                words = Counter()
                for x in texts:
                    words.update(x.lower().split())
                codes, sizes = trigrams(list(words))
                grams, place = np.unique(codes, return_inverse=True)
                n = np.bincount(place, np.repeat(np.array(list(words.values()), np.int64), sizes), len(grams))
                yield pd.DataFrame({"lang": label, "gram": grams, "n": n.astype(np.int64)})

    rows = labelled.select(key, text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = (bounded_sample(rows, sample).select(text, lang).mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((1, 0)))
    wide = counts.pivot(index="gram", columns="lang", values="n").fillna(0).sort_index()
    table = np.vstack([wide.to_numpy(float), np.zeros(wide.shape[1])]) + SMOOTHING
    return LanguageModel(list(wide.columns), wide.index.to_numpy(np.int64), np.log(table / table.sum(axis=0)))


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column for `docs`: lang, the language of the largest share, score, that share, and familiar.

    `familiar` is about 1 for text like that learned from and about 0 for letters in an order
    never seen; below `FAMILIAR_FROM`, `lang` is only the least unlikely language. A text that
    is null or has no letters gets lang ``und``, score 0 and familiar 0. Equal
    shares go to the language first in the alphabet. The model is broadcast; its
    size is bounded by its sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, familiar double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for texts in batches:
            if not known.languages:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "familiar": 0.0})
                continue
            parts = [known.predict(texts.iloc[i:i + 500].tolist()) for i in range(0, len(texts), 500)]
            share = np.vstack([p[0] for p in parts]) if parts else np.zeros((0, len(known.languages)))
            lettered = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, bool)
            familiar = np.concatenate([p[2] for p in parts]) if parts else np.zeros(0)
            yield pd.DataFrame({"lang": names[np.where(lettered, share.argmax(axis=1), -1)],
                                "score": np.where(lettered, share.max(axis=1).clip(0, 1), 0.0), "familiar": familiar})

    return predicted(F.col(text))
