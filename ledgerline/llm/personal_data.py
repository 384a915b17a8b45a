"""Finding and redacting personal data in texts.

Strict patterns with checks find the plain cases, which always count. Looser
generators propose further spans, such as local phone numbers, spelled-out email
addresses and access keys. Boosted trees judge these by format and context, and a
span counts if its score passes a threshold calibrated on held-out candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.boosting import BoostedTrees
from ledgerline.llm.sampling import bounded_sample

KINDS = ("email", "ip", "card", "phone", "secret")
SAMPLE_DOCUMENTS = 8_000
PRECISION = 0.95
CONTEXT = 32
LIKE_KNOWN = 0.2
#: How many candidates of its own outweigh what candidates of all kinds say about a kind.
PRIOR = 4

Span = tuple[int, int, str]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Possessive quantifiers keep the patterns linear in the length of a text; they match the same spans.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]|[(\[]at[)\]]")

_LOOSE = (
    ("email", re.compile(r"[\w.%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63})++")),
    ("number", re.compile(r"(?<![\w.])\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+")),
    ("secret", re.compile(r"(?<![\w+/=-])[\w+/=-]{20,}+")),
)
# Documents without a match have no proposed span of the kind. Spark evaluates these patterns.
_CANDIDATES = {
    "email": r"@|[(\[]at[)\]]",
    "phone": r"[0-9](?:[ ().-]{0,2}[0-9]){6}",
    "card": r"[0-9](?:[ ().-]{0,2}[0-9]){12}",
    "secret": r"(?U)[\w+/=-]{20}",
}
_KEY_WORDS = re.compile(r"(?i)(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)[\"']?\s*[:=]\s*[\"']?$")
_CONTACT_WORDS = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|card|visa)\b")
_AMOUNT_WORDS = re.compile(r"(?i)(?:[$€£#]|\b(?:version|no|nr|isbn|order|invoice|page|item)\b)[.: ]*$")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def strict_spans(text: str) -> list[Span]:
    """(start, end, kind) of all plain cases, by start and then by kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, domain.end(), "email"))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def proposed_spans(text: str) -> list[Span]:
    """What the loose generators find; spans may overlap."""
    found = []
    for name, pattern in _LOOSE:
        for m in pattern.finditer(text):
            kind = name
            if name == "number":
                kind = "phone" if len(_digits(m[0])) < 13 else "card"
            elif name == "secret" and not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
                continue
            found.append((*m.span(), kind))
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span, as numbers."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + 2]
    digits, letters = _digits(own), sum(c.isalpha() for c in own)
    groups = re.findall("[0-9]+", own)
    return [KINDS.index(kind), len(own), len(digits), letters, len(own) - len(digits) - letters, len(set(own)),
            own.startswith("+"), own.startswith("("), len(groups), max(map(len, groups), default=0),
            kind == "card" and passes_luhn(digits), re.fullmatch("[0-9a-fA-F]+", own) is not None, "@" in own,
            bool(_KEY_WORDS.search(before)), bool(_CONTACT_WORDS.search(before)), bool(_AMOUNT_WORDS.search(before)),
            before[-1:].isalnum(), after[:1].isalnum(), after[:1] in ("%", "°")]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[1] for start, end, _ in others)


def training_rows(text: str) -> list[tuple[list[float], bool | None]]:
    """Described candidates of a text, with a weak label: personal, not personal or unknown.

    A candidate is taken as personal if it meets a plain case of its kind, or if a
    key is assigned just before it. It is not personal if it meets a plain case of
    another kind only, or if it is a number that runs on as a word or is introduced
    as an amount or the like. Any other address or number may be what the strict
    patterns miss. Plain phone numbers and addresses are also written in a looser
    way, as examples of that.
    """
    strict, rows = strict_spans(text), []
    for span in proposed_spans(text):
        before = text[max(0, span[0] - CONTEXT):span[0]]
        personal: bool | None = None
        if span[2] == "secret":
            personal = bool(_KEY_WORDS.search(before))
        elif _overlaps(span, strict):
            personal = _overlaps(span, [s for s in strict if s[2] == span[2]])
        elif span[2] != "email" and (_AMOUNT_WORDS.search(before) or text[span[1]:span[1] + 1].isalnum()):
            personal = False
        rows.append((describe(text, span), personal))
    for start, end, kind in strict:
        own = text[start:end]
        loose = {"email": own.replace("@", " (at) ").replace(".", " (dot) "),
                 "phone": re.sub(r"^\+[0-9]{1,3}[ .-]", "", own)}.get(kind, own)
        if loose != own:
            before = text[max(0, start - CONTEXT):start]
            line = before + loose + text[end:end + CONTEXT]
            rows += [(describe(line, s), True) for s in proposed_spans(line)
                     if s[2] == kind and s[0] < len(before) + len(loose) and s[1] > len(before)]
    return rows


def resolved(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels `y` with 0 or 1 for each unknown one (nan), by likeness to the known personal candidates of its kind.

    Known and unknown candidates weigh about the same in all, so a score tells how
    dense the known ones are at that format and context, however frequent either are.
    """
    y = y.copy()
    for kind in np.unique(x[:, 0]):
        known, unknown = (x[:, 0] == kind) & (y == 1), (x[:, 0] == kind) & np.isnan(y)
        if not known.any() or not unknown.any():
            y[unknown] = 0
            continue
        both = known | unknown
        weight = np.where(known, unknown.sum() / (known.sum() + PRIOR), 1.0)
        trees = BoostedTrees().fit(x[both], known[both].astype(float), weight[both])
        y[unknown] = trees.predict(x[unknown]) >= LIKE_KNOWN
    return y


@dataclass
class PersonalDataModel:
    """Trees that score proposed spans, and the score from which each kind counts."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, str, bool]]]:
        """For each text its spans (start, end, kind, whether a plain case), by start and then by kind."""
        strict, proposed, rows = [], [], []
        for i, text in enumerate(texts):
            some = text and _ANY.search(text)
            strict.append(strict_spans(text) if some else [])
            for span in proposed_spans(text) if some and self.thresholds else ():
                if span[2] in self.thresholds and not _overlaps(span, strict[i]):
                    proposed.append((i, span))
                    rows.append(describe(text, span))
        added: list[list[Span]] = [[] for _ in texts]
        if rows:
            score = self.trees.predict(np.array(rows, float))
            for j in np.argsort(-score, kind="stable"):
                i, span = proposed[j]
                if score[j] >= self.thresholds[span[2]] and not _overlaps(span, added[i]):
                    added[i].append(span)
        return [sorted([(*s, True) for s in a] + [(*s, False) for s in b], key=lambda s: (s[0], KINDS.index(s[2])))
                for a, b in zip(strict, added)]


def fit_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE_DOCUMENTS,
                      precision: float = PRECISION) -> PersonalDataModel:
    """Train on the candidates of at most `sample` documents, chosen by a hash of `key` and `text`.

    Each kind has an equal share of them, drawn from the documents that may hold
    candidates of it, so rare kinds are learned too. A quarter of the candidates is
    held out. A kind counts from the lowest score at which that quarter has the
    wanted precision. The fewer candidates of the kind it holds, the more the precision
    over all kinds counts in that.
    """
    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(x, personal) for t, kind in zip(batch[text], batch["_kind"]) for x, personal in training_rows(t)
                    if x[0] == kind]
            yield pd.DataFrame(rows, columns=["x", "personal"], dtype=object)

    parts = [bounded_sample(docs.select(key, text), sample // len(_CANDIDATES), F.col(text).rlike(pattern))
             .select(text, F.lit(KINDS.index(kind)).alias("_kind")) for kind, pattern in _CANDIDATES.items()]
    found = reduce(DataFrame.union, parts).mapInPandas(candidates, "x array<double>, personal boolean").toPandas()
    if not found["personal"].isin([True]).any():
        return PersonalDataModel(BoostedTrees(), {})
    x, y = np.stack(found["x"].to_numpy()), found["personal"].astype(float).to_numpy()
    order = np.lexsort((y, *x.T))  # rows come in any order; training doesn't depend on it
    x, y = x[order], resolved(x[order], y[order])
    held = np.arange(len(y)) % 4 == 3
    trees = BoostedTrees().fit(x[~held], y[~held])
    score, thresholds = trees.predict(x[held]), {}
    down = np.argsort(-score, kind="stable")
    s, kinds, hit = score[down], x[held][down, 0], y[held][down]
    overall = np.cumsum(hit) / np.arange(1, len(s) + 1)
    last_of_score = np.append(s[1:] != s[:-1], True)[:len(s)]
    for i, kind in enumerate(KINDS):
        own = kinds == i
        right = (np.cumsum(hit * own) + PRIOR * overall) / (np.cumsum(own) + PRIOR)
        good = np.flatnonzero((right >= precision) & last_of_score & (s >= 0.5))
        if good.size:
            below = s[good[-1] + 1:][own[good[-1] + 1:]][:1].sum()  # halfway to the next score, for candidates not seen here
            thresholds[kind] = max(0.5, float(s[good[-1]] + below) / 2)
    return PersonalDataModel(trees, thresholds)


def personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> Column:
    """A column for `docs`: array of (kind, start, end, strict), by start and then by kind.

    Positions count characters from 0, with the end left out. `strict` marks plain
    cases. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e, "strict": b} for s, e, k, b in spans]
                             for spans in shared.value.find(texts.tolist())], dtype=object)

    return found(F.col(text))


def redacted(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> Column:
    """A column for `docs`: the text with each span replaced by its kind, as in ``[EMAIL]``; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = texts.tolist()
            yield pd.Series([_redact(x, spans) for x, spans in zip(rows, shared.value.find(rows))], dtype=object)

    return clean(F.col(text))


def _redact(text: str | None, spans: list[tuple[int, int, str, bool]]) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
