"""Spelling variants: words one letter apart, grouped under their commonest spelling.

All words are held in a trie, as a distributed table of edges. A search for each
word's neighbours starts at the root and goes down level by level: its states
(word, position, node, edits) are joined with the edges that leave their nodes. A
state may leave its word once, by another letter or by skipping one of its own. States
that end at the end of a word after one edit are that word's neighbours. A state that
no edge continues is gone, so only paths that exist in the vocabulary are followed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

SHORTEST = 5
FEWEST = 3
#: Longer words would add a level of the trie for each letter, so they are compared without it.
DEEPEST = 40
COUNTED_AT_ONCE = 500_000
#: Latin letters as single bytes, A-Z in lower case; all other bytes as spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_BASE = 0x9E3779B97F4A7C15  # odd, so that it can be divided by


def latin_words(text: str) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF of a text, A-Z in lower case, as Latin-1 bytes."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all texts. Null texts have no words. Tasks count before anything is shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())})

        seen: Counter = Counter()
        for batch in batches:
            for x in batch[text]:
                seen.update(latin_words(x))
                if len(seen) > COUNTED_AT_ONCE:
                    yield counted()
                    seen.clear()
        if seen:
            yield counted()

    parts = docs.select(text).where(F.col(text).isNotNull()).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _next_bit(word: Column, place: Column) -> Column:
    """The letter at `place` (from 1) as one of 63 bits; the 64th stands for the word's end."""
    code = F.when(place > F.char_length(word), F.lit(63)).otherwise(F.ascii(F.substring(word, place, 1)) % 63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), code)


def trie_edges(words: DataFrame) -> DataFrame:
    """(depth, node, letter, child, ahead) of the trie of the column `word`.

    A node is the hash of its prefix. `ahead` has a bit for each letter that may
    follow the child. Should two prefixes ever share a hash, their paths are joined
    and none is lost.
    """
    word = F.col("word")

    def edge(at: Column) -> Column:
        return F.struct(at.alias("depth"), F.xxhash64(F.substring(word, F.lit(1), at)).alias("node"),
                        F.substring(word, at + 1, F.lit(1)).alias("letter"),
                        F.xxhash64(F.substring(word, F.lit(1), at + 1)).alias("child"),
                        _next_bit(word, at + 2).alias("ahead"))

    steps = F.transform(F.sequence(F.lit(0), F.char_length(word) - 1), edge)
    return (words.select(F.inline(steps)).groupBy("depth", "node", "letter", "child")
            .agg(F.bit_or("ahead").alias("ahead")))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """(word, near): pairs of words that differ by one letter, each pair once. One join for each level of the trie."""
    edges = cut_lineage(trie_edges(words), "depth")
    deepest = edges.agg(F.max("depth")).first()[0]
    word, at, edits, size = F.col("word"), F.col("at"), F.col("edits"), F.char_length("word")
    letter, own, after = F.col("letter"), F.col("own"), F.col("after")
    # Of two words that differ in a letter, the one with the smaller letter finds the other. In a run
    # of one letter, the last is skipped.
    other, skipped = (edits == 0) & (letter > own), (edits == 0) & (letter == after) & (own != after)
    moves = F.array(*[F.struct(fits.alias("fits"), F.lit(steps).alias("steps"), F.lit(edit).alias("edit"))
                      for fits, steps, edit in ((letter == own, 1, 0), (other, 1, 1), (skipped, 2, 1))])
    states = words.select("word", F.lit(0).alias("at"), F.xxhash64(F.substring("word", 1, 0)).alias("node"),
                          F.lit(0).alias("edits"))
    ends = []
    for depth in range(0 if deepest is None else deepest + 1):
        level = edges.where(F.col("depth") == depth).select("node", "letter", "child", "ahead")
        moved = (states.where(at < size)
                 .select("*", F.substring(word, at + 1, F.lit(1)).alias("own"), F.substring(word, at + 2, F.lit(1)).alias("after"))
                 .join(level, "node").where((letter == own) | other | skipped)
                 .select("word", "at", "edits", F.col("child").alias("node"), "ahead", F.inline(moves)).where("fits")
                 .select("word", "node", (at + F.col("steps")).alias("at"), (edits + F.col("edit")).alias("edits"), "ahead")
                 .where(F.col("ahead").bitwiseAND(_next_bit(word, at + 1)) != 0).drop("ahead"))
        last_skipped = states.where((edits == 0) & (at == size - 1)).select(
            "word", "node", (at + 1).alias("at"), F.lit(1).alias("edits"))
        states = cut_lineage(moved.union(last_skipped))
        ends.append(states.where((edits == 1) & (at == size)).select("word", "node"))
    if not ends:
        return words.select("word", F.col("word").alias("near"))
    found = reduce(DataFrame.union, ends).join(
        words.select(F.col("word").alias("near"), F.xxhash64("word").alias("node")), "node")
    return found.where(F.levenshtein("word", "near") == 1).select("word", "near")


def long_neighbours(words: DataFrame, longest: int = DEEPEST) -> DataFrame:
    """(word, near): pairs of words that differ by one letter, one of them longer than `longest`, each pair once.

    Two words of one length are near if they are equal without the letter at some
    place; a word is near another if that is the word without one of its letters. Each
    word has one hash for each letter left out, worked out from running sums.
    """
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        back = np.uint64(pow(_BASE, -1, 1 << 64))
        for batch in batches:
            for word in batch["word"]:
                letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
                powers = np.full(len(letters), _BASE, np.uint64)
                powers[0] = 1
                sums = np.append(np.uint64(0), np.cumsum(letters * np.cumprod(powers)))
                left_out = sums[:-1] + (sums[-1] - sums[1:]) * back
                yield pd.DataFrame({"word": word, "place": np.arange(-1, len(letters)),
                                    "hash": np.append(sums[-1], left_out).view(np.int64)})

    size = F.char_length("word")
    coded = cut_lineage(words.select("word").where(size >= longest).mapInPandas(
        hashes, "word string, place int, hash long"))
    other = coded.select(F.col("word").alias("near"), F.col("place").alias("other_place"), "hash")
    same_length = (F.col("place") == F.col("other_place")) & (F.col("place") >= 0) & (F.col("word") < F.col("near"))
    shorter = (F.col("place") >= 0) & (F.col("other_place") == -1)
    met = coded.join(other, "hash").where(same_length | shorter).select("word", "near").distinct()
    return met.where((size > longest) & (F.levenshtein("word", "near") == 1))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of words of the column `word` that one inserted, deleted or replaced letter tells apart.

    Each pair is given both ways. The words have to be distinct; null and empty ones have no neighbours.
    """
    words = words.select("word").where(F.char_length("word") > 0)
    pairs = trie_neighbours(words.where(F.char_length("word") <= DEEPEST)).union(long_neighbours(words))
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word that has one end. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST,
                      ratio: float = 2) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of at least `shortest` letters and `fewest` occurrences.

    A word's form is its commonest near word, if that is at least `ratio` times as
    common; of equally common ones the first in code-point order. The root is where
    the forms of forms end, or the word itself. Null and empty texts have no words,
    repeated rows count each time, and other columns play no part. `ratio` has to be
    above 1, so that forms cannot lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = cut_lineage(word_counts(docs, text).where((F.char_length("word") >= shortest) & (F.col("n") >= fewest)))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("_near_n", -F.col("best.n"))
    form = F.when(F.col("_near_n") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), "_near_n"))
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     form["form"].alias("form"), form["_near_n"].alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
