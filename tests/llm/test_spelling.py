"""Spelling variants against a comparison of all pairs."""

import random

import pytest

from ledgerline.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 7))) for _ in range(150)}
    long = "".join(draw.choice("ab") for _ in range(spelling.DEEPEST))  # and words about as long as the trie is deep
    words |= {long, long[1:], long + "a", long + "ab", long[:9] + "é" + long[10:] + "a", "b" * 60, "b" * 61, "b" * 59 + "a"}
    counts = {w: draw.randrange(1, 40) for w in words}
    texts = [" ".join([w] * n).replace("a", "A") + "-7" for w, n in counts.items()] + [None, "", "123 ж"]
    docs = spark.createDataFrame([(x, 1) for x in texts], "text string, word int")
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.spelling_variants(docs, shortest=1, fewest=1).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in got} == {
        w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in words}
    assert len(got) == len(words)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, ratio=1)
