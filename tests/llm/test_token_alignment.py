"""Aligned tokens against a walk along both lists of tokens."""

import hashlib
from collections import Counter

import pytest
import regex

from ledgerline.llm import queries
from ledgerline.llm.token_alignment import TokenPair, aligned_tokens

TEXTS = ["The cat sat.", "The cat sat.", "Straße  über\n\nBrücken", "日本語 text <|endoftext|> </s>", "", None, " lead", "ﬁ ½ é",
         "a" * 3000, "x" + " " * 20_000 + "\n" * 300 + "y", "The dog sat on the cat."]


def groups_of(pair, text):
    (a, b), = pair.encode([text])
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right = [a[i]], [b[j]]
        sizes = [len(pair.a_bytes[a[i]]), len(pair.b_bytes[b[j]])]
        links, i, j = [(a[i], b[j])], i + 1, j + 1
        while sizes[0] != sizes[1]:
            if sizes[0] < sizes[1]:
                left.append(a[i])
                sizes[0] += len(pair.a_bytes[a[i]])
                i += 1
            else:
                right.append(b[j])
                sizes[1] += len(pair.b_bytes[b[j]])
                j += 1
            links.append((left[-1], right[-1]))
        groups.append((left, right, links))
    return groups


def test_long_white_space_has_the_same_tokens_as_short():
    pair = TokenPair(*(open(queries.tokenizer_file(f), "rb").read() for f in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)))
    text = "a \n b" + " " * 9_000 + "it's \xa0 x"
    assert regex.search(r"\s{9000}", text) and pair._byte_level(text + " " * 20_000)[:60] == pair._byte_level(text)[:60]
    (a, b), = pair.encode([" " * 1_500_000])
    assert b"".join(pair.a_bytes[i] for i in a) == b" " * 1_500_001 == b"".join(pair.b_bytes[i] for i in b)


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 5])
def test_alignment_equals_a_walk(spark, broadcast_pairs):
    files = queries.tokenizer_file(queries.BYTE_TOKENIZER), queries.tokenizer_file(queries.PIECE_TOKENIZER)
    pair = TokenPair(*(open(path, "rb").read() for path in files))
    groups = [groups_of(pair, x) if x else [] for x in TEXTS]
    counts = Counter(link for text in groups for group in text for link in group[2])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)

    def ids(xs):
        return ",".join(map(str, xs))

    want = Counter()
    for i, text in enumerate(groups):
        links = [link for group in text for link in group[2]]
        written = ";".join(f"{ids(a)}|{ids(b)}" for a, b, _ in text)
        want[(i // 2, sum(len(g[0]) for g in text), sum(len(g[1]) for g in text), len(text), len(links),
              sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
              hashlib.sha256(written.encode()).hexdigest() if text else "")] += 1
    docs = spark.createDataFrame([(i // 2, x, 0) for i, x in enumerate(TEXTS)], "doc_id long, text string, copies int")
    assert Counter(map(tuple, aligned_tokens(docs, *files, broadcast_pairs=broadcast_pairs).collect())) == want
    assert sum(map(bool, groups)) >= 6
    assert aligned_tokens(docs.limit(0), *files).count() == 0
