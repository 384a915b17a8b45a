import gc
import os
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, packing, queries, token_counts
from ledgerline.llm.pretokens import worker_tokenizer

ODD = ["", " ", "a", "Don't STOP, l'été noir!!", "  two  spaces   three\n\n end  ", "x<|endoftext|>y", "ΑΣ ΟΔΟΣ", "日本語 text 🙂",
       "é \x1c \x85 İstanbul ½ 3²", "a" * 3000, "\t\r\n", "tail \n"]


@pytest.fixture(scope="module")
def word_file():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def word_tokenizer(word_file):
    with open(word_file, "rb") as f:
        return worker_tokenizer(f.read())


@pytest.fixture(scope="module")
def codecs():
    with open(queries.tokenizer_file(queries.BYTE_RANKS), "rb") as f:
        own = byte_bpe.ByteBpe(f.read(), queries.BYTE_PATTERN)
    return own, tiktoken.Encoding("test", pat_str=queries.BYTE_PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def texts():
    return st.one_of(st.sampled_from(ODD), st.text(max_size=60), st.text("ab cd\n'sßé1!", max_size=80))


@settings(max_examples=150, deadline=None)
@given(texts())
def test_word_tokens_equal_the_library(word_tokenizer, text):
    own = word_tokenizer
    expected = own.library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.ids(text), "<u4").tolist() == expected
    assert own.count(text) == len(expected)


@settings(max_examples=200, deadline=None)
@given(texts())
def test_byte_tokens_equal_the_library_and_decode(codecs, text):
    own, library = codecs
    ids = own.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert own.decode(ids) == text.encode()


def test_token_counts_of_odd_rows(spark, word_file):
    rows = [(i, x, "clash") for i, x in enumerate([*ODD, None, ODD[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = dict(docs.select("doc_id", token_counts.count_tokens(docs, word_file).alias("n")).collect())
    library = Tokenizer.from_file(word_file)
    assert got == {i: len(library.encode(x or "", add_special_tokens=False).ids) for i, x, _ in rows}
    empty = docs.limit(0)
    assert empty.select(token_counts.count_tokens(empty, word_file)).count() == 0


def test_byte_columns_round_trip(spark):
    docs = spark.createDataFrame([(i, x) for i, x in enumerate([*ODD, None])], "doc_id long, text string")
    file = queries.tokenizer_file(queries.BYTE_RANKS)
    ids = byte_bpe.encoded(spark, file, queries.BYTE_PATTERN)(F.col("text"))
    back = docs.select("text", ids.alias("ids")).select("text", byte_bpe.decoded(spark, file)(F.col("ids")).alias("b"))
    assert all(bytes(r["b"]) == (r["text"] or "").encode() for r in back.collect())


def test_layouts_hold_every_piece_without_overflow():
    draw = random.Random(3)
    for capacity, n in [(10, 40), (100, 500), (4096, 3000)]:
        lengths = [min(capacity, int(draw.expovariate(4 / capacity)) + 1) for _ in range(n)]
        counts = {x: lengths.count(x) for x in set(lengths)}
        layouts = packing.plan_layouts(counts, capacity)
        placed = {}
        for used, repeats in layouts:
            assert sum(length * k for length, k in used.items()) <= capacity
            for length, k in used.items():
                placed[length] = placed.get(length, 0) + k * repeats
        assert placed == counts
        assert sum(r for _, r in layouts) <= 1.05 * sum(lengths) / capacity + 1


def test_two_pieces_replace_the_smallest():
    # Greedy filling leaves a gap of 1 in 6 + 3; with 2 + 2 in place of the 3 there is none.
    assert packing.plan_layouts({6: 1, 3: 1, 2: 2}, 10)[0] == ({6: 1, 2: 2}, 1)


def test_packed_sequences_hold_the_documents_tokens(spark, word_file):
    rows = [(i, x, 7) for i, x in enumerate([*ODD, None, "word " * 90, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    pieces = packing.token_pieces(docs, word_file, capacity=32).cache()
    packed = packing.pack(pieces, capacity=32, block_rows=3).cache()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist()
                 for r in packing.packed_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 32
    library, got = Tokenizer.from_file(word_file), {}
    for r in packed.orderBy("doc_id", "piece").collect():
        part = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert r["start"] == len(got.setdefault(r["doc_id"], []))
        got[r["doc_id"]] += part
    assert got == {i: [*library.encode(x or "", add_special_tokens=False).ids, 1] for i, x, _ in rows}
    assert packing.pack(pieces.limit(0), capacity=32).count() == 0


def test_workers_drop_the_tokenizer_once_other_work_comes(spark, word_file):
    def kept(batches):
        gc.collect()
        n = sum(type(x).__name__ == "WordTokenizer" for x in gc.get_objects())
        for _ in batches:
            yield pd.DataFrame({"n": [n]})

    docs = spark.range(0, 64, 1, 16).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    assert packing.token_pieces(docs, word_file).count() == 64
    assert docs.mapInPandas(kept, "n long").agg(F.max("n")).first()[0] == 0
