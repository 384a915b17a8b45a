"""Inputs that once gave wrong results."""

import pytest
import tiktoken

import corpus_pipeline
from ledgerline.llm import language, queries, url_filter
from ledgerline.llm.byte_bpe import ByteBpe
from ledgerline.llm.personal_data import fit_personal_data


@pytest.mark.parametrize("text", [" \xa0 \xa0", "a \xa0b\xa0 c", "\xa0\xa0x  y", " \n\xa0 z"])
def test_white_space_of_other_kinds_is_split_as_the_library_does(text):
    path = queries.tokenizer_file(queries.BYTE_RANKS)
    with open(path, "rb") as file:
        codec = ByteBpe(file.read(), queries.BYTE_PATTERN)
    library = tiktoken.Encoding("own", pat_str=queries.BYTE_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "½ ² ³ ① Ⅷ", "en")],
                                 "doc_id long, text string, lang string")
    found = docs.select("doc_id", language.language_of(docs, language.fit_languages(docs)).alias("found")).collect()
    assert {r.doc_id: r.found.lang for r in found} == {1: "en", 2: "de", 3: language.UNKNOWN}


@pytest.mark.parametrize("page, link, blocked", [
    ("https://a.org/x/y/z", "../../t", "https://a.org/t"), ("https://a.org/x/y", "?q=1", "https://a.org/x/y?q=1"),
    ("https://a.org/x/y", "./t/../u/", "https://a.org/x/u/"), ("https://a.org", "../../t", "https://a.org/t"),
    ("https://a.org/x", "t?to=http://b.org/", "https://a.org/t?to=http://b.org/")])
def test_relative_links_are_resolved(spark, page, link, blocked):
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{link}">')], "url string, html string")
    assert url_filter.alias_links(pages).first()["target"] == blocked


def test_near_duplicates_may_have_a_component_column(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 7), (2, "a b c d e", 8)], "doc_id long, text string, component_id long")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert [tuple(r) for r in kept.collect()] == [(1, "a b c d e", 7)]


def test_kinds_with_few_examples_count_too(spark):
    # Made-up phone numbers.
    texts = [f"Call +1 555 010 {1000 + i} or write to p{i}@example.org today." for i in range(40)]
    texts += [f"Card {4000000000000002} for order {i}." for i in range(3)]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    assert "card" in fit_personal_data(docs).thresholds


def test_texts_of_no_learned_language_are_unfamiliar(spark, small):
    docs = queries.read(spark, small, "documents")
    model = language.fit_languages(docs)
    # Made up for the test: Russian, letters in random order, no letters and no text.
    strange = ["Это предложение на другом языке", "xqzv kjwq vvxz qjkx zzwv pqxj", "12 + 3", None]
    shares, lettered, familiar = model.predict(strange)
    assert lettered.tolist() == [True, True, False, False] and (familiar < language.FAMILIAR_FROM).all()
    known = docs.select("lang", language.language_of(docs, model).alias("found")).where("lang is not null and found.lang <> 'und'")
    assert known.where(known["found.familiar"] < language.FAMILIAR_FROM).isEmpty()
