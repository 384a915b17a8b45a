import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import language, personal_data, quality, url_filter
from ledgerline.llm.url_filter import Rule

# Words, addresses and numbers in this file are made up for the tests.
SOUNDS = {"aa": ["ka", "lo", "mi", "tun"], "bb": ["schro", "eng", "ürk", "wex"], "cc": ["ñay", "quio", "zel", "ova"]}


def words(lang, n, draw):
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randrange(1, 4))) for _ in range(n))


def test_languages_are_learned_and_mixtures_found(spark):
    draw = random.Random(1)
    rows = [(i, words(lang, 60, draw), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = words("aa", 70, draw) + " " + words("cc", 30, draw)
    texts = [words("bb", 40, draw), mixed, None, "", "12 %% 7", "¿? " + words("cc", 5000, draw)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("clash"))
    got = [(r[0], r[1]) for r in docs.orderBy("doc_id").select(language.language_of(docs, model).alias("f")).select("f.*").collect()]
    assert [x[0] for x in got] == ["bb", "aa", "und", "und", "und", "cc"]
    assert got[0][1] > 0.99 and 0.6 < got[1][1] < 0.8 and got[2][1] == 0
    untaught = language.fit_languages(docs.where(F.lit(False)))
    assert docs.select(language.language_of(docs, untaught).alias("f")).where("f.lang = 'und'").count() == len(texts)


def test_junk_is_told_from_prose_without_labels(spark):
    draw = random.Random(2)

    def prose():
        return ". ".join(words(draw.choice("abc") * 2, 9, draw).capitalize() for _ in range(8)) + "."

    junk = [lambda: " | ".join(prose().split()), lambda: prose().upper().replace(" ", "!! "),
            lambda: " ".join(w + draw.choice(["###", "$$$", "%%%", "&&&"]) for w in prose().split()),
            lambda: " ".join([words("aa", 1, draw)] * 80)]
    rows = [(i, draw.choice(junk)() if i % 6 == 0 else prose(), i % 6 != 0) for i in range(600)]
    rows += [(600, None, False), (601, " \n", False), (602, rows[1][1], True), (603, prose() * 100, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    score = quality.quality_of(docs, quality.fit_quality(docs))
    right = docs.select((F.col("good") == (score >= quality.KEEP_FROM)).alias("x")).where("x").count()
    assert right >= 0.99 * len(rows)
    none = docs.limit(0)
    assert none.select(quality.quality_of(none, quality.fit_quality(none))).count() == 0


def plain_spans(text):
    """The strict patterns as they are defined, without regard to speed."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


parts = st.sampled_from(["a@b.cd", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", "-",
                         " ", "x", "é", "0", "00000000000000", "a.b@c", "\n", "("])


@settings(max_examples=300, deadline=None)
@given(st.lists(parts, max_size=14).map("".join))
def test_strict_spans_equal_their_definition(text):
    assert personal_data.strict_spans(text) == plain_spans(text)


def test_personal_data_is_found_and_redacted(spark):
    draw = random.Random(3)

    def line(i):
        phone = f"+1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"
        key = f'token = "{draw.getrandbits(160):040x}"'
        return [f"call {phone} now", f"with {key} set", f"of {draw.randrange(10**6, 10**7)} items", words("aa", 9, draw)][i % 4]

    rows = [(i, line(i)) for i in range(800)] + [(800, None), (801, ""), (802, "x" * 100_000), (803, "é me@site.example é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit_personal_data(docs)
    clean = dict(docs.select("doc_id", personal_data.redacted(docs, model)).collect())
    assert clean[800] is None and clean[801] == "" and clean[802] == "x" * 100_000 and clean[803] == "é [EMAIL] é"
    assert clean[0] == "call [PHONE] now" and clean[1] == 'with token = "[SECRET]" set'
    assert all(clean[i] == x for i, x in rows[:800] if i % 4 > 1)
    spans = docs.where("doc_id = 803").select(personal_data.personal_data(docs, model).alias("s")).first()["s"]
    assert [tuple(s) for s in spans] == [("email", 2, 17, True)]
    none = docs.limit(0)
    assert none.select(personal_data.redacted(none, personal_data.fit_personal_data(none))).count() == 0


def test_personal_data_that_strict_patterns_miss_is_found(spark):
    # Phone numbers and addresses are made up. Local numbers are more frequent than international ones.
    draw = random.Random(4)

    def line(i):
        local = f"({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"
        return (f"call +1 {local} now" if i % 10 == 0 else f"call {local} now" if i % 10 < 5 else
                f"of {draw.randrange(10**6, 10**7)} items" if i % 10 < 8 else words("aa", 9, draw))

    rows = [(i, line(i)) for i in range(3000)]
    rows += [(i, f"write to {words('aa', 1, draw)}@site.example now") for i in range(3000, 3040)]  # a rare kind
    rows += [(3040, "write to kalo (at) site (dot) example now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit_personal_data(docs, sample=800)
    clean = dict(docs.select("doc_id", personal_data.redacted(docs, model)).collect())
    assert all(clean[i] == "call [PHONE] now" for i in range(3000) if i % 10 < 5)
    assert all(clean[i] == x for i, x in rows[:3000] if i % 10 >= 5)
    assert clean[3040] == "write to [EMAIL] now"


RULES = [Rule("block", "bad.test"), Rule("allow", "bad.test", "/ok/"), Rule("allow", "fine.test")]


def test_urls_are_judged_by_the_longest_rule_and_by_aliases(spark):
    def canonical(url):
        return f'<html><LINK href="{url}" rel=canonical></html>'

    pages = [
        (1, "http://Sub.BAD.test/x?q#f", None, "bad.test/", "block"),
        (2, "http://bad.test/ok/1", "", "bad.test/ok/", "allow"),
        (3, "http://notbad.test/", "<p>", None, "allow"),
        (4, "http://alias.test/a", canonical("http://bad.test/x"), None, "block"),
        (5, "http://alias.test/b", '<meta http-equiv="refresh" content="0; url=/a">', None, "block"),
        (6, "http://mirror.test/", canonical("http://bad.test/y"), None, "allow"),  # also an alias of an allowed page
        (7, "https://fine.test/", canonical("http://mirror.test/"), "fine.test/", "allow"),
        (8, None, canonical("http://bad.test/x"), None, "allow"),
        (9, "no address", None, None, "allow"),
        (10, "http://logged.test/1", None, None, "block"),
    ]
    table = spark.createDataFrame([(*p[:3], "clash") for p in pages], "page_id long, url string, html string, verdict string")
    redirects = spark.createDataFrame([("http://logged.test/1#top", "http://bad.test/z"), (None, "x")], "source string, target string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(table, RULES, redirects=redirects).collect()}
    assert got == {p[0]: p[3:] for p in pages}
    first = url_filter.judge_urls(table, RULES).where("page_id = 1").first()
    assert (first["host"], first["path"]) == ("sub.bad.test", "/x")
    assert url_filter.judge_urls(table.limit(0), RULES).count() == 0
