"""The corpus operators over whole tables. Each function takes the session and the folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, language, packing, page_text, personal_data, pretokens, quality, simhash
from ledgerline.llm import token_alignment, token_counts, topk_search, url_filter, vector_dedup
from ledgerline.session import cut_lineage

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_PATTERN = pretokens.BYTE_LEVEL_PATTERN
TOKEN_LIMIT = 2048
URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4,096 tokens, with a digest of its tokens."""
    pieces = packing.token_pieces(read(spark, tables, "documents"), tokenizer_file(WORD_TOKENIZER))
    return packing.pack(cut_lineage(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The token ids of each piece of each document, and where they go in training sequences of 4,096 tokens."""
    pieces = cut_lineage(packing.token_pieces(docs, tokenizer_file(WORD_TOKENIZER)))
    return packing.pack(pieces, block_rows=10_000)  # a piece holds up to 16 KB of ids


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document, learned from three quarters of them; the rest is marked held out."""
    docs = read(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors of the highest inner product for every twentieth vector."""
    vectors = read(spark, tables, "embeddings")
    return topk_search.top_k_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 2,048 tokens."""
    docs = read(spark, tables, "documents")
    n_tokens = token_counts.count_tokens(docs, tokenizer_file(WORD_TOKENIZER))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's byte-level token ids and the text decoded from them, as digests."""
    def digests(ids, codec):
        written = " ".join(map(str, ids.tolist())).encode()
        return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    encode = byte_bpe.encoded(spark, tokenizer_file(BYTE_RANKS), BYTE_PATTERN,
                              "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
    return read(spark, tables, "documents").select("doc_id", encode(F.col("text")).alias("coded")).select(
        "doc_id", "coded.*")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: numbers of plain cases by kind, their digest, and all spans."""
    docs = read(spark, tables, "documents")
    model = personal_data.fit_personal_data(docs)
    found = docs.select("doc_id", personal_data.personal_data(docs, model).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("found", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))


def duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more, and the one to keep of each."""
    return vector_dedup.near_duplicate_vectors(read(spark, tables, "embeddings"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read(spark, tables, "pages"), URL_RULES)


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = near_duplicate_documents(read(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    prints = cut_lineage(docs.select(key, simhash.fingerprints(F.col("text")).alias("print")))
    return simhash.near_duplicates(prints, key, "print")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is good text, and whether to keep it."""
    docs = read(spark, tables, "documents")
    score = quality.quality_of(docs, quality.fit_quality(docs))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= quality.KEEP_FROM)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each page, and its number of characters."""
    return page_text.main_texts(read(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer meet in each document."""
    return token_alignment.aligned_tokens(read(spark, tables, "documents"), tokenizer_file(BYTE_TOKENIZER),
                                          tokenizer_file(PIECE_TOKENIZER))
