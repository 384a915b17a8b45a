"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is written
as Parquet and read back as the next stage's documents. All but the last return
the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, personal_data, quality, queries
from ledgerline.session import cut_lineage, in_small_batches

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def over_texts(stage: Stage) -> Stage:
    """A stage whose Python functions get whole texts in small batches."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        in_small_batches(spark)
        return stage(spark, docs, tables)
    return run_stage


@over_texts
def good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that the quality classifier takes for junk."""
    return docs.where(quality.quality_of(docs, quality.fit_quality(docs)) >= quality.KEEP_FROM)


@over_texts
def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents in none of the languages that the labelled ones are in, and those of no language."""
    found = language.language_of(docs, language.fit_languages(docs))
    return docs.where(found["familiar"] >= language.FAMILIAR_FROM)


@over_texts
def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one of the smallest id.

    Rows are told apart by their place, so ids may repeat or be missing. A row
    without an id stays if no row of its group has one.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = queries.near_duplicate_documents(rows, "_row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = rows.select("_row", "doc_id").join(found, "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


@over_texts
def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    clean = personal_data.redacted(docs, personal_data.fit_personal_data(docs))
    docs = docs.withColumn("text", clean)
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


@over_texts
def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The tokens of each document and their place in training sequences.

    `packing.packed_sequences` joins them to whole sequences.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality", good_text),
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; a lost executor costs the current stage at most."""
    docs = queries.read(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
