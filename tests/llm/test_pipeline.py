import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import packing, queries


def test_each_stage_keeps_clean_documents_and_their_columns(spark, small):
    docs = queries.read(spark, small, "documents").cache()
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small).cache()
        assert kept.columns == docs.columns, name
        assert 0.5 * before.count() < kept.count() <= before.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, small)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Texts are made up: each letter stands for a text of its own words.
    text = {x: " ".join(f"{x}{i * i}" for i in range(60)) for x in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "d"), (9, "d")]
    docs = spark.createDataFrame([(i, text[x]) for i, x in rows], "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [("a", 1), ("b", 2), ("c", None), ("d", 9)]


def test_training_sequences_can_be_built_from_the_result(spark):
    texts = ["One text.", "Another, longer text.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = corpus_pipeline.packed(spark, docs, "").cache()
    sequence = np.frombuffer(packing.packed_sequences(packed).first()["ids"], "<u4").tolist()
    library = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    for r in packed.collect():
        want = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert sequence[r["offset"]:r["offset"] + r["length"]] == want


def test_stages_hand_texts_to_python_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some text "), 1000).alias("text"),
                                             F.lit("en").alias("lang"))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    for name, stage in corpus_pipeline.STAGES:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, docs.limit(5), "")
        assert docs.mapInPandas(sizes, "size long").agg(F.max("size")).first()[0] < 10_000_000, name
