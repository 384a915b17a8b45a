from pyspark.sql import functions as F

from ledgerline.llm.sampling import bounded_sample


def test_missing_and_repeated_keys_do_not_swell_the_sample(spark):
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, 7).otherwise(F.col("id"))
    docs = spark.range(6000).select(key.alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    found = bounded_sample(docs, 600)
    assert found.count() == 600
    assert 120 < found.where("doc_id is null").count() < 280 and 120 < found.where("doc_id = 7").count() < 280
    assert sorted(found.collect(), key=str) == sorted(bounded_sample(docs.repartition(5), 600).collect(), key=str)
    same = docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    assert bounded_sample(same, 50).count() == 50 and bounded_sample(docs, 7000).count() == 6000
