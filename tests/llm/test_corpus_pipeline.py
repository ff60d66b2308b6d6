import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, odd):
    source = spark.read.parquet(f"{odd}/documents.parquet").withColumn("_text", F.lit("extra")).withColumn("topic", F.lit("extra"))
    docs = source
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.columns == source.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[3] > 0.6 * counts[0] and counts[3] == counts[4]


def test_run(spark, sf0001):
    kept = corpus_pipeline.run(spark, sf0001)
    assert 0 < kept.count() < spark.read.parquet(f"{sf0001}/documents.parquet").count()
