import hashlib

from pyspark.sql import functions as F

import corpus_pipeline


def test_whole_pipeline_keeps_clean_documents(spark, small_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, small_dir)
    assert found.filter("size(token_ids) = 0").count() == 0
    kept = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    # One document of each text stays; those without a letter go.
    texts = {}
    for r in docs.filter(F.col("text").rlike(r"\p{L}")).collect():
        texts.setdefault(hashlib.md5(r.text.encode()).digest(), set()).add(r.doc_id)
    assert all(len(ids & kept) <= 1 for ids in texts.values())
    assert 0.5 * len(texts) < len(kept) <= len(texts)


def test_stages_keep_an_unlabelled_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns[:2] == ["doc_id", "text"] and docs.count() > 0.8 * n, name
