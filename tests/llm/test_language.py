import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm.language import (
    identify_language, keep_known_languages, lowest_accepted, subwords, train_language_model)


def test_subwords_stay_inside_words_and_texts():
    counts = [n.tolist() for _, n in subwords([b"ab c", b"", b"12", "é".encode()])]
    # " a", "ab", "b ", " c", "c "; " ab", "ab ", " c "; " ab "
    assert counts == [[5, 0, 0, 3], [3, 0, 0, 2], [1, 0, 0, 1]]
    (one, _), *_ = subwords([b"Ab", b"ab"])
    assert one[:3].tolist() == one[3:].tolist()


def test_accuracy_on_documents_never_seen(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs, ~held_out)
    found = identify_language(docs, model).filter(held_out)
    right, n, rejected = found.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"),
        F.sum(F.col("rejected").cast("int"))).first()
    assert n > 250 and right > 0.97 and rejected <= 0.02 * n


@pytest.mark.parametrize("swapped", [0.0, 0.02, 0.05])
def test_wrong_labels_do_not_reject_clean_texts(swapped):
    """Labels are swapped on purpose; a tenth of the predictions, at low scores, is a guess."""
    precision = []
    for seed in range(50):
        rng = np.random.default_rng(seed)
        score = rng.uniform(0.6, 1, 1200)
        labelled = rng.random(1200) >= swapped
        assert (score >= lowest_accepted(score, labelled)).mean() > 0.95
        right = (score > 0.64) | (rng.random(1200) < 0.5)
        accepted = score >= lowest_accepted(score, right & labelled)
        assert accepted.mean() > 0.85
        precision.append(right[accepted].mean())
    assert np.mean(precision) > 0.975


def test_swapped_labels_of_documents_keep_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    # Every 25th label is made wrong for the test.
    swapped = docs.withColumn("lang", F.expr(
        "CASE WHEN crc32(CAST(doc_id AS string)) % 25 > 0 THEN lang WHEN lang = 'en' THEN 'fr' ELSE 'en' END"))
    assert keep_known_languages(swapped).count() > 0.97 * docs.count()


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "xx" if i and i % 2 else "yy", 1.0) for i, t in odd_texts],
                                 "doc_id long, text string, lang string, score double")
    model = train_language_model(docs)
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert len(got) == len(odd_texts)
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0.0, True)
               for i in (4, 5, 6))
    assert got[1].lang_pred in {"xx", "yy"} and 0 <= got[1].score <= 1
    assert keep_known_languages(docs).columns == docs.columns
    assert train_language_model(docs.limit(0)) is None
    assert identify_language(docs, None).filter("rejected").count() == len(odd_texts)
    assert keep_known_languages(docs.limit(0)).count() == 0
    with pytest.warns(UserWarning):  # nothing to learn from
        assert keep_known_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(odd_texts)
