import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from surveyspark.llm.importance_resampling import _kth, draw_documents, feature_buckets, importance_ranks
from surveyspark.llm.queries import benchmark_like_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def plain_ranks(docs, target, seed=7):
    """doc_id -> (n_features, weight, score, rank), one document after the other."""
    found = {i: features(t) for i, t in docs}
    s = Counter(b for _, fs in found.values() for b in fs)
    t = Counter(b for text in target for b in features(text)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    rows = {}
    for i, (n, fs) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000))))
                 for b in fs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long_enough = sorted((-rows[i][2], i) for i, (n, _) in found.items() if n >= 20)
    rank = {i: r for r, (_, i) in enumerate(long_enough[: 25 * len(long_enough) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_ranks_match_a_plain_calculation(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet")
            .select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    got = benchmark_like_documents(spark, small_dir).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == plain_ranks(docs, target)


def test_the_cut_is_exact_among_ties(spark):
    rows = [(i % 7 - 3, i) for i in range(500)] + [(3, 6)] * 5
    table = spark.createDataFrame(rows, "score long, doc_id long").repartition(5)
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    for k in (1, 3, 75, 250, 505):
        assert _kth(table, k) == ordered[k - 1]


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame(odd_texts, "doc_id long, text string").withColumn("score", F.lit("x"))
    target = spark.createDataFrame([("word1 word2",), (None,)], "text string")
    got = {r.doc_id: r for r in importance_ranks(docs, target, min_words=1, share_pct=50).collect()}
    assert len(got) == len(odd_texts)
    assert [got[i].n_features for i in (4, 5, 6, 7)] == [0, 0, 0, 3]
    assert got[4].weight == 0 and got[None].score is None and got[None].rank is None
    drawn = [r for r in got.values() if r.rank]
    assert sorted(r.rank for r in drawn) == [*range(1, len(drawn) + 1)] and len(drawn) == 11 // 2
    # A repeated row takes a place of its own.
    twice = importance_ranks(docs.union(docs), target, min_words=1, share_pct=50).collect()
    assert sorted(r.rank for r in twice if r.rank) == [*range(1, 12)]
    kept = draw_documents(docs, target, 50, 1)
    assert kept.columns == docs.columns and kept.count() == 5
    assert importance_ranks(docs.limit(0), target).count() == 0
    assert importance_ranks(docs, target.limit(0)).count() == len(odd_texts)


def test_pieces_of_a_long_text_change_nothing(monkeypatch):
    from surveyspark.llm.word_lists import word_lists

    text = "One-two, three Ärger 4 five. " * 50
    monkeypatch.setattr("surveyspark.llm.importance_resampling.word_lists", lambda t: word_lists(t, 9))
    pieces = list(feature_buckets(text.encode()))
    assert len(pieces) > 20
    n, want = features(text)
    assert sum(n for n, _ in pieces) == n
    assert Counter(b for _, bs in pieces for b in bs.tolist()) == Counter(want)
