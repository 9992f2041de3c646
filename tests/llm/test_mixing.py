import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surveyspark.llm.mixing import mix_sources, source_targets, take_mix


def targets_by_resharing(sizes):
    """Share by weight, cut at twice the size, share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - 2 * sizes[s], 0) for s in open_)
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2.0 * sizes[s]
                open_.remove(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, None: 70, "é": 5, "B": 0}, {"a": 100}, {"a": 0}, {None: 7}])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(targets_by_resharing(sizes))


def test_mix_of_the_documents_meets_its_targets(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("copies", F.lit(9))
    rows = mix_sources(docs).collect()
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    texts = {r.doc_id: r for r in docs.collect()}
    taken, sizes, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text))
        assert r.taken == r.copies * r.size <= 2 * r.size
        source = texts[r.doc_id].source
        taken[source] += r.taken
        sizes[source] += r.size
        largest[source] = max(largest[source], r.size)
    want = targets_by_resharing(sizes)
    for r in rows:
        source = texts[r.doc_id].source
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source])
        assert abs(taken[source] - r.target) <= largest[source] / 2 + 1e-6
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_mix_of_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, None) for i, t in odd_texts],
                                 "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(odd_texts)
    assert all(r.copies == 0 for r in got if r.size == 0)
    assert mix_sources(docs.limit(0)).count() == 0 == take_mix(docs.limit(0)).count()


def test_rows_with_null_or_repeated_ids_are_taken_as_often_as_the_mix_says(spark, odd_texts):
    twice = [(7, " ".join(f"w{j}" for j in range(n)), s) for n, s in ((5, "a"), (40, "b"), (90, "c"), (3, "b"))]
    nameless = [(None, f"a row without an id, number {i}", s) for i in range(4) for s in "abc"]
    docs = spark.createDataFrame([(i, t, "abc"[n % 3]) for n, (i, t) in enumerate(odd_texts)] + twice + nameless,
                                 "doc_id long, text string, source string").withColumn(
                                     "place", F.monotonically_increasing_id()).localCheckpoint()
    want = {r.place: r.copies for r in mix_sources(docs, carry=("place",)).collect() if r.copies}
    assert len({want.get(r.place, 0) for r in docs.filter("doc_id = 7").collect()}) > 1
    assert any(r.place in want for r in docs.filter("doc_id IS NULL").collect())
    assert Counter(r.place for r in take_mix(docs).collect()) == want
