import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surveyspark.llm import near_dedup
from surveyspark.llm.components import connected_components
from surveyspark.llm.exact_dedup import drop_exact_copies, exact_duplicates
from surveyspark.llm.near_dedup import _alike_pairs, _with_ids, keep_one_of_each_group, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups_by_brute_force(texts):
    """doc_id -> (set size, smallest doc_id reachable), from every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where = defaultdict(list)
    for i, found in sets.items():
        for s in found:
            where[s].append(i)
    shared = Counter((a, b) for ids in where.values() for a in ids for b in ids if a < b)
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_match_brute_force_on_the_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = groups_by_brute_force([(r.doc_id, r.text) for r in docs.collect()])
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chains_and_large_groups_of_near_copies_are_joined(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10_000)}" for _ in range(300)]
    rows, drifting = [], list(base)
    for i in range(60):  # each differs a little from the one before, much from the first
        rows.append((i, " ".join(drifting)))
        for _ in range(3):
            drifting[rng.randrange(300)] = f"v{rng.randrange(10_000)}"
    for i in range(60, 160):  # copies of one text with one word changed
        changed = list(base[::-1])
        changed[rng.randrange(300)] = "changed"
        rows.append((i, " ".join(changed)))
    got = {r.doc_id: r.component_id for r in
           near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: c for i, (_, c) in groups_by_brute_force(rows).items()}


def test_copies_with_many_edits_are_joined_only_where_similar(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(250):  # copies of one text with one to seven words changed
        changed = list(base)
        for at in rng.sample(range(150), 1 + i % 7):
            changed[at] = f"v{rng.randrange(100_000)}"
        rows.append((i * 37 % 250, " ".join(changed)))
    got = {r.doc_id: r.component_id for r in
           near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {i: c for i, (_, c) in groups_by_brute_force(rows).items()}
    assert got == want and 1 < len(set(want.values())) < 250


def test_near_duplicates_of_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame(odd_texts, "doc_id long, text string")
    clashing = docs.withColumn("key", F.lit(1)).withColumn("component_id", F.lit("x"))
    got = {r.doc_id: r for r in near_duplicates(clashing).collect()}
    assert len(got) == len(odd_texts)
    assert [got[i].component_id for i in (1, 2, 3, 7, 8, 9, 10)] == [1, 1, 1, 7, 7, 9, 9]
    assert [got[i].n_shingles for i in (4, 5, 6, 7, 11)] == [0, 0, 0, 1, 1]
    assert got[None].component_id is None and got[None].kept
    kept = keep_one_of_each_group(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == len(odd_texts) - 4
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = connected_components(links.union(spark.createDataFrame([(900, 901)], "a long, b long")))
    assert {(r.node, r.component) for r in got.collect()} == {
        *((i, 0) for i in range(1, 200)), (901, 900)}


def test_exact_groups_of_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame([*odd_texts, (15, odd_texts[8][1])], "doc_id long, text string")
    for hashed in (F.md5, lambda c: F.lit("same")):  # the second makes every pair collide
        got = {r.doc_id: r for r in exact_duplicates(docs, "max", hashed).collect()}
        assert len(got) == docs.count()
        assert [got[i].keep_id for i in (1, 2, 3, 4, 5, 6, 9, 15)] == [2, 2, 3, 5, 5, 6, 15, 15]
        assert [got[i].group_size for i in (1, 3, 5, 9)] == [2, 1, 2, 2]
        assert got[None].keep_id is None and got[None].kept and got[None].group_size == 1
        assert got[13].text_sha256 == hashlib.sha256(odd_texts[12][1].encode()).hexdigest()
        assert {i for i, r in got.items() if not r.kept} == {1, 4, 9}
    repeated = docs.union(docs).withColumn("h", F.lit(0))
    left = drop_exact_copies(repeated)
    assert left.columns == repeated.columns and left.count() == docs.count() - 3
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (2, text), (2, "a text of its own that no other row has"), (3, text + " eleven")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in drop_exact_copies(docs).collect()} == {rows[0], rows[2], rows[3]}
    assert {tuple(r) for r in keep_one_of_each_group(docs).collect()} == {rows[0], rows[2]}


@pytest.mark.parametrize("block_rows", [1, 256])
def test_a_pair_that_shares_many_buckets_is_made_once(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)
    words = [f"w{i}" for i in range(100)]
    texts = spark.createDataFrame(
        [(i, " ".join([*words, f"end{i}"])) for i in (1, 2, 3)], "node long, text string")
    rows = [(key, node, 97, [0] * 6, node) for node in (1, 2, 3) for key in range(-5, 5) if key % node == 0]
    open_rows = spark.createDataFrame(
        rows, "key long, node long, size long, sketch array<long>, component long")
    assert sorted(map(tuple, _alike_pairs(open_rows, texts).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_rows_are_found_by_their_ids(spark):
    rows = spark.range(-500, 500).select(F.col("id").alias("node"), F.col("id").cast("string").alias("text"))
    ids = spark.createDataFrame([(i,) for i in (-500, -1, 0, 63, 64, 499, 7000)], "node long")
    found = _with_ids(rows.union(spark.sql("SELECT CAST(NULL AS long), 'no id'")), ids).collect()
    assert {tuple(r) for r in found} == {(i, str(i)) for i in (-500, -1, 0, 63, 64, 499)}
