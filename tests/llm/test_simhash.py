import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from surveyspark.llm.queries import simhash_groups
from surveyspark.llm.simhash import fingerprint, simhash_duplicates
from surveyspark.llm.word_lists import word_lists

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    runs = [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(fingerprints):
    """Row number -> smallest row number reachable, from all pairs of distinct fingerprints."""
    first = {}
    for i, f in sorted(fingerprints.items()):
        first.setdefault(f, i)
    root = {f: f for f in first}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a, b in combinations(first, 2):
        if (a ^ b).bit_count() <= 2:
            a, b = sorted((find(a), find(b)), key=first.get)
            root[b] = a
    return {i: first[find(f)] for i, f in fingerprints.items()}


def test_groups_match_all_pairs_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    want = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    got = simhash_groups(spark, small_dir).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == want
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got)
    assert {r.doc_id: r.component_id for r in got} == groups_of(want)


def test_fingerprints_up_to_two_bits_apart_are_joined(spark, monkeypatch):
    from surveyspark.llm import simhash

    rng = random.Random(3)
    found = [0, 1 << 63, (1 << 64) - 1]
    for _ in range(25):  # a few bits flipped again and again, so that groups and near misses arise
        f = rng.getrandbits(64)
        for _ in range(12):
            found.append(f)
            for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3])):
                f ^= 1 << bit
    rng.shuffle(found)
    # Texts stand for their fingerprints here.
    rows = spark.createDataFrame([(i, f - (f >> 63 << 64)) for i, f in enumerate(found)],
                                 "doc_id long, fingerprint long")
    links = simhash.fingerprint_links(rows.select("fingerprint").distinct())
    groups = {(r.node, r.component) for r in simhash.connected_components(links).collect()}
    root = dict(groups)
    signed = {i: f - (f >> 63 << 64) for i, f in enumerate(found)}
    want = groups_of(dict(enumerate(found)))
    for i, j in combinations(range(len(found)), 2):
        same = root.get(signed[i], signed[i]) == root.get(signed[j], signed[j])
        assert same == (want[i] == want[j])


def test_odd_rows(spark, odd_texts):
    docs = spark.createDataFrame(odd_texts, "doc_id long, text string").withColumn(
        "fingerprint", F.lit("x")).withColumn("component_id", F.lit(0))
    got = {r.doc_id: r for r in simhash_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == {
        i: plain_fingerprint(t) for i, t in odd_texts}
    assert [got[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 4, 4, 7, 7]
    assert got[None].component_id is None and got[None].kept
    assert simhash_duplicates(docs.union(docs)).count() == 2 * len(odd_texts)
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_pieces_of_a_long_text_change_nothing(monkeypatch):
    text = " ".join(f"w{i % 313}" for i in range(2000)).encode()
    whole = fingerprint(text)
    monkeypatch.setattr("surveyspark.llm.simhash.word_lists", lambda t: word_lists(t, 5))
    assert fingerprint(text) == whole == plain_fingerprint(text.decode())
    assert fingerprint(b"one two") == plain_fingerprint("one two")
