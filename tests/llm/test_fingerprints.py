import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surveyspark.llm.fingerprints import (
    HASHES, TABLE_CELLS, compare_versions, differences, differing_paragraphs, fingerprint, likeness,
    paragraph_digests)

PARTS = st.lists(st.integers(0, 400).map(lambda i: f"Paragraph number {i} of some text."), max_size=150)


@settings(max_examples=80, deadline=None)
@given(PARTS, PARTS)
def test_peeling_recovers_exactly_the_differing_paragraphs(a, b):
    a, b = "\n".join(a), " ".join(b)
    ours, theirs = set(paragraph_digests(a).tolist()), set(paragraph_digests(b).tolist())
    only_a, only_b = differing_paragraphs(a, b)
    assert (set(only_a.tolist()), set(only_b.tolist())) == (ours - theirs, theirs - ours)
    assert likeness(a, b) == pytest.approx(len(ours & theirs) / len(ours | theirs) if ours | theirs else 1)


def test_larger_sketches_are_tried_until_one_is_large_enough():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 5, 20, 200, 3000]
    common = rng.integers(0, 2**63, 50).astype(np.uint64)
    ours = [np.concatenate([common, rng.integers(0, 2**63, n).astype(np.uint64)]) for n in sizes]
    found = differences(ours, [common] * len(sizes))
    tries = [t for _, _, t in found]
    assert tries[:3] == [1, 1, 1] and tries == sorted(tries) and tries[-1] > tries[3] > 0
    for n, own, (only_ours, only_theirs, t) in zip(sizes, ours, found):
        assert set(only_ours.tolist()) == set(own[50:].tolist()) and not len(only_theirs)
        assert n <= HASHES * TABLE_CELLS * 4 ** (t - 1)


@pytest.mark.parametrize("text", [
    " ".join(f"word{i * i % 977}" for i in range(300)),
    "".join(chr(0x4E00 + i * i * i % 2003) for i in range(1500)),
    ";".join(f"x{i}=f({i * 31 % 97})" for i in range(200)),
    "ab " * 700,
], ids=["words", "no blanks", "code", "repeated"])
def test_edits_of_one_long_paragraph_change_few_digests(text):
    """All texts are made up."""
    assert likeness(text, text[: len(text) * 3 // 4] + "another end") > 0.5
    assert likeness(text, "A new start. " + text[50:]) > 0.7
    assert likeness(text, text[::-1].upper() + "Z") < 0.1


def test_column_over_odd_rows(spark, odd_texts):
    rows = spark.createDataFrame(
        [(i, t, (t or "") + "\nAn added line.") for i, t in odd_texts], "doc_id long, text string, new string")
    got = {r.doc_id: r.c for r in rows.select(
        "doc_id", compare_versions("text", "new", "text").alias("c")).collect()}
    assert len(got) == len(odd_texts)
    assert got[1].fingerprints[0] == got[2].fingerprints[0] == fingerprint(odd_texts[0][1])
    assert got[1].likeness == [0.5, 1.0] and got[4].likeness == [0.0, 1.0]
    assert got[1].fingerprints[0] != got[1].fingerprints[1]
