import re

from pyspark.sql import functions as F

from surveyspark.llm.license_scan import PHRASES, scan_licenses, signature_rules


def phrases_by_hand(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted({x for _, x in found})))


def test_phrases_match_a_plain_word_scan(spark, data_root, odd_texts):
    made_up = [
        (30, "MIT-License; (mit license) éMIT License. CC\nBY 4.0 apache  licenses Apache/LICENSE"),
        (31, "GNU general public_license, the gnu General PUBLIC license"), (32, "cc bye mit licenseé")]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select(
        (F.col("doc_id") + 100).alias("doc_id"), "text").union(
        spark.createDataFrame(odd_texts + made_up, "doc_id long, text string"))
    want = {r[0]: phrases_by_hand(r[1]) for r in docs.collect()}
    got = scan_licenses(docs).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_signatures_and_suppression(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0 (the terms)", "apache,apache-2", 0.9),
        (2, "# SPDX-License-Identifier: BSD-3-Clause", "bsd-3", 1.0),
        (3, "Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0.9),
        (4, "see https://www.gnu.org/licenses/gpl-3.0.html", "gpl-3", 0.95),
        (5, "under the GNU General Public License, version 3. All rights reserved",
         "all-rights-reserved,gpl,gpl-3", 0.7),
        (6, "the exmit licensed bsdx mpl", "", 0.0),
        (7, "BSD License and MIT License " * 300, "bsd,mit", 0.7)]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(
        spark.createDataFrame([r[:2] for r in rows] * 2, "doc_id long, text string")).collect()}
    assert got == {i: (labels, score) for i, _, labels, score in rows}
    assert len(signature_rules()) > 200
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_signature_fires_on_its_own(spark):
    rows = [
        ("https://www.eclipse.org/legal/epl-v10.html", "epl-1"), ("http://scripts.sil.org/OFL", "ofl-1.1"),
        ("https://curl.se/docs/copyright.html", "curl"), ("MIT No Attribution", "mit-0"),
        ("All rights\nreserved", "all-rights-reserved"), ("the Expat\r\n  License", "mit"),
        ("Redistribution and\nuse in source and binary forms, with or\nwithout modification", "bsd"),
        ("BigScience Open RAIL-M", "openrail"), ("https://license.coscl.org.cn/MulanPSL2", "mulan-2"),
        ("is in the public\tdomain", "public-domain"), ("two\r\nclause BSD", "bsd-2"), ("https://mozilla.org/MPL/MPL-1.1.html", "mpl-1.1")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {
        i: label for i, (_, label) in enumerate(rows)}


def test_repeated_rows_have_the_labels_of_one(spark):
    docs = spark.createDataFrame([(1, "some words, then MIT No Attribution")] * 3, "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).collect()] == ["mit-0"] * 3
