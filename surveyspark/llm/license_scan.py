"""License scan by ordered signature rules, in DataFrame functions only.

Each license below gives up to four signatures, in order of priority: its SPDX
tag, its URL, a sentence that grants it and its bare name.  A signature is only
tried on texts that contain one of its keywords, whatever white space they use.  Where detections overlap, one that
lies inside another of the same or a higher priority is dropped.

Fixed phrases are counted besides: see ``PHRASES``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Label, keywords of the name (lower case, split by |), SPDX ids, name, and part of its URL.
#: Every match of a name contains one of its keywords.
#: In names a blank stands for any white space.
LICENSES = [
    ("gpl-2", "gpl", r"GPL-2\.0(?:-only|-or-later|\+)?", r"GPL ?v?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3", "gpl", r"GPL-3\.0(?:-only|-or-later|\+)?", r"GPL ?v?3(?:\.0)?", r"gnu\.org/licenses/gpl-3\.0"),
    ("gpl-2", "general public", None, r"GNU General Public License,? \(?(?:version|v\.?) ?2(?:\.0)?", None),
    ("gpl-3", "general public", None, r"GNU General Public License,? \(?(?:version|v\.?) ?3(?:\.0)?", None),
    ("gpl", "general public", None, r"(?:GNU )?General Public Licen[cs]e", r"gnu\.org/(?:copyleft|licenses)/gpl\.(?:html|txt)"),
    ("lgpl-2.1", "lgpl", r"LGPL-2\.1(?:-only|-or-later|\+)?", r"LGPL ?v?2\.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3", "lgpl", r"LGPL-3\.0(?:-only|-or-later|\+)?", r"LGPL ?v?3(?:\.0)?", r"gnu\.org/licenses/lgpl-3\.0"),
    ("lgpl", "general public", None, r"(?:GNU )?(?:Lesser|Library) General Public Licen[cs]e", None),
    ("agpl-3", "agpl", r"AGPL-3\.0(?:-only|-or-later|\+)?", r"AGPL ?v?3(?:\.0)?", r"gnu\.org/licenses/agpl-3\.0"),
    ("agpl", "affero", None, r"(?:GNU )?Affero General Public Licen[cs]e", None),
    ("gfdl", "free documentation", r"GFDL-1\.[1-3](?:-\w+)*", r"GNU Free Documentation Licen[cs]e", r"gnu\.org/licenses/fdl"),
    ("apache-2", "apache", r"Apache-2\.0", r"Apache (?:Software )?Licen[cs]e,? \(?(?:version|v\.?)? ?2(?:\.0)?", r"apache\.org/licenses/LICENSE-2\.0"),
    ("apache-1.1", "apache", r"Apache-1\.1", r"Apache (?:Software )?Licen[cs]e,? \(?(?:version|v\.?)? ?1\.1", r"apache\.org/licenses/LICENSE-1\.1"),
    ("apache-1", "apache", r"Apache-1\.0", r"Apache (?:Software )?Licen[cs]e,? \(?(?:version|v\.?)? ?1\.0", r"apache\.org/licenses/LICENSE-1\.0"),
    ("mit", "mit licen|expat licen|x11 licen", r"MIT", r"(?:MIT|Expat|X11) Licen[cs]e", r"opensource\.org/licenses/mit"),
    ("mit-0", "mit no attribution", r"MIT-0", r"MIT No Attribution", r"opensource\.org/licenses/mit-0"),
    ("mit", "permission is hereby", None, r"Permission is hereby granted, free of charge, to any person obtaining a copy", None),
    ("bsd-2", "bsd", r"BSD-2-Clause(?:-\w+)*", r"(?:2|two)[- ]clause BSD|(?:Simplified|FreeBSD) BSD Licen[cs]e", r"opensource\.org/licenses/bsd-2-clause"),
    ("bsd-3", "bsd", r"BSD-3-Clause(?:-\w+)*", r"(?:3|three)[- ]clause BSD|(?:New|Modified|Revised) BSD Licen[cs]e", r"opensource\.org/licenses/bsd-3-clause"),
    ("bsd-4", "bsd", r"BSD-4-Clause(?:-\w+)*", r"(?:4|four)[- ]clause BSD|Original BSD Licen[cs]e", None),
    ("0bsd", "bsd", r"0BSD", r"(?:0|zero)[- ]clause BSD", r"opensource\.org/licenses/0bsd"),
    ("bsd", "bsd", None, r"BSD(?:[- ]style)? Licen[cs]e", None),
    ("bsd", "redistribution and use", None, r"Redistribution and use in source and binary forms, with or without modification", None),
    ("isc", "isc licen", r"ISC", r"ISC Licen[cs]e", r"opensource\.org/licenses/isc"),
    ("mpl-1.1", "mozilla", r"MPL-1\.1", r"Mozilla Public Licen[cs]e,? \(?(?:version|v\.?)? ?1\.1", r"mozilla\.org/MPL/1\.1|mozilla\.org/MPL/MPL-1\.1"),
    ("mpl-2", "mozilla", r"MPL-2\.0(?:-\w+)*", r"Mozilla Public Licen[cs]e,? \(?(?:version|v\.?)? ?2(?:\.0)?", r"mozilla\.org/(?:en-US/)?MPL/2\.0"),
    ("mpl-2", "mpl", r"MPL-2\.0(?:-\w+)*", r"MPL ?v?2(?:\.0)?", None),
    ("epl-1", "eclipse", r"EPL-1\.0", r"Eclipse Public Licen[cs]e,? (?:version|v\.?)? ?1\.0", r"eclipse\.org/legal/epl-v10"),
    ("epl-2", "eclipse", r"EPL-2\.0", r"Eclipse Public Licen[cs]e,? (?:version|v\.?)? ?2\.0", r"eclipse\.org/legal/epl-(?:2\.0|v20)"),
    ("cddl", "cddl", r"CDDL-1\.[01]", r"Common Development and Distribution Licen[cs]e", r"opensource\.org/licenses/cddl"),
    ("cpl-1", "common public", r"CPL-1\.0", r"Common Public Licen[cs]e", r"opensource\.org/licenses/cpl"),
    ("eupl", "european union public", r"EUPL-1\.[12]", r"European Union Public Licen[cs]e", r"joinup\.ec\.europa\.eu/.{0,40}eupl"),
    ("artistic", "artistic licen", r"Artistic-[12]\.0", r"Artistic Licen[cs]e", r"opensource\.org/licenses/artistic"),
    ("bsl-1", "boost software", r"BSL-1\.0", r"Boost Software Licen[cs]e", r"boost\.org/LICENSE_1_0"),
    ("busl-1.1", "business source", r"BUSL-1\.1", r"Business Source Licen[cs]e", r"mariadb\.com/bsl11"),
    ("sspl-1", "server side public", r"SSPL-1\.0", r"Server Side Public Licen[cs]e", r"mongodb\.com/licensing/server-side-public-license"),
    ("elastic-2", "elastic licen", r"Elastic-2\.0", r"Elastic Licen[cs]e(?: 2\.0)?", r"elastic\.co/licensing/elastic-license"),
    ("zlib", "zlib", r"Zlib", r"zlib(?:/libpng)? Licen[cs]e", r"opensource\.org/licenses/zlib"),
    ("libpng", "libpng", r"libpng-2\.0|Libpng", r"libpng Licen[cs]e", r"libpng\.org/pub/png/src/libpng-LICENSE"),
    ("python-2", "python software foundation", r"PSF-2\.0|Python-2\.0", r"Python Software Foundation Licen[cs]e", r"docs\.python\.org/\d/license"),
    ("php-3", "php licen", r"PHP-3\.0[01]?", r"PHP Licen[cs]e", r"php\.net/license"),
    ("ruby", "ruby licen", r"Ruby", r"Ruby Licen[cs]e", r"ruby-lang\.org/en/about/license"),
    ("postgresql", "postgresql", r"PostgreSQL", r"PostgreSQL Licen[cs]e", r"opensource\.org/licenses/postgresql"),
    ("openssl", "openssl", r"OpenSSL", r"OpenSSL Licen[cs]e", r"openssl\.org/source/license"),
    ("curl", "curl licen", r"curl", r"curl Licen[cs]e", r"curl\.se/docs/copyright"),
    ("unlicense", "unlicense", r"Unlicense", r"The Unlicense", r"unlicense\.org"),
    ("wtfpl", "wtfpl", r"WTFPL", r"WTFPL(?: version 2)?", r"wtfpl\.net"),
    ("ofl-1.1", "open font", r"OFL-1\.[01](?:-\w+)*", r"(?:SIL )?Open Font Licen[cs]e", r"scripts\.sil\.org/OFL"),
    ("ncsa", "ncsa", r"NCSA", r"(?:University of Illinois/)?NCSA Open Source Licen[cs]e", r"opensource\.org/licenses/ncsa"),
    ("ms-pl", "microsoft public", r"MS-PL", r"Microsoft Public Licen[cs]e", r"opensource\.org/licenses/ms-pl"),
    ("ms-rl", "microsoft reciprocal", r"MS-RL", r"Microsoft Reciprocal Licen[cs]e", r"opensource\.org/licenses/ms-rl"),
    ("afl-3", "academic free", r"AFL-3\.0", r"Academic Free Licen[cs]e", r"opensource\.org/licenses/afl"),
    ("osl-3", "open software", r"OSL-3\.0", r"Open Software Licen[cs]e", r"opensource\.org/licenses/osl"),
    ("qpl-1", "q public", r"QPL-1\.0", r"Q Public Licen[cs]e", r"opensource\.org/licenses/qpl"),
    ("vim", "vim licen", r"Vim", r"Vim Licen[cs]e", None),
    ("cecill", "cecill", r"CECILL-(?:2\.1|B|C)", r"CeCILL(?:-[BC])? (?:FREE SOFTWARE )?Licen[cs]e", r"cecill\.info/licences"),
    ("mulan-2", "mulan", r"MulanPSL-2\.0", r"Mulan Permissive Software Licen[cs]e", r"license\.coscl\.org\.cn/MulanPSL2"),
    ("upl-1", "universal permissive", r"UPL-1\.0", r"Universal Permissive Licen[cs]e", r"opensource\.org/licenses/upl"),
    ("cc0", "cc0", r"CC0-1\.0", r"CC0(?: 1\.0)?(?: Universal)?", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by", "cc by|cc-by|cc+by", r"CC-BY-[1-4]\.[05]", r"CC[- ]BY(?![- ](?:NC|ND|SA))(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by/"),
    ("cc-by-sa", "cc by|cc-by|cc+by", r"CC-BY-SA-[1-4]\.[05]", r"CC[- ]BY[- ]SA(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-sa/"),
    ("cc-by-nd", "cc by|cc-by|cc+by", r"CC-BY-ND-[1-4]\.[05]", r"CC[- ]BY[- ]ND(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-nc", "cc by|cc-by|cc+by", r"CC-BY-NC-[1-4]\.[05]", r"CC[- ]BY[- ]NC(?![- ](?:ND|SA))(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-sa", "cc by|cc-by|cc+by", r"CC-BY-NC-SA-[1-4]\.[05]", r"CC[- ]BY[- ]NC[- ]SA(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nc-nd", "cc by|cc-by|cc+by", r"CC-BY-NC-ND-[1-4]\.[05]", r"CC[- ]BY[- ]NC[- ]ND(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("cc-by", "creative commons", None, r"Creative Commons Attribution(?![- ](?:Non|No|Share))(?: [1-4]\.[05])?", None),
    ("cc-by-sa", "creative commons", None, r"Creative Commons Attribution[- ]Share-?Alike", None),
    ("cc-by-nc", "creative commons", None, r"Creative Commons Attribution[- ]Non-?Commercial(?![- ](?:No|Share))", None),
    ("odbl", "open database", r"ODbL-1\.0", r"Open (?:Data Commons Open )?Database Licen[cs]e", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", "open data commons", r"ODC-By-1\.0", r"Open Data Commons Attribution Licen[cs]e", r"opendatacommons\.org/licenses/by"),
    ("pddl", "public domain dedication", r"PDDL-1\.0", r"Public Domain Dedication (?:and|&) Licen[cs]e", r"opendatacommons\.org/licenses/pddl"),
    ("ogl-uk", "open government", r"OGL-UK-[1-3]\.0", r"Open Government Licen[cs]e", r"nationalarchives\.gov\.uk/doc/open-government-licence"),
    ("openrail", "openrail|open rail", None, r"(?:BigScience |CreativeML )?Open ?RAIL(?:-[MDS]+)?(?: Licen[cs]e)?", None),
    ("public-domain", "public domain", None, r"(?:dedicated|released|placed|is) (?:to|into|in) the public domain", None),
    ("all-rights-reserved", "rights reserved", None, r"All rights reserved", None),
]

#: Confidence of a signature by its priority: tag, URL, grant, name.
CONFIDENCE = (1.0, 0.95, 0.9, 0.7)
_GRANT = (r"(?:licen[cs]ed|released|distributed|available|published|provided) (?:to you )?under "
          r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")

#: Phrases counted as they are, word by word, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}

#: Words are runs of ASCII letters, digits and all non-ASCII characters.
_IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PHRASE = (rf"(?i)(?<!{_IN_WORD})(?:" + "|".join(_BETWEEN.join(p.split()) for p in PHRASES)
           + rf")(?!{_IN_WORD})")


def signature_rules() -> list[tuple[int, str, str, str]]:
    """``(priority, label, keywords, pattern)`` of every signature; keywords are split by |."""
    rules = []
    for label, keyword, tag, name, url in LICENSES:
        if tag:
            rules.append((0, label, "spdx-license", rf"SPDX-License-Identifier: ?(?:{tag})(?![\w.-])"))
        if url:
            host = re.match(r"(?:\\\.|[\w-])+", url)[0].replace("\\", "")
            rules.append((1, label, host, rf"https?://(?:www\.)?(?:{url})"))
        rules.append((2, label, keyword, rf"{_GRANT}(?:{name})(?!\w)"))
        rules.append((3, label, keyword, rf"(?<!\w)(?:{name})(?!\w)"))
    # Encoded names have a plus for a blank.
    return [(p, label, key, "(?i)" + pattern.replace("[- ]", "(?:[-+]| )").replace(" ?", r"\s*").replace(" ", r"\s+"))
            for p, label, key, pattern in rules]


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_IN_WORD + "+")).cast("long")


def count_phrases(text: str) -> Column:
    """``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of a text column.

    Words count from 0.  The places are where a phrase's words stand one after
    the other; the first and last are null if there is none.
    """
    whole = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(whole, F.lit(_PHRASE), F.lit(0))
    around = F.split(whole, _PHRASE, -1)
    has = whole.rlike(_PHRASE)
    plain = F.transform(found, lambda m: F.trim(F.regexp_replace(F.lower(m), _BETWEEN, " ")))
    labels = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    return F.struct(
        _words(whole).alias("n_words"),
        F.when(has, F.size(found)).otherwise(0).cast("long").alias("n_base"),
        F.when(has, _words(F.element_at(around, 1))).alias("first_word"),
        F.when(has, _words(whole) - _words(F.element_at(around, -1))
               - _words(F.element_at(found, -1))).alias("last_word"),
        F.when(has, F.array_sort(F.array_distinct(F.transform(plain, lambda p: labels[p]))))
        .otherwise(F.array().cast("array<string>")).alias("base_labels"))


def detect_licenses(docs: DataFrame) -> DataFrame:
    """``key, label, start, end, priority, confidence`` of the detections in ``docs(key, text)``.

    ``start`` counts code points from 0 and ``end`` is exclusive.  Detections
    inside another one of the same or a higher priority are left out.  Rows
    that repeat a key count once.
    """
    rules = signature_rules()
    keywords = sorted({word for _, _, key, _ in rules for word in key.split("|")})
    table = F.array(*(F.struct(F.lit(i).alias("rule"), F.lit(p).alias("priority"),
                               F.lit(label).alias("label"),
                               F.array(*map(F.lit, key.split("|"))).alias("keywords"),
                               F.lit(pattern).alias("pattern"))
                      for i, (p, label, key, pattern) in enumerate(rules)))
    # White space becomes single blanks, so that line breaks do not hide a keyword.  The array
    # of one text has it made once, not for every keyword.
    low = F.array(F.regexp_replace(F.lower("text"), r"\s+", " "))
    some = docs.withColumn("present", F.flatten(F.transform(low, lambda t: F.filter(
        F.array(*map(F.lit, keywords)), lambda k: F.contains(t, k)))))
    tried = some.filter(F.size("present") > 0).select("key", "text", F.explode(F.filter(
        table, lambda r: F.arrays_overlap("present", r["keywords"]))).alias("r"))
    pattern = F.col("r.pattern")
    hits = (
        tried.filter(F.rlike("text", pattern))
        .select("key", "r.rule", "r.priority", "r.label",
                F.transform(F.split("text", pattern, -1), F.length).alias("gaps"),
                F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("sizes"))
        .dropDuplicates(["key", "rule"])
        .select("key", "rule", "priority", "label",
                F.posexplode(F.arrays_zip("gaps", "sizes")).alias("n", "m"))
    )
    so_far = Window.partitionBy("key", "rule").orderBy("n")
    spans = hits.withColumn("end", F.sum(F.col("m.gaps") + F.coalesce("m.sizes", F.lit(0))).over(so_far))
    spans = spans.filter("m.sizes IS NOT NULL").withColumn("start", F.col("end") - F.col("m.sizes"))
    earlier = (
        Window.partitionBy("key").orderBy("start", F.desc("end"), "priority", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = F.lit(False)
    for p in range(len(CONFIDENCE)):
        reach = F.max(F.when(F.col("priority") == p, F.col("end"))).over(earlier)
        inside = inside | ((F.col("priority") >= p) & (F.coalesce(reach, F.lit(-1)) >= F.col("end")))
    confidence = F.element_at(F.array(*map(F.lit, CONFIDENCE)), F.col("priority") + 1)
    return spans.withColumn("inside", inside).filter("NOT inside").select(
        "key", "label", "start", "end", "priority", confidence.alias("confidence"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)`` with its phrases and license labels.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``: the counts of ``count_phrases``; ``labels`` holds those of the
    signatures too (both sorted, joined by commas); ``score`` is the confidence
    of the best detection, 0 if there is none.  Null texts count as empty.
    """
    row = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", "text", F.md5(row).alias("key"))
    found = detect_licenses(keyed.select("key", "text")).groupBy("key").agg(
        F.collect_set("label").alias("more"), F.max("confidence").alias("best"))
    base = keyed.select("doc_id", "key", count_phrases("text").alias("b")).select("doc_id", "key", "b.*")
    none = F.array().cast("array<string>")
    return base.join(found, "key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("more", none))), ",")
        .alias("labels"),
        F.greatest(F.coalesce("best", F.lit(0.0)),
                   F.when(F.col("n_base") > 0, CONFIDENCE[-1]).otherwise(0.0)).alias("score"))
