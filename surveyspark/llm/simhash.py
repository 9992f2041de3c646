"""Near-duplicate groups of documents by SimHash fingerprints that almost agree.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the
text's three-word shingles have it.  Fingerprints are linked if they differ in
at most two bits.  Two such fingerprints meet half way: each emits itself and
all its variants with one bit flipped, and the two have a variant in common.

Only distinct fingerprints emit variants, so copies cost nothing.  Those that
share a variant differ from it in one bit each.  A group therefore has 65
members at most and is aggregated as a mask of bits, not as a list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surveyspark.llm.components import connected_components
from surveyspark.llm.word_lists import word_lists
from surveyspark.sources.storage import discard, write_and_read

SHINGLE_WORDS = 3
SEED = 42
MAX_DIFFERING_BITS = 2

#: What turns a fingerprint into its variants: nothing, or one bit.
_FLIPS = "array(0L, " + ", ".join(f"shiftleft(1L, {i})" for i in range(64)) + ")"


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles, repeats included; 0 if it has no words.

    A text with fewer than ``SHINGLE_WORDS`` words has its whole sequence as its one shingle.
    """
    ones, n, last = np.zeros(64, dtype=np.int64), 0, []
    for words in word_lists(text.lower()):
        words = last + words
        shingles = zip(*(words[i:] for i in range(SHINGLE_WORDS)))
        hashes = np.array([xxh64_intdigest(b" ".join(x), SEED) for x in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
        last = words[1 - SHINGLE_WORDS :]
    if not n:
        return xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint((x.as_py() or "").encode()) for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
            ["doc_id", "fingerprint"])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct ``fingerprints(fingerprint)`` that almost agree.

    Those that share a variant are all within two bits of each other; each is
    linked to the smallest of them.
    """
    variants = fingerprints.select("fingerprint", F.explode(F.expr(_FLIPS)).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "flip")
    met = (
        variants.groupBy("variant")
        .agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("itself"))
        .filter("bit_count(flips) + int(itself) > 1")
        .withColumn("members", F.expr(
            f"""transform(filter({_FLIPS}, f -> (f = 0 AND itself) OR (f & flips) != 0),
                          f -> variant ^ f)"""))
    )
    return (
        met.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .filter(f"a != b AND bit_count(a ^ b) <= {MAX_DIFFERING_BITS}").distinct()
    )


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document
    itself included, and the row that has it is kept.  ``fingerprint`` is the
    64-bit value as a signed number.  Texts without words (null, empty, white
    space) have fingerprint 0 and are linked like any other.  Rows without a
    ``doc_id`` give no document a link; they stay, with null ``component_id``.
    Rows that repeat a ``doc_id`` are judged by their own text.  Other columns
    are ignored.
    """
    rows = write_and_read(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    nodes = write_and_read(
        rows.filter("doc_id IS NOT NULL").groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node")), "nodes")
    links = fingerprint_links(nodes)
    for side in "ab":  # links between fingerprints become links between their first documents
        links = links.join(nodes.select(F.col("fingerprint").alias(side), F.col("node").alias(f"{side}_node")),
                           side)
    links = write_and_read(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), "links")
    groups = write_and_read(
        nodes.join(connected_components(links), "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    discard(nodes, links)
    return (
        rows.join(groups, "fingerprint", "left")
        .select("doc_id", "fingerprint",
                F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
