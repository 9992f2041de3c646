"""Drawing the documents that look most like a target corpus.

Every document gets the mean log ratio of its features (words and pairs of
words, hashed to buckets) between the target and the corpus.  Adding Gumbel
noise from a hash of ``doc_id`` and taking the highest scores draws documents
without replacement, in proportion to their importance.

The cut is found without sorting the corpus.  Random keys split what is still
open into ranges; their exact counts tell which range holds the last document
to be drawn, and only that range stays open.  The drawn documents alone are
sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.word_lists import word_lists
from surveyspark.sources.storage import write_and_read

BUCKETS = 10_000
#: Random keys that split the open range in each pass.
PIVOTS = 15

#: A-Z become a-z; ASCII signs separate words; letters, digits and other bytes stay.
_WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the buckets of the words and word pairs, of each piece of a text."""
    before: list[int] = []  # checksum of the last piece's last word
    for words in word_lists(text.translate(_WORD_BYTES)):
        single = list(map(crc32, words))
        # A checksum can be carried on: that of a pair starts from that of its first word.
        seconds = [b" " + w for w in words[1 - len(before) :]]
        pairs = map(crc32, seconds, before + single)
        found = np.fromiter(chain(single, pairs), dtype=np.int64, count=len(single) + len(seconds))
        yield len(words), found % BUCKETS
        before = single[-1:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``texts(text)``; null texts have no features."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for _, buckets in feature_buckets((text.as_py() or "").encode()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, dtype=np.int64)
    counted = texts.select("text").mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares of target and corpus, in whole thousandths."""
    above = (target + 1).astype(float) * float(corpus.sum() + BUCKETS)
    below = (corpus + 1).astype(float) * float(target.sum() + BUCKETS)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def _weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each text's features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words = n = total = 0
                for some, buckets in feature_buckets((text.as_py() or "").encode()):
                    n_words += some
                    n += len(buckets)
                    total += int(gains[buckets].sum())
                rows.append((n_words, n, total // n if n else 0))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def _after(key: tuple[int, int], sign: str = ">") -> str:
    """SQL for rows that come after ``key``, highest score first and then smallest id (``>=``: or at it)."""
    score, doc_id = key
    return f"(score < {score} OR (score = {score} AND doc_id {sign} {doc_id}))"


def _kth(rows: DataFrame, k: int) -> tuple[int, int]:
    """Score and id of the ``k``-th row of ``rows(score, doc_id)``, highest score first."""
    pivots: list[tuple[int, int]] = []
    turn = 0
    while True:
        # Even ranges lie between pivots, odd ones hold the rows equal to a pivot.
        place = " + ".join(["0", *(f"int({_after(p, sign)})" for p in pivots for sign in (">=", ">"))])
        drawn = [F.min_by(F.struct("score", "doc_id"), F.xxhash64("score", "doc_id", F.lit(turn + i)))
                 for i in range(PIVOTS)]
        ranges = rows.groupBy(F.expr(place).alias("range")).agg(F.count("*").alias("n"),
                                                                F.array(*drawn).alias("keys"))
        for found in sorted(ranges.collect()):  # 2 * PIVOTS + 1 at most
            if k <= found["n"]:
                break
            k -= found["n"]
        if found["range"] % 2:
            return pivots[found["range"] // 2]
        at = found["range"] // 2
        if at:
            rows = rows.filter(_after(pivots[at - 1]))
        if at < len(pivots):
            rows = rows.filter("NOT " + _after(pivots[at], ">="))
        pivots = sorted({tuple(x) for x in found["keys"]}, key=lambda x: (-x[0], x[1]))
        turn += PIVOTS


def _ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with each row's ``rank``, sorted in ranges side by side."""
    order = F.desc("score"), F.asc("doc_id")
    placed = write_and_read(
        drawn.repartitionByRange(*order).sortWithinPartitions(*order)
        # The number of the partition in the upper bits, of the row within it in the lower 33.
        .withColumn("place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))  # a row a partition
    return placed.withColumn("part", part).join(sizes, "part").withColumn(
        "rank", F.expr(f"before + (place & {(1 << 33) - 1}L) + 1"))


def importance_ranks(docs: DataFrame, target: DataFrame, share_pct: int = 25, min_words: int = 20,
                     seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs(doc_id, text)``.

    ``target(text)`` is the corpus to resemble.  Of the documents with at
    least ``min_words`` words, ``share_pct`` percent (rounded down) are drawn,
    the highest scores first, ties by the smaller ``doc_id``.  The others have
    null ``rank``.  Null and empty texts have no features and weight 0.  Rows
    without a ``doc_id`` have no score and are never drawn.  Rows that repeat a
    ``doc_id`` count one by one.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256),
                                1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((hashed + 0.5) / F.lit(4294967296.0))))
    scored = write_and_read(_weigh(docs, gains).withColumn("score", F.col("weight") + noise), "scores")
    candidate = f"n_words >= {int(min_words)} AND doc_id IS NOT NULL"
    eligible = scored.filter(candidate)
    k = eligible.count() * share_pct // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    undrawn = F.lit(None).cast("long")
    if not k:
        return scored.withColumn("rank", undrawn).select(columns)
    last = _kth(eligible.select("score", "doc_id"), k)
    reached = F.expr(f"{candidate} AND NOT {_after(last)}")
    winners = _ranked(scored.filter(reached)).withColumn(
        "rank", F.when(F.col("rank") <= k, F.col("rank")))  # rows equal to the last may be too many
    rest = scored.filter(~F.coalesce(reached, F.lit(False))).withColumn("rank", undrawn)
    return winners.select(columns).union(rest.select(columns))


def draw_documents(docs: DataFrame, target: DataFrame, share_pct: int = 25, min_words: int = 20) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows that share an id are drawn together."""
    drawn = importance_ranks(docs, target, share_pct, min_words).filter("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
