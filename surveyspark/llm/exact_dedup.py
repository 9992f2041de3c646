"""Exact deduplication by content hash, with the bytes compared inside each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.sources.storage import write_and_read


def exact_duplicates(docs: DataFrame, keep: str = "min", content_hash=F.md5) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs(doc_id, text)``.

    Rows with equal text are a group and the row with the smallest
    ``doc_id`` stays (``keep="max"``: the largest).  Groups are found by a
    128-bit hash; then every text is compared with the one that stays, and
    rows whose hash agrees but whose bytes differ are grouped by the text
    itself.  A null text counts as empty.  A row without a ``doc_id`` joins no
    group: it stays, with null ``keep_id``.  Rows that repeat a ``doc_id``
    with the same text count as members of its group and share its outcome.
    """
    best = {"min": F.min, "max": F.max}[keep]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    hashed = write_and_read(
        rows.select("doc_id", content_hash("text").alias("h"),
                    F.sha2("text", 256).alias("text_sha256")), "hashes")
    named = hashed.filter("doc_id IS NOT NULL")
    groups = (
        named.groupBy("h").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    members = named.select("doc_id", "h").distinct().join(groups, "h")

    def texts_of(ids: DataFrame, hash_column: Column) -> DataFrame:
        """The texts of some rows; ``h`` tells apart rows that repeat an id."""
        return rows.withColumn("h", hash_column).join(ids, ["doc_id", "h"])

    texts = write_and_read(texts_of(members, content_hash("text")), "copies")
    stays = texts.filter("doc_id = keep_id").groupBy("h").agg(F.min("text").alias("kept_text"))
    other = write_and_read(texts.join(stays, "h").filter("text != kept_text").select("h").distinct(),
                           "collisions")
    # Hash groups that hold more than one text are split by text.
    split = texts.join(other, "h").select("doc_id", "h", "text")
    by_text = split.groupBy("h", "text").agg(best("doc_id").alias("keep_id"),
                                             F.count("*").alias("group_size"))
    split = split.join(by_text, ["h", "text"]).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").distinct()
    whole = (
        hashed.join(groups, "h", "left").join(other.withColumn("mixed", F.lit(True)), "h", "left")
    )
    settled = whole.filter("mixed IS NULL OR doc_id IS NULL").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.when(F.col("doc_id").isNull(), 1).otherwise(F.coalesce("group_size", F.lit(1)))
        .cast("long").alias("group_size"), "text_sha256")
    resolved = whole.filter("mixed AND doc_id IS NOT NULL").select("doc_id", "text_sha256").join(
        split, ["doc_id", "text_sha256"]).select(settled.columns)
    return settled.union(resolved).select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("keep_id")).alias("keep_id"),
        "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    ).withColumn("kept", F.col("kept") | F.col("doc_id").isNull())


def drop_exact_copies(docs: DataFrame, keep: str = "min") -> DataFrame:
    """One row of each group of equal texts; all columns stay.

    Rows that repeat both ``doc_id`` and text leave one of them.
    """
    found = exact_duplicates(docs, keep)
    # The hash tells apart different texts that share an id.
    dropped = found.filter(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped_id"), F.col("text_sha256").alias("_dropped_hash"))
    same = [F.col("doc_id") == F.col("_dropped_id"),
            F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("_dropped_hash")]
    return (
        docs.join(dropped, same, "left_anti")
        .dropDuplicates(["doc_id", "text"]).select(docs.columns)
    )
