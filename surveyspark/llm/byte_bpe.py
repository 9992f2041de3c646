"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap.  Every chunk is pre-tokenised on
its own, wherever Spark places it.  In an overlap, the first place where both
neighbours start a pre-token is a true boundary: the split pattern has no
memory, so from there on both find the same pre-tokens.  The text is stitched
at these places and its pieces are encoded in parallel.  Decoding joins the
bytes of the ids.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.sources.storage import write_and_read

#: Pre-tokens: contractions, words, numbers and signs with a leading space, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 2_048


@lru_cache(maxsize=4)
def encoding(ranks_file: str):
    """The vocabulary of a rank file (base64 token, space, rank on each line)."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def pre_token_starts(text: str) -> list[int]:
    """Where the pre-tokens of ``text`` start."""
    import regex

    return [found.start() for found in regex.compile(SPLIT_PATTERN).finditer(text)]


def _cut(texts: pa.Array, size: pa.Array, overlap: pa.Array) -> pa.Array:
    """The chunks of each text; each one reaches into the next."""
    return pa.array([
        [text[at : at + step + more] for at in range(0, len(text), step)]
        for text, step, more in zip(*(x.to_pylist() for x in (texts, size, overlap)), strict=True)
    ], pa.list_(pa.string()))


def _edges(texts: pa.Array, size: pa.Array, overlap: pa.Array) -> pa.Array:
    """Pre-token starts shared with the previous chunk and with the next one.

    Both are counted from where the respective later chunk starts.
    """
    rows = []
    for text, step, more in zip(*(x.to_pylist() for x in (texts, size, overlap)), strict=True):
        starts = pre_token_starts(text)
        rows.append({"head": [s for s in starts if s < more],
                     "tail": [s - step for s in starts if s >= step]})
    ints = pa.list_(pa.int32())
    return pa.array(rows, pa.struct([("head", ints), ("tail", ints)]))


def stitched_pieces(texts: DataFrame, chunk_chars: int = CHUNK_CHARS,
                    overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``row, piece, text``: each text of ``texts(row, text)`` cut at true pre-token boundaries.

    Where an overlap holds no common start (one pre-token is longer than it),
    the neighbours stay one piece.  The pieces of a row, in order, are its text.
    """
    size, more = F.lit(chunk_chars), F.lit(overlap_chars)
    cut = F.arrow_udf(_cut, "array<string>")
    edges = F.arrow_udf(_edges, "head array<int>, tail array<int>")
    chunks = texts.select("row", F.posexplode(cut("text", size, more)).alias("chunk", "text"))
    chunks = chunks.repartition("row", "chunk").withColumn("edges", edges("text", size, more))
    in_order = Window.partitionBy("row").orderBy("chunk")
    meets = F.array_min(F.array_intersect("edges.head", F.lag("edges.tail").over(in_order)))
    joined = chunks.withColumn("meets", meets).drop("edges")
    ends = F.lead(F.coalesce("meets", F.lit(0))).over(in_order) + chunk_chars
    begin = F.coalesce("meets", F.lit(0))
    parts = joined.select(
        "row", "chunk", F.sum(F.col("meets").isNotNull().cast("int")).over(in_order).alias("piece"),
        F.substring(F.col("text"), begin + 1, F.coalesce(ends, F.length("text")) - begin)
        .alias("part"))
    return parts.groupBy("row", "piece").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "part"))), lambda x: x["part"]), "")
        .alias("text"))


def encode_column(text: str, ranks_file: str) -> Column:
    """The token ids of a text column; null counts as empty."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = encoding(ranks_file)
        found = [vocabulary.encode_to_numpy(x.as_py(), disallowed_special=()) for x in texts]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        values = np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return encode(F.coalesce(text, F.lit("")))


def decode_column(ids: str, ranks_file: str) -> Column:
    """The bytes that the token ids of an array column stand for."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        vocabulary = encoding(ranks_file)
        values = column.flatten().to_numpy()
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
        return pa.array([vocabulary.decode_bytes(x.tolist())
                         for x in np.split(values, ends)[: len(column)]], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_file: str, chunk_chars: int = CHUNK_CHARS,
                     overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with ``token_ids array<int>`` in place of ``text``.

    ``ranks_file`` must be readable at that path on every executor.  Ids are
    those of encoding each pre-token of the whole text on its own, without
    special tokens.  A null text counts as empty and gets no ids.  Every row
    keeps its other columns and gives one row, also if rows repeat; a column
    named ``token_ids`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "token_ids")]
    long_text = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("others"), "text")
    short = rows.filter(~long_text).select("others", encode_column("text", ranks_file)
                                           .alias("token_ids"))
    # Written once, so that the row numbers hold when a task is run again.
    long = write_and_read(
        rows.filter(long_text).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    pieces = stitched_pieces(long.select("row", "text"), chunk_chars, overlap_chars)
    encoded = (
        pieces.select("row", "piece", encode_column("text", ranks_file).alias("ids"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("all"))
        .select("row", F.flatten(F.transform("all", lambda x: x["ids"])).alias("token_ids"))
    )
    both = short.union(long.select("row", "others").join(encoded, "row")
                       .select("others", "token_ids"))
    return both.select("others.*", "token_ids").drop("_")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``text_bytes``, the bytes of its ``token_ids``."""
    return encoded.withColumn("text_bytes", decode_column("token_ids", ranks_file))
