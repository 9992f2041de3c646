"""Near-duplicate groups by a multi-index join of MinHash signatures.

Each distinct shingle set gets a signature of ``CHUNKS * CHUNK_WIDTH`` MinHash
values of 16 bits.  Signatures are cut into chunks; by the pigeonhole
principle two signatures that differ in at most
``CHUNKS * (CHUNK_ERRORS + 1) - 1`` values have a chunk with at most
``CHUNK_ERRORS`` differences.  Every way of leaving out that many values of a
chunk gives a join key, so all those pairs meet on a key.  Pairs that differ
more may meet too.  What is linked is decided on the full shingle sets.  At a
similarity of exactly 0.75 a pair meets with probability 0.9991, at 0.8 with
0.99998.

Groups of copies cost no pairs: equal shingle sets are one node, and in a
bucket every node is first compared with the bucket's smallest one only.  Nodes
with too many shingles of their own to be similar to any other then leave the
bucket, and the others are compared with a few picked nodes.  Just nodes that
are in different components after that are compared with each other: first by
long sketches of one bit for each of ``LONG_BITS`` hash functions, then, if
those are alike enough, by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.components import connected_components
from surveyspark.llm.word_sets import in_slices, mix64, shingle_sets
from surveyspark.sources.storage import discard, write_and_read

CHUNKS, CHUNK_WIDTH, CHUNK_ERRORS = 12, 7, 1
MIN_SIMILARITY_PCT = 75

_SIZE = CHUNKS * CHUNK_WIDTH
_SEEDS = mix64(np.arange(1, 2 * _SIZE + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = (_SEEDS[:_SIZE] | np.uint32(1))[:, None], _SEEDS[_SIZE:][:, None]
#: Nodes of a bucket that all its nodes are compared with, and the share of such
#: comparisons that must give a link for another round of them.
PICKS, PAYING_SHARE = 4, 0.1
#: A sketch holds four bits of each MinHash value, 16 values to a long.  At a similarity
#: of 0.75 fewer than this many values agree with a chance below one in 100,000.
MIN_AGREEING = 48
_LONGS = -(-_SIZE // 16)

#: The last comparison has that many hash functions, with one bit of each least value.  At a
#: similarity of 0.75 fewer bits than this agree with a chance below one in 100,000.
LONG_BITS, MIN_AGREEING_BITS = 2048, 1728
_LONG_SEEDS = mix64(np.arange(1001, 1001 + 2 * LONG_BITS, dtype=np.uint64)).astype(np.uint32)
_LONG_FACTORS, _LONG_SHIFTS = (_LONG_SEEDS[:LONG_BITS] | np.uint32(1))[:, None], _LONG_SEEDS[LONG_BITS:][:, None]
#: Rows of a bucket that are compared with as many others at a time.
BLOCK_ROWS = 1024


def _differing(i: int) -> str:
    """SQL for the number of values that differ in long ``i`` of the sketches of x and y."""
    z = f"(x.sketch[{i}] ^ y.sketch[{i}])"
    any_bit = " | ".join([z, *(f"shiftrightunsigned({z}, {k})" for k in (1, 2, 3))])
    return f"bit_count(({any_bit}) & {0x1111111111111111}L)"


_AGREEING = f"({_SIZE} - {' - '.join(map(_differing, range(_LONGS)))})"
_COMPARABLE = f"""100 * least(x.size, y.size) >= {MIN_SIMILARITY_PCT} * greatest(x.size, y.size)
    AND {_AGREEING} >= {MIN_AGREEING}"""
#: Size of the table that tells which texts met another one; 4 MB as bits.
FILTER_BITS = 1 << 25
#: Shingles hashed against all functions at a time.
_STEP = 2048
#: 1 where a key reads a value of its chunk, 0 where it leaves the value out.
_READS = np.array([[i not in left_out for i in range(CHUNK_WIDTH)]
                   for left_out in combinations(range(CHUNK_WIDTH), CHUNK_ERRORS)], dtype=np.uint64)


def _least_values(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray, step: int) -> np.ndarray:
    """A well-spread number for the smallest value of each hash function over a non-empty set."""
    base = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(base), step):
        np.minimum(least, (base[at : at + step] * factors + shifts).min(axis=1), out=least)
    return mix64(least.astype(np.uint64))


def signature(shingles: np.ndarray) -> bytes:
    """The MinHash values of a non-empty shingle set, 16 bits each."""
    return (_least_values(shingles, _FACTORS, _SHIFTS, _STEP) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def long_sketch(shingles: np.ndarray) -> np.ndarray:
    """Longs with one bit for each of ``LONG_BITS`` hash functions."""
    bits = _least_values(shingles, _LONG_FACTORS, _LONG_SHIFTS, _STEP // 16) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in in_slices(x.as_py() for x in batch.column("text")):
            bits = [long_sketch(s) for s in shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(at, len(texts)) for c in ("node", "keys")),
                 pa.array(bits, pa.list_(pa.int64()))], ["node", "keys", "bits"])
            at += len(texts)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """A row of longs with the low four bits of each row's MinHash values."""
    low = np.zeros((len(signatures), _LONGS * 16), dtype=np.uint64)
    low[:, :_SIZE] = signatures & np.uint16(15)
    places = np.arange(16, dtype=np.uint64) * np.uint64(4)
    return (low.reshape(-1, _LONGS, 16) << places).sum(axis=2, dtype=np.uint64).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype="<u2")
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(list(sketches(values.reshape(-1, _SIZE))), pa.list_(pa.int64()))],
            ["node", "sketch"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set hash and signature of each text."""
    import hashlib

    for batch in batches:
        at = 0
        for texts in in_slices(x.as_py() for x in batch.column("text")):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).slice(at, len(texts)) for c in ("doc_id", "text_hash")),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None
                          for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "text_hash", "n_shingles", "set_hash", "signature"])
            at += len(texts)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """The join keys of each signature: a row of keys for a row of MinHash values."""
    places = np.arange(_SIZE, dtype=np.uint64) << np.uint64(16)
    values = mix64(signatures.astype(np.uint64) + places + np.uint64(1))
    values = values.reshape(-1, CHUNKS, 1, CHUNK_WIDTH)
    keys = (values * _READS).sum(axis=3, dtype=np.uint64)
    salt = np.arange(CHUNKS * len(_READS), dtype=np.uint64).reshape(CHUNKS, len(_READS))
    return mix64(keys + mix64(salt + np.uint64(1))).reshape(len(signatures), -1)


def _spread_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            values = np.frombuffer(b"".join(part.column("signature").to_pylist()), dtype="<u2")
            keys = chunk_keys(values.reshape(-1, _SIZE))
            nodes = part.column("node").to_numpy(zero_copy_only=False)
            sizes = part.column("size").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.reshape(-1).view(np.int64)),
                pa.array(np.repeat(nodes, keys.shape[1])),
                pa.array(np.repeat(sizes, keys.shape[1])),
            ], ["key", "node", "size"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for at in range(0, batch.num_rows, 50):
            part = batch.slice(at, 50)
            n = part.num_rows
            texts = [x.as_py().encode() for c in ("text_a", "text_b") for x in part.column(c)]
            sets = shingle_sets(texts)
            shared = [len(np.intersect1d(x, y, assume_unique=True))
                      for x, y in zip(sets[:n], sets[n:], strict=True)]
            linked = [100 * s >= MIN_SIMILARITY_PCT * (len(x) + len(y) - s)
                      for s, x, y in zip(shared, sets[:n], sets[n:], strict=True)]
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among ``pairs(a, b)``, written once."""
    side = {x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"}
    return write_and_read(
        pairs.join(side["a"], "a").join(side["b"], "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long"), "links")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components that ``found`` becomes with further ``links``."""
    return connected_components(found.select(F.col("component").alias("a"), F.col("node").alias("b")).union(links))


def _open_rows(crowded: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of buckets whose nodes are in several components, with their components.

    ``least`` is the smallest size in the bucket.
    """
    bucket = Window.partitionBy("key")
    return (
        crowded.join(found, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumns({"lo": F.min("component").over(bucket), "hi": F.max("component").over(bucket),
                      "least": F.min("size").over(bucket)})
        .filter("lo < hi").drop("lo", "hi")
    )


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``node`` is in ``ids``, without a shuffle of most others.

    A table of ``FILTER_BITS`` bits, one set for the hash of each id, is small
    enough for every task and drops them where they are read.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    marks = (
        ids.select(place.alias("at")).groupBy(F.expr("at div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS int)))").alias("bits"))
    )
    likely = rows.withColumn("at", place).join(
        F.broadcast(marks), F.expr("at div 64 = word AND getbit(bits, CAST(at % 64 AS int)) = 1"), "left_semi")
    return likely.drop("at").join(ids, "node")


def _spread_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in in_slices(x.as_py() for x in batch.column("text")):
            sets = shingle_sets(texts)
            nodes = batch.column("node").slice(at, len(texts)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(nodes, [len(s) for s in sets])),
                pa.array(np.concatenate(sets).view(np.int64)),
            ], ["node", "shingle"])
            at += len(texts)


def _linkable_rows(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """``crowded`` without rows whose node is too different from all others.

    A shingle that only one of the nodes has is in no intersection.  With
    ``common`` other shingles, a similarity of t needs
    ``(1 + t) * common >= t * (sum of both sizes)``, so the smallest size in the
    bucket tells whether the node can have a link there at all.
    """
    nodes = crowded.select("node").distinct()
    own = (
        texts.join(nodes, "node").select("node", "text")
        .mapInArrow(_spread_shingles, "node long, shingle long")
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
        .filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    return (
        crowded.join(own, "node", "left")
        .filter(f"""{100 + MIN_SIMILARITY_PCT} * (size - coalesce(own, 0))
            >= {MIN_SIMILARITY_PCT} * (size + least)""")
        .drop("own", "least")
    )


def _closest_picks(open_rows: DataFrame) -> DataFrame:
    """For components that share a bucket, the pair ``(a, b)`` whose signatures agree most.

    One side is any node of a bucket, the other one of its ``PICKS`` picks, so
    the comparisons grow with the rows, not with their square.
    """
    node = F.struct("node", "component", "size", "sketch")
    picks = open_rows.groupBy("key").agg(F.array(*(
        F.min_by(node, F.xxhash64("key", "node", F.lit(i))) for i in range(PICKS))).alias("picks"))
    x, y = open_rows.alias("x"), picks.select("key", F.inline("picks")).alias("y")
    return (
        x.join(y, F.expr(f"x.key = y.key AND x.component != y.component AND {_COMPARABLE}"))
        .groupBy(F.least("x.component", "y.component").alias("lo"),
                 F.greatest("x.component", "y.component").alias("hi"))
        .agg(F.max_by(F.struct(F.least("x.node", "y.node").alias("a"),
                               F.greatest("x.node", "y.node").alias("b")), F.expr(_AGREEING)).alias("pair"))
        .select("pair.*").distinct()
    )


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The alike pairs of two blocks of rows that share a bucket; ``y`` is null for pairs within ``x``."""
    def columns(rows: pa.StructArray) -> tuple:
        node, component, size = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("node", "component", "size"))
        bits = rows.field("bits").flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(rows), -1)
        return node, component, size, bits, rows.field("keys")

    for batch in batches:
        found = []
        for i, key in enumerate(batch.column("key").to_pylist()):
            x = columns(batch.column("x").slice(i, 1).flatten())
            within = not batch.column("y")[i].is_valid
            y = x if within else columns(batch.column("y").slice(i, 1).flatten())
            key_sets: dict = {}

            def keys_of(side: tuple, at: int, known: dict = key_sets) -> set:
                node = side[0][at]
                if node not in known:
                    known[node] = set(side[4][at].as_py())
                return known[node]

            for at in range(len(x[0])):
                apart = x[1][at] < y[1] if within else x[1][at] != y[1]
                near = 100 * np.minimum(x[2][at], y[2]) >= MIN_SIMILARITY_PCT * np.maximum(x[2][at], y[2])
                others = np.flatnonzero(apart & near)
                differing = np.bitwise_count(x[3][at] ^ y[3][others]).sum(axis=1, dtype=np.int64)
                for other in others[LONG_BITS - differing >= MIN_AGREEING_BITS]:
                    if min(keys_of(x, at) & keys_of(y, other)) == key:
                        found.append(sorted((int(x[0][at]), int(y[0][other]))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _alike_pairs(open_rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of nodes in different components that share a bucket and have alike sketches.

    Near copies share many buckets; a pair is made in the one with the smallest key only.
    """
    keys = open_rows.groupBy("node").agg(F.collect_set("key").alias("keys"))
    bits = write_and_read(
        texts.join(keys, "node").select("node", "keys", "text")
        .mapInArrow(_long_sketches, "node long, keys array<long>, bits array<long>"), "sketches")
    block = F.expr(f"pmod(xxhash64(node), 1 + count(*) OVER (PARTITION BY key) div {BLOCK_ROWS})")
    blocks = write_and_read(
        open_rows.select("key", "node", "component", "size", block.alias("block")).join(bits, "node")
        .groupBy("key", "block").agg(F.collect_list(F.struct("node", "component", "size", "keys", "bits")).alias("rows")),
        "blocks")
    x, y = blocks.alias("x"), blocks.alias("y")
    across = x.join(y, F.expr("x.key = y.key AND x.block < y.block")).select(
        "x.key", F.col("x.rows").alias("x"), F.col("y.rows").alias("y"))
    within = blocks.filter("size(rows) > 1").select("key", F.col("rows").alias("x"), F.lit(None).alias("y"))
    pairs = write_and_read(within.union(across)
                           .mapInArrow(_compare_blocks, "a long, b long"), "pairs")
    discard(bits, blocks)
    return pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash`` for each row of ``docs(doc_id, text)``.

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of 0.75 or more.  ``component_id`` is the smallest
    ``doc_id`` that the links reach, the document itself included, and the
    row that has it is kept.  Null texts and texts without words have no
    shingles and no links.  Rows without a ``doc_id`` are their own component
    (null) and stay.  Of rows that repeat a ``doc_id`` all have the same
    outcome if their texts are equal.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    sets = write_and_read(
        rows.mapInArrow(_describe,
                        "doc_id long, text_hash long, n_shingles long, set_hash binary, signature binary"),
        "signatures")
    # One node for each distinct shingle set, named by its smallest document.
    named = sets.filter("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = named.groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    described = write_and_read(
        named.withColumnRenamed("doc_id", "node").join(nodes, ["set_hash", "node"])
        .select("node", F.col("n_shingles").alias("size"), "signature")
        .dropDuplicates(["node"]), "nodes")

    # All nodes of a bucket but the smallest, ``a``; one shuffle of the keys finds both.
    bucket = Window.partitionBy("key")
    met = write_and_read(
        described.mapInArrow(_spread_keys, "key long, node long, size long")
        .withColumns({"n": F.count("*").over(bucket), "a": F.min("node").over(bucket)})
        .filter("node > a"), "buckets")
    first = write_and_read(met.select("a", F.col("node").alias("b")).distinct(), "pairs")

    members = first.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = write_and_read(
        _with_ids(rows.withColumnRenamed("doc_id", "node").filter("text IS NOT NULL"), members)
        .dropDuplicates(["node"]), "texts")
    links = _similar(first, texts)
    found = connected_components(links)
    discard(links)

    # Join components that share a bucket, first through a few nodes of each bucket
    # for as long as that pays, then by comparing all nodes that are left.
    still_open = write_and_read(
        _open_rows(met.filter("n > 2").select("key", "node", "size"), found).drop("component"), "buckets")
    discard(met)
    crowded = write_and_read(
        _linkable_rows(still_open, texts)
        .join(described.mapInArrow(_sketch, "node long, sketch array<long>"), "node"), "buckets")
    discard(still_open, described)
    open_rows, paying = write_and_read(_open_rows(crowded, found), "buckets"), True
    while paying:
        tried = write_and_read(_closest_picks(open_rows), "pairs")
        more = _similar(tried, texts)
        joined = more.count()
        paying = joined > PAYING_SHARE * tried.count()
        if joined:
            # Groups that are one by now must not be compared pair by pair below.
            found = _joined(found, more)
            discard(open_rows)
            open_rows = write_and_read(_open_rows(crowded, found), "buckets")
        discard(tried, more)
    rest = _alike_pairs(open_rows, texts)
    last = _similar(rest.join(first, ["a", "b"], "left_anti"), texts)
    discard(crowded, open_rows, rest, first, texts)
    if not last.isEmpty():
        found = _joined(found, last)
    discard(last)

    groups = nodes.join(found, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("component_id"))
    return (
        sets.join(groups, "set_hash", "left")
        .select("doc_id", "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_hash")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that have an earlier near duplicate; all columns stay."""
    # The hash tells apart different texts that share an id.
    dropped = near_duplicates(docs).filter(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_hash"))
    return docs.join(
        dropped, [F.col("doc_id") == F.col("_dropped_id"), F.xxhash64("text") == F.col("_dropped_hash")], "left_anti")
