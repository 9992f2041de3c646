"""Token-id files of patched frame-of-reference blocks.

A file holds the ids of many documents, one after the other, in blocks of
``BLOCK`` ids.  Each block stores its smallest id, the differences from it at
one bit width, and a list of the differences that do not fit (patches).  The
width is the one that holds ``FITTING`` of the block's differences.  An index
at the end has where each block and each document starts, so a reader can
fetch any document by reading its blocks only.

    file    = block* footer footer_length:u64 "PFORIDS1"
    block   = least:u32 width:u8 n_patches:u16 packed:u64[8 * width]
              patch_place:u16[n_patches] patch_value:u32[n_patches]
    footer  = n_blocks:u64 n_docs:u64 n_ids:u64
              block_start:u64[n_blocks + 1] doc_id:i64[n_docs] doc_start:u64[n_docs]

All numbers are little-endian.  The last block is filled up with its last id.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.shared_files import create_folder, shared_file
from surveyspark.sources.storage import write_and_read

BLOCK = 512
FITTING = 0.95
MAGIC = b"PFORIDS1"
#: Words whose ids a task remembers; the list starts anew when it is full.
REMEMBERED_WORDS = 400_000
#: Stands for a missing document id in a file.
NO_ID = -(1 << 63)

_HEAD = struct.Struct("<IBH")
_LANES = 64
#: ASCII signs between a Latin letter and white space are a pre-token of their own.
_SIGN = rb"[!-/:-@\[-`{-~]"
_CLOSING = re.compile(
    rb"(%b(?:(?<=[a-z].)|(?<=\xc3[\xa0-\xb6\xb8-\xbf].))%b*)(?!\S)" % (_SIGN, _SIGN))


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` numbers below ``2 ** width`` as rows of 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, _LANES).T.astype(np.uint64))
    words = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for i in range(_LANES):
        word, shift = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    rows = np.ascontiguousarray(words.reshape(-1, width).T)
    values = np.zeros((_LANES, rows.shape[1]), dtype=np.uint64)
    for i in range(_LANES):
        word, shift = divmod(i * width, 64)
        values[i] = rows[word] >> np.uint64(shift)
        if shift + width > 64:
            values[i] |= rows[word + 1] << np.uint64(64 - shift)
    return (values & np.uint64((1 << width) - 1)).T.reshape(len(words), BLOCK)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids`` (uint32), whose number is a multiple of ``BLOCK``."""
    rows = ids.reshape(-1, BLOCK)
    least = rows.min(axis=1, keepdims=True)
    over = rows - least
    common = np.partition(over, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1]
    widths = np.frexp(common.astype(np.float64))[1]  # bits of the common differences
    blocks: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        outlier = over[at].astype(np.uint64) >> np.uint64(width) != 0
        packed = _pack(np.where(outlier, 0, over[at]), width) if width else None
        for k, i in enumerate(at):
            places = np.flatnonzero(outlier[k])
            blocks[i] = b"".join((
                _HEAD.pack(int(least[i, 0]), width, len(places)),
                packed[k].astype("<u8").tobytes() if width else b"",
                places.astype("<u2").tobytes(), over[i, places].astype("<u4").tobytes()))
    return blocks


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``."""
    heads = [_HEAD.unpack_from(data, s) for s in starts.tolist()]
    widths = np.array([h[1] for h in heads], dtype=np.int64)
    out = np.zeros((len(heads), BLOCK), dtype=np.uint32)
    for width in np.unique(widths).tolist():
        at, size = np.flatnonzero(widths == width), BLOCK // 8 * width
        if width:
            packed = b"".join(data[s : s + size] for s in (starts[at] + _HEAD.size).tolist())
            out[at] = _unpack(np.frombuffer(packed, "<u8").reshape(len(at), -1), width)
    for i, (least, width, patches) in enumerate(heads):
        if patches:
            at = int(starts[i]) + _HEAD.size + BLOCK // 8 * width
            places = np.frombuffer(data, "<u2", patches, at)
            out[i, places] = np.frombuffer(data, "<u4", patches, at + 2 * patches)
        out[i] += np.uint32(least)
    return out.reshape(-1)


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file whose pre-tokens never span white space.

    The file must lower-case texts, drop white space, and make runs of letters
    and runs of signs pre-tokens of byte-level BPE.  Texts repeat their words,
    so each word is encoded once and remembered.  Words of Latin letters go
    straight to the model; all others take the library's whole way.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.model = self.tokenizer.model
        self.spelling = {i: spell(chr(i))[0][0] for i in range(0xAA, 0x100) if chr(i).isalpha()}
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        data = text.encode()
        if b"<|" not in data:  # special tokens are told from their exact spelling
            data = _CLOSING.sub(rb" \1", data.lower())
        words = data.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn([w for w in dict.fromkeys(words) if w not in self.known])
            if not all(map(self.known.__contains__, words)):
                self._learn(list(dict.fromkeys(words)))
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        other = []
        for word in words:
            text = word.decode()
            # Letters up to U+00FF stay one pre-token under any normalisation.
            if text.isalpha() and max(text) <= "\xff":
                tokens = self.model.tokenize(text.lower().translate(self.spelling))
                self.known[word] = np.array([t.id for t in tokens], "<u4").tobytes()
            else:
                other.append(text)
        found = self.tokenizer.encode_batch(other, add_special_tokens=False)
        self.known.update((w.encode(), np.array(e.ids, "<u4").tobytes())
                          for w, e in zip(other, found, strict=True))
        if len(self.known) > REMEMBERED_WORDS:  # the words of this text stay
            self.known = {w: self.known[w] for w in words}


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that later tasks know its words."""
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` in ascending ``doc_id`` order; one row for each file.

    Each text is encoded whole, without special tokens, and followed by
    ``end_id``; a null text counts as empty.  Returns ``path, first_doc,
    n_docs, n_ids, start``, where ``start`` counts the ids of all files before
    it.  Rows without a ``doc_id`` come first; rows that repeat one
    follow each other.  A task that runs again writes a new file, and only the
    files that the returned table names count.
    """
    create_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), struct.pack("<I", end_id)
        doc_ids, doc_sizes, starts, at, held, waiting = [], [], [0], 0, [], 0
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.ids"
        system, place = shared_file(path)
        with system.open_output_stream(place) as out:

            def put(ids: bytes) -> None:
                nonlocal at
                for block in encode_blocks(np.frombuffer(ids, "<u4")):
                    out.write(block)
                    at += len(block)
                    starts.append(at)

            for batch in batches:
                doc_ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py() or "") + end
                    doc_sizes.append(len(ids) // 4)
                    held.append(ids)
                    waiting += len(ids)
                    if waiting >= 1 << 20:
                        data = b"".join(held)
                        whole = len(data) // (4 * BLOCK) * 4 * BLOCK
                        put(data[:whole])
                        held, waiting = [data[whole:]], len(data) - whole
            if waiting:
                data = b"".join(held)
                put(data + data[-4:] * (-(len(data) // 4) % BLOCK))
            sizes = np.array(doc_sizes, dtype=np.int64)
            footer = b"".join((
                struct.pack("<QQQ", len(starts) - 1, len(sizes), int(sizes.sum())),
                np.array(starts, "<u8").tobytes(),
                np.concatenate([np.zeros(0, np.int64), *doc_ids]).astype("<i8").tobytes(),
                (np.cumsum(sizes) - sizes).astype("<u8").tobytes()))
            out.write(footer + struct.pack("<Q", len(footer)) + MAGIC)
        if len(sizes):
            yield pa.RecordBatch.from_pylist([{
                "path": path, "first_doc": int(doc_ids[0][0]), "n_docs": len(sizes),
                "n_ids": int(sizes.sum())}])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    )
    files = write_and_read(
        in_order.mapInArrow(write, "path string, first_doc long, n_docs long, n_ids long"), "files")
    # One row for each file, so that this order fits into one task.
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_index(path: str) -> dict[str, np.ndarray]:
    """Block starts, document ids and document starts of a token file."""
    system, place = shared_file(path)
    with system.open_input_file(place) as file:
        size = file.size()
        length, magic = struct.unpack("<Q8s", file.read_at(16, size - 16))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        footer = file.read_at(length, size - 16 - length)
    blocks, docs, ids = struct.unpack_from("<QQQ", footer)
    at = 24 + 8 * (blocks + 1)
    return {"blocks": np.frombuffer(footer, "<u8", blocks + 1, 24),
            "doc_ids": np.frombuffer(footer, "<i8", docs, at),
            "doc_starts": np.append(np.frombuffer(footer, "<u8", docs, at + 8 * docs), ids)}


def read_ids(path: str, first: int, last: int, blocks: np.ndarray) -> np.ndarray:
    """The ids at places ``first`` to ``last`` (exclusive), from the blocks that hold them."""
    if first >= last:
        return np.zeros(0, dtype=np.uint32)
    lo, hi = first // BLOCK, -(-last // BLOCK)
    system, place = shared_file(path)
    begin = int(blocks[lo])
    with system.open_input_file(place) as file:
        data = file.read_at(int(blocks[hi]) - begin, begin)
    ids = decode_blocks(data, (blocks[lo:hi] - np.uint64(begin)).astype(np.int64))
    return ids[first - lo * BLOCK : last - lo * BLOCK]


def read_token_files(files: DataFrame, ids_at_once: int = 1 << 20) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``files(path, start)``.

    ``start`` counts all ids before the document; ``ids`` are its ids, the end
    id included, as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(*(batch.column(c).to_pylist() for c in ("path", "start")),
                                    strict=True):
                index = read_index(path)
                starts = index["doc_starts"].astype(np.int64)
                at = 0
                while at < len(index["doc_ids"]):
                    # As many whole documents as fit, one at least.
                    to = max(at + 1, int(np.searchsorted(starts, starts[at] + ids_at_once, "right")) - 1)
                    ids = read_ids(path, int(starts[at]), int(starts[to]), index["blocks"])
                    data, cuts = ids.astype("<u4").tobytes(), 4 * (starts[at : to + 1] - starts[at])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(index["doc_ids"][at:to]), pa.array(starts[at:to] + offset),
                        pa.array(np.diff(starts[at : to + 1])),
                        pa.array([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    at = to

    spread = files.select("path", "start").repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary").withColumn(
        "doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
