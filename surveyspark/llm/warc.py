"""WARC archives of web pages: written with an index first, read by byte ranges.

Every record is a gzip member of its own.  While archives are written, an index
row is kept for each record: file, offset, length, URL and payload digest.
Reading selects index rows, sorts them by offset and fetches neighbouring
records with one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.shared_files import create_folder, shared_file
from surveyspark.sources.storage import write_and_read

#: Smaller payloads are stored again instead of referring to an earlier record.
LEAST_REVISIT_BYTES = 100
#: Records up to this far apart are fetched together, up to this much at once.
MAX_GAP_BYTES, MAX_READ_BYTES = 1 << 16, 8 << 20

RECORD_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None) -> bytes:
    """A response record with the payload, or a revisit record without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", RECORD_DATE),
            # White space cannot stand in a header value.
            ("WARC-Target-URI", "".join((url or record_id(page_id)[1:-1]).split())),
            ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        head += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in ``folder``; returns the index.

    One index row for each page: ``page_id, url, digest, record_type, path,
    offset, length``.  The payload is the page's HTML in UTF-8 (null: empty).
    Of equal payloads of at least ``LEAST_REVISIT_BYTES``, the page with the
    smallest id is stored as response and the others as revisits of it.  Pages
    without an id are responses, as are rows that repeat the smallest id.  A
    task that runs again writes a new file; only files that the index names
    count.
    """
    create_folder(folder)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    large = rows.filter((F.octet_length("html") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    revisits = write_and_read(
        large.select("page_id", "digest").join(first.filter("first < last"), "digest")
        .filter("page_id > first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct(),
        "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        system, place = shared_file(path)
        at = 0
        with system.open_output_stream(place, compression=None) as out:
            for batch in batches:
                offsets, lengths = [], []
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest",
                                                          "refers_to")), strict=True):
                    page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                    data = gzip.compress(
                        make_record(page_id, url, html.encode(), digest, refers_to), 6, mtime=0)
                    out.write(data)
                    offsets.append(at)
                    lengths.append(len(data))
                    at += len(data)
                kinds = ["response" if x is None else "revisit"
                         for x in batch.column("refers_to").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("page_id", "url", "digest")), pa.array(kinds),
                     pa.array([path] * len(kinds)), pa.array(offsets, pa.int64()),
                     pa.array(lengths, pa.int64())],
                    ["page_id", "url", "digest", "record_type", "path", "offset", "length"])

    index = rows.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        write, "page_id long, url string, digest string, record_type string, path string, "
               "offset long, length long")
    return write_and_read(index, "warc_index")


def coalesce_ranges(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted ``(offset, length)`` ranges in groups that one read fetches."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > MAX_GAP_BYTES
                      or offset + length - group[0][0] > MAX_READ_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(selected: DataFrame) -> DataFrame:
    """``record_id, record_type, url, payload_digest, refers_to, payload`` of index rows.

    ``selected`` needs ``path, offset, length``.  A revisit has a null payload;
    ``refers_to`` names the record that has it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_path: dict[str, list[tuple[int, int]]] = {}
            for path, *span in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length")),
                                   strict=True):
                by_path.setdefault(path, []).append(tuple(span))
            for path, ranges in by_path.items():
                system, place = shared_file(path)
                with system.open_input_file(place) as file:
                    for group in coalesce_ranges(sorted(ranges)):
                        begin = group[0][0]
                        data = file.read_at(sum(group[-1]) - begin, begin)
                        found = [parse_record(gzip.decompress(data[o - begin : o - begin + n]))
                                 for o, n in group]
                        yield pa.RecordBatch.from_arrays([
                            *(pa.array([h.get(name) for h, _ in found], pa.string()) for name in
                              ("WARC-Record-ID", "WARC-Type", "WARC-Target-URI",
                               "WARC-Payload-Digest", "WARC-Refers-To")),
                            pa.array([None if "WARC-Refers-To" in h else p for h, p in found],
                                     pa.binary()),
                        ], ["record_id", "record_type", "url", "payload_digest", "refers_to", "payload"])

    parts = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = (
        selected.select("path", "offset", "length")
        .repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")
    )
    return in_order.mapInArrow(
        read, "record_id string, record_type string, url string, payload_digest string, "
              "refers_to string, payload binary")
