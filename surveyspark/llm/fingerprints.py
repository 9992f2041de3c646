"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs:
every paragraph's digest is added to one cell of each of ``HASHES`` tables.
Subtracting two sketches cancels what both texts share.  Cells with a single
digest left are peeled off until the differing digests are known.  If too many
differ for the sketch, peeling fails and is tried again with larger sketches.

Paragraphs end at line breaks and sentences.  What is still long is cut at places
chosen by the characters around them, so that an edit changes few digests.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark.llm.word_sets import mix64

HASHES = 3
#: Cells of each table of a stored fingerprint.
TABLE_CELLS = 12
#: How much larger the tables of the next try are.
GROWTH = 4
#: Rows are compared side by side until they have about this many digests.
DIGESTS_AT_ONCE = 20_000

#: Longer paragraphs are cut, on average after every ``PIECE`` characters.
LONG = 96
PIECE = 32

_SALTS = mix64(np.arange(11, 11 + HASHES, dtype=np.uint64))[:, None]


def pieces(part: str) -> list[str]:
    """A long paragraph, cut wherever a hash of the last four characters says so.

    Text that repeats itself may have no such place; it is cut evenly.
    """
    code = np.frombuffer(part.encode("utf-32-le"), dtype="<u4")
    pairs = code[1:] * np.uint32(0x85EBCA6B) + code[:-1]
    hashed = (pairs[2:] * np.uint32(0xC2B2AE35) + pairs[:-2]) * np.uint32(0x9E3779B1)
    cuts = np.flatnonzero(hashed < np.uint32(2**32 // PIECE)) + 4
    found, start = [], 0
    for end in (*cuts.tolist(), len(part)):
        found += [part[i : min(i + 8 * PIECE, end)] for i in range(start, end, 8 * PIECE)]
        start = end
    return found


@lru_cache(maxsize=8)
def paragraph_digests(text: str) -> np.ndarray:
    """A 64-bit digest of each paragraph; repeats of a paragraph are numbered and so differ."""
    seen: dict[str, int] = {}
    digests = []
    for end in ".!?":
        text = text.replace(end + " ", end + "\n")
    for paragraph in text.split("\n"):
        paragraph = paragraph.strip()
        for part in pieces(paragraph) if len(paragraph) > LONG else (paragraph,) if paragraph else ():
            seen[part] = n = seen.get(part, 0) + 1
            digests.append(blake2b(part.encode(), digest_size=8, salt=n.to_bytes(8, "little")).digest())
    return np.frombuffer(b"".join(digests), dtype="<u8").astype(np.uint64)


def _cells(owners: np.ndarray, digests: np.ndarray, size: int) -> np.ndarray:
    """The cell of each digest in each table, counted through the sketches of all owners."""
    place = (mix64(digests ^ _SALTS) % np.uint64(size)).astype(np.int64)
    return (owners * (HASHES * size) + place + size * np.arange(HASHES)[:, None]).reshape(-1)


def sketches(digests: list[np.ndarray], size: int) -> np.ndarray:
    """For each text: number of digests, their sum and the sum of their checks, for each cell."""
    owners = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
    every = np.concatenate(digests) if digests else np.zeros(0, dtype=np.uint64)
    table = np.zeros((3, len(digests) * HASHES * size), dtype=np.uint64)
    at = _cells(owners, every, size)
    np.add.at(table[0], at, np.uint64(1))
    np.add.at(table[1], at, np.tile(every, HASHES))
    np.add.at(table[2], at, np.tile(mix64(every + np.uint64(1)), HASHES))
    return table.reshape(3, len(digests), HASHES * size)


def peel(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What sketches differ in: pair, digest and sign of each digest found, and the pairs that failed.

    All pairs are peeled side by side, one of their tables at a time.  The sign
    is 1 for a digest of the first text and -1 (as an unsigned number) for one
    of the second.  A pair fails if its sketch is too small.
    """
    pairs, size = difference.shape[1], difference.shape[2] // HASHES
    table = difference.reshape(3, -1).copy()
    found, idle = [], 0
    for turn in range(HASHES * (HASHES * size + 1)):  # each full turn recovers a digest or is the last
        counts, sums, checks = (x.reshape(pairs, HASHES, size)[:, turn % HASHES].reshape(-1) for x in table)
        single = np.flatnonzero((counts + np.uint64(1) <= np.uint64(2)) & (counts != 0))
        sign = counts[single]
        digests = sums[single] * sign
        pure = checks[single] * sign == mix64(digests + np.uint64(1))
        if not pure.any():
            idle += 1
            if idle == HASHES:
                break
            continue
        idle = 0
        owners, digests, sign = single[pure] // size, digests[pure], sign[pure]
        found.append((owners, digests, sign))
        at = _cells(owners, digests, size)
        for row, value in enumerate((sign, digests * sign, mix64(digests + np.uint64(1)) * sign)):
            np.subtract.at(table[row], at, np.tile(value, HASHES))
    failed = np.flatnonzero(table.reshape(3, pairs, -1).any(axis=(0, 2)))
    if not found:
        return np.zeros(0, dtype=np.int64), *np.zeros((2, 0), dtype=np.uint64), failed
    return *(np.concatenate(x) for x in zip(*found, strict=True)), failed


def differences(ours: list[np.ndarray], theirs: list[np.ndarray],
                first: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each pair of digest lists: those only in the first, only in the second, and the tries it took.

    The first try uses sketches of the stored size (``first``, if they are at
    hand); pairs that fail are tried again with tables ``GROWTH`` times as large.
    """
    out: list = [None] * len(ours)
    left, size, tries = np.arange(len(ours)), TABLE_CELLS, 1
    difference = first
    while len(left):
        if difference is None:
            difference = sketches([ours[i] for i in left], size) - sketches([theirs[i] for i in left], size)
        owners, digests, sign, failed = peel(difference)
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(left) + 1))
        for i in np.setdiff1d(np.arange(len(left)), failed):
            mine = order[bounds[i] : bounds[i + 1]]
            is_first = sign[mine] == 1
            out[left[i]] = digests[mine][is_first], digests[mine][~is_first], tries
        left, size, tries, difference = left[failed], size * GROWTH, tries + 1, None
    return out


def differing_paragraphs(a: str, b: str) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs that only ``a`` and only ``b`` has."""
    return differences([paragraph_digests(a)], [paragraph_digests(b)])[0][:2]


def _shared(n_ours: int, only_ours: np.ndarray, only_theirs: np.ndarray) -> float:
    either = n_ours + len(only_theirs)
    return (either - len(only_ours) - len(only_theirs)) / either if either else 1.0


def likeness(a: str, b: str) -> float:
    """Shared paragraphs as a share of all that either text has; 1 if neither has any."""
    return _shared(len(paragraph_digests(a)), *differing_paragraphs(a, b))


def _encoded(sketch: np.ndarray) -> str:
    counts, sums, checks = sketch
    return base64.b64encode(
        counts.astype("<u4").tobytes() + sums.astype("<u8").tobytes() + checks.astype("<u4").tobytes()).decode()


def fingerprint(text: str) -> str:
    """The stored sketch of a text, in base64; equal texts have equal fingerprints."""
    return _encoded(sketches([paragraph_digests(text)], TABLE_CELLS)[:, 0])


def _compare_rows(rows: list[list[np.ndarray]]) -> list[dict]:
    """Fingerprints of each row's texts, given as digests, and the likeness of the first to the others."""
    width = len(rows[0])
    stored = sketches([d for row in rows for d in row], TABLE_CELLS).reshape(3, len(rows), width, -1)
    out = [{"fingerprints": [_encoded(stored[:, i, j]) for j in range(width)], "likeness": []}
           for i in range(len(rows))]
    for j in range(1, width):
        found = differences([r[0] for r in rows], [r[j] for r in rows], stored[:, :, 0] - stored[:, :, j])
        for row, result, (only_ours, only_theirs, _) in zip(rows, out, found, strict=True):
            result["likeness"].append(_shared(len(row[0]), only_ours, only_theirs))
    return out


def compare_versions(text: str, *others: str) -> Column:
    """Fingerprints of a text column and of others, and how alike they are.

    A struct with arrays ``fingerprints`` (of ``text``, then of ``others``) and
    ``likeness`` (of ``text`` to each of ``others``, 0 to 1).  Whole texts are
    read; null counts as empty.
    """
    @F.arrow_udf("fingerprints array<string>, likeness array<double>")
    def compare(*columns: pa.Array) -> pa.Array:
        out, held, size = [], [], 0
        for texts in zip(*columns, strict=True):
            held.append([paragraph_digests(x.as_py() or "") for x in texts])
            size += sum(map(len, held[-1]))
            if size >= DIGESTS_AT_ONCE:
                out += _compare_rows(held)
                held, size = [], 0
        out += _compare_rows(held) if held else []
        return pa.array(out, pa.struct([("fingerprints", pa.list_(pa.string())),
                                        ("likeness", pa.list_(pa.float64()))]))

    return compare(text, *others)
