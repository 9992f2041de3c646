"""Word and shingle hashes of whole texts, computed column-wise with NumPy.

A word is a maximal run of bytes other than ASCII white space, after A-Z
are lower-cased.  A document's shingles are its runs of five words; a text
with fewer words has its whole word sequence as its one shingle.  Hashes have
64 bits and depend on nothing but the words, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Bytes hashed at a time; bounds the temporary arrays, also for very long texts.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_ORDER = mix64(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _hash_chunk(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in ``data``."""
    edges = np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum()))
    place = inside - np.repeat(firsts, lengths)
    letters = data[inside + np.repeat(starts - firsts, lengths)]
    parts = mix64((place.astype(np.uint64) << np.uint64(8)) + letters + np.uint64(1))
    return starts, mix64(np.add.reduceat(parts, firsts) + lengths.astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text."""
    joined = b" ".join(texts).lower()
    data = np.frombuffer(joined, dtype=np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + CHUNK_BYTES)
        while end < len(data) and not _SPACE[data[end]]:  # never cut a word
            end += 1
        found, values = _hash_chunk(data[at:end])
        starts.append(found + at)
        hashes.append(values)
        at = end
    if not starts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.diff(bounds, prepend=0)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, counts = word_hashes(texts)
    width = SHINGLE_WORDS
    runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * _ORDER[k]
    runs = mix64(runs)
    sets, at = [], 0
    for n in counts:
        if n >= width:
            sets.append(np.unique(runs[at : at + n - width + 1]))
        elif n:
            whole = (words[at : at + n] * _ORDER[:n]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix64(whole + np.uint64(n)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
        at += n
    return sets


def in_slices(texts: Iterable[str | None], max_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Texts as UTF-8 (null: empty) in lists of about ``max_bytes``, at least one text each."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode()
        held.append(data)
        size += len(data)
        if size >= max_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held
