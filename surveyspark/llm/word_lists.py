"""The words of a text as byte strings, a bounded number at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(text: bytes, piece_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The runs without ASCII white space, in lists for pieces of about ``piece_bytes``."""
    at = 0
    while at < len(text):
        end = _SPACE.search(text, at + piece_bytes)
        stop = end.start() if end else len(text)
        if words := text[at:stop].split():
            yield words
        at = stop
