"""Secret scan: patterns find candidates, their structure confirms them.

Assignments, access keys and long hexadecimal runs are always reported.  Runs
of base64 and hexadecimal digits are also decoded: signed tokens need a header
that names an algorithm, keys need encodings whose nested lengths add up.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "key")

_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: Base64 of a DER sequence, of an OpenSSH private key and of an SSH key blob starts so.
_KEY_START = re.compile(r"M[A-P]|b3BlbnNz|AAAA")
#: What may stand before a key: no base64 digit, unless it ends an escape sequence.
_BEFORE_KEY = re.compile(r"(?<![A-Za-z0-9+/])|(?<=\\[nrt])")
_DIGITS = re.compile(r"[A-Za-z0-9+/]+")
#: Lines may be indented, and their ends escaped as in JSON.
_LINE_END = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*(?=[A-Za-z0-9+/])")
#: Shorter encodings are too common to be called keys.
_LEAST_KEY_BYTES = 30
_OPENSSH = b"openssh-key-v1\0"
#: Fields of SSH public keys by the start of their type, which is the first field.
_SSH_FIELDS = {b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-ed": 2, b"ecdsa-": 3, b"sk-ssh-": 3, b"sk-ecdsa-": 4}


def decode_base64(text: str) -> bytes | None:
    """The bytes of standard or URL-safe base64, padded or not."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (ValueError, binascii.Error):
        return None


def is_signed_token(header: str, payload: str) -> bool:
    """Whether both parts decode to JSON objects and the header names an algorithm."""
    try:
        head, body = (json.loads(decode_base64(x) or b"") for x in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER items that fill ``data`` exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def _ssh_fields(data: bytes, at: int = 0, most: int | None = None) -> tuple[list[bytes], int]:
    """Up to ``most`` fields, each behind its length, and where they end (beyond ``data`` if cut short)."""
    fields = []
    while at < len(data) and len(fields) != most:
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return fields, at


def key_size(data: bytes) -> int | None:
    """How many bytes the key that ``data`` starts with has by its own account; None if it is none.

    Reads ``_LEAST_KEY_BYTES`` at least.  If ``data`` ends too early to tell,
    the size is a lower bound above its length.
    """
    if data[:1] == b"\x30":
        more = data[1] & 0x7F if data[1] & 0x80 else 0
        if more > 4 or data[1] == 0x80 or data[2 + more] not in (0x02, 0x30):
            return None
        return 2 + more + (int.from_bytes(data[2 : 2 + more], "big") if more else data[1])
    if data.startswith(_OPENSSH):
        # Cipher, key derivation and its options; the number of keys, always 1; public and private part.
        head, at = _ssh_fields(data, len(_OPENSSH), 3)
        if len(head) < 3 or at + 4 > len(data):
            return max(at, len(data)) + 4
        if data[at : at + 4] != b"\0\0\0\1":
            return None
        parts, at = _ssh_fields(data, at + 4, 2)
        if len(parts) < 2:
            return max(at, len(data)) + 4
        return at + (16 if b"gcm" in head[0] or b"poly1305" in head[0] else 0)
    n = next((n for name, n in _SSH_FIELDS.items() if data.startswith(name, 4)), None)
    if n is None:
        return None
    fields, at = _ssh_fields(data, 0, n)
    return at if len(fields) == n else max(at, len(data)) + 4


def is_key(data: bytes) -> bool:
    """Whether ``data`` is a DER sequence of nested items with a number, or an SSH key."""
    if data[:1] == b"\x30":
        outer = _der_items(data)
        inner = _der_items(outer[0][1]) if outer and len(outer) == 1 else None
        if not inner or len(inner) < 2 or inner[0][0] not in (0x02, 0x30):
            return False
        return all(_der_items(content) is not None for tag, content in inner if tag == 0x30)
    if data.startswith(_OPENSSH):
        return key_size(data) == len(data)
    fields, at = _ssh_fields(data)
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def _digits(text: str, at: int, most: int) -> tuple[str, int]:
    """Up to ``most`` base64 digits from ``at`` on, without the line ends between them, and their end."""
    parts = []
    while most and (run := _DIGITS.match(text, at, at + most)):
        parts.append(run[0])
        most, end = most - len(run[0]), run.end()
        line_end = _LINE_END.match(text, end)
        at = line_end.end() if line_end else end
    return "".join(parts), end if parts else at


def _key_end(text: str, start: int) -> int | None:
    """Where the base64 of a key that starts at ``start`` ends, padding included."""
    size, data = _LEAST_KEY_BYTES, b""
    while size is not None and size > len(data):
        n = -(-size * 4 // 3)
        digits, end = _digits(text, start, n)
        if len(digits) < n:
            return None
        data = decode_base64(digits)
        size = key_size(data)
    if size != len(data) or not is_key(data):
        return None
    padding = "=" * (-n % 4)
    return end + len(padding) if text.startswith(padding, end) else end


def find_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of the base64 of every key; each ends where its own lengths say."""
    found, at = [], 0
    while start := _KEY_START.search(text, at):
        at = start.end()
        if _BEFORE_KEY.match(text, start.start()) and (end := _key_end(text, start.start())):
            found.append((start.start(), end))
            at = end
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then kind; ends are exclusive."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    hexadecimal = [m.span() for m in _HEX.finditer(text)]
    found += [(*span, 2) for span in hexadecimal]
    if "eyJ" in text:
        found += [(*m.span(), 3) for m in _SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    found += [(*span, 4) for span in find_keys(text)]
    found += [(a, b, 4) for a, b in hexadecimal
              if (b - a) % 2 == 0 and text.startswith("30", a) and is_key(bytes.fromhex(text[a:b]))]
    found.sort(key=lambda x: (x[0], x[2], x[1]))
    return [(a, b, KINDS[k]) for a, b, k in found]


def secrets_of(text: str) -> Column:
    """The secrets of a text column as ``array<struct<start, end, kind>>``, in code points.

    The whole text is read; null counts as empty and gives an empty array.
    """
    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(texts: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        return pa.array([[dict(zip(("start", "end", "kind"), x, strict=True))
                          for x in find_secrets(t.as_py() or "")] for t in texts], pa.list_(span))

    return scan(text)
