"""Credentials in texts, found by pattern and confirmed by structure.

Three kinds are reported on their pattern alone: a value assigned to a name
such as ``password`` (``assign``), an access key id (``access``) and a long
run of hexadecimal digits (``hex``).  Two more are reported only after
decoding what the pattern finds: private keys (``key``), whose base64 or
hexadecimal text must hold one of the known key encodings with every nested
length consistent, and signed tokens (``signed``), whose header must be a JSON
object that names an algorithm.  Public keys and certificates are not secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "signed")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
SHORTEST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: No match of ACCESS, HEX, ENCODED or SIGNED lies in shorter words.
SHORTEST_WORD = 20

#: Between the lines of a key: a line break, or one written as a backslash and a letter as in JSON, and an indent.
BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
#: Base64 that starts as a key does, over one or more lines; or hexadecimal digits in either case.
ENCODED = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-Z]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{18,}"
    rf"(?:{BREAK.pattern}[A-Za-z0-9+/]+)*"
    r"|(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee])[0-9A-Fa-f]{38,}"
)
SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])(e[A-Za-z0-9_-]{11,})\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

OPENSSH = b"openssh-key-v1\0"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def elements(data: bytes, start: int, stop: int) -> list[tuple[int, int, int]] | None:
    """The DER elements that fill ``data[start:stop]`` exactly: tag, start and stop of each content."""
    found = []
    while start < stop:
        one = element(data, start, stop)
        if one is None:
            return None
        found.append(one)
        start = one[2]
    return found


def element(data: bytes, start: int, stop: int) -> tuple[int, int, int] | None:
    """The DER element at ``start``, or None if its length does not fit before ``stop``."""
    if start + 2 > stop:
        return None
    tag, length, at = data[start], data[start + 1], start + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or at + size > stop:
            return None
        length, at = int.from_bytes(data[at : at + size], "big"), at + size
    return (tag, at, at + length) if at + length <= stop else None


def private_key_size(data: bytes) -> int:
    """How many leading bytes of ``data`` are a private key; 0 if they are none."""
    if data.startswith(OPENSSH):
        return _openssh_size(data)
    whole = element(data, 0, len(data))
    if whole is None or whole[0] != SEQUENCE:
        return 0
    parts = elements(data, *whole[1:])
    if not parts:
        return 0
    tags = [tag for tag, _, _ in parts]
    named = tags[0] == SEQUENCE or (len(tags) > 1 and tags[1] == SEQUENCE)
    if named:  # an algorithm and the key in octets: plain after a version number, or encrypted
        algorithm = elements(data, *parts[tags.index(SEQUENCE)][1:])
        octets = tags[:3] == [INTEGER, SEQUENCE, OCTETS] or tags == [SEQUENCE, OCTETS]
        return whole[2] if octets and algorithm and algorithm[0][0] == OBJECT_ID else 0
    rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    version = data[parts[0][1] : parts[0][2]]
    dsa = tags == [INTEGER] * 6 and version == b"\0"
    curve = tags[:2] == [INTEGER, OCTETS] and version == b"\1"
    return whole[2] if rsa or dsa or curve else 0


def _openssh_size(data: bytes) -> int:
    """Cipher, key derivation and its options, a key count, then that many public keys and the private part."""
    at = len(OPENSSH)
    left, keys = 3, None
    while left:
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
        if not left and keys is None:
            keys = int.from_bytes(data[at : at + 4], "big")
            if at + 4 > len(data) or not 1 <= keys <= 64:
                return 0
            at, left = at + 4, keys + 1
    return at if at <= len(data) else 0


def _key_end(text: str, start: int, stop: int) -> int:
    """Where the key that ``text[start:stop]`` encodes ends; 0 if it encodes none."""
    found = text[start:stop]
    digits = 4 / 3
    data = b""
    if re.fullmatch(r"[0-9A-Fa-f]+", found):
        data, digits = bytes.fromhex(found[: len(found) // 2 * 2]), 2
    if not (size := private_key_size(data)):
        plain = BREAK.sub("", found)
        data, digits = base64.b64decode(plain[: len(plain) // 4 * 4] + _padded(plain[len(plain) // 4 * 4 :])), 4 / 3
        size = private_key_size(data)
    if not size:
        return 0
    left = -int(-size * digits // 1)
    for gap in BREAK.finditer(text, start, stop):
        if left <= gap.start() - start:
            break
        left, start = left - (gap.start() - start), gap.end()
    return min(start + left, stop)


def _keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key; lines that are no key together are tried one by one."""
    at = 0
    while m := ENCODED.search(text, at):
        start, at = m.span()
        if end := _key_end(text, start, at):
            yield start, end
            at = end
        elif gaps := [gap.span() for gap in BREAK.finditer(text, start, at)]:
            for (_, first), (last, _) in zip(gaps, [*gaps[1:], (at, at)]):
                if ENCODED.match(text, first, last) and (end := _key_end(text, first, last)):
                    yield first, end


def _padded(rest: str) -> str:
    return rest + "=" * (-len(rest) % 4) if len(rest) > 1 else ""


def _json_object(part: str) -> dict | None:
    try:
        found = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, in code points, ordered by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if max(map(len, text.split()), default=0) >= SHORTEST_WORD:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found += [(start, 3, end) for start, end in _keys(text)]
        for m in SIGNED.finditer(text):
            header = _json_object(m[1])
            if header and isinstance(header.get("alg"), str) and _json_object(m[2]) is not None:
                found.append((m.start(), 4, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row: an array of ``kind, start, end``, end exclusive, in code points.

    The spans of one pattern do not overlap; those of different kinds may.  A
    null or empty text has none.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in spans(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
