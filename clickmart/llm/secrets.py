"""Find credentials in texts and confirm their structure before reporting them.

Three plain patterns report assignments to secret-like names, cloud access key
ids and long hexadecimal strings. Encoded candidates are looked for as well and
reported only if they decode to what they claim to be:

* ``jwt``: a signed token whose header and payload are JSON objects, the header
  naming an algorithm;
* ``der_key``, ``hex_key``: base64 or hexadecimal text of a DER key, a sequence
  whose nested lengths fill it exactly and that holds a key's integers, bit
  string or octet string;
* ``ssh_key``: base64 of an SSH key, length-prefixed fields that begin with a
  known key type, or the container format of private keys.

Keys may be wrapped over lines, indented or quoted, with line breaks as such or
escaped. A key ends where its own lengths say, whatever text follows.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame

from clickmart.llm.batches import documents, id_and_text, text_slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18

# How base64 of a JSON object begins, what follows it in a signed token's first part, and the other two parts.
JSON_BEGIN = "eyJ"
FIRST_PART, OTHER_PARTS = re.compile(r"[A-Za-z0-9_-]+"), re.compile(r"\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
# What parts the lines of wrapped base64: line breaks, also escaped ones or between quoted strings, and indentation.
BREAK = re.compile(r"""[ \t]*(?:(?:[\r\n]|\\+[rn]|["'][ \t]*[+,.\\]?[ \t]*\r?\n[ \t]*["'])(?:[ \t]|\\+t)*)+""")
# How base64 of a DER sequence or of an SSH key begins, and such a text with all lines that may belong to it.
BEGIN = re.compile(r"(?:M(?=[A-P])|A(?=AAA)|b(?=3BlbnNzaC))")
ENCODED = re.compile(
    rf"{BEGIN.pattern}(?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]+(?:{BREAK.pattern}[A-Za-z0-9+/]+)*"
)
PADDING = re.compile(rf"(?:{BREAK.pattern})?={{1,2}}")
LEAST_ENCODED = 16
# DER begins with the sequence tag, 30 in hexadecimal digits of either case.
HEX_DER = re.compile(f"30(?:{'|'.join(f'(?<![{d}]30)(?=[{d}]{{14}})' for d in ('0-9a-f', '0-9A-F', '0-9A-Fa-f'))})")
KINDS = ("assign", "access", "hex", "jwt", "der_key", "hex_key", "ssh_key")

SSH_PRIVATE = b"openssh-key-v1\0"
SSH_TYPES = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-", b"sk-ssh-ed25519", b"sk-ecdsa-sha2-")
# Fields of a public key, its type included.
SSH_FIELDS = {
    b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-ed25519": 2, b"sk-ssh-ed25519@openssh.com": 3, b"sk-ecdsa-sha2-nistp256@openssh.com": 4,
    b"ecdsa-sha2-nistp256": 3, b"ecdsa-sha2-nistp384": 3, b"ecdsa-sha2-nistp521": 3,
}
SEQUENCE, INTEGER, BIT_STRING, OCTET_STRING = 0x30, 0x02, 0x03, 0x04


def from_base64(text: str, urlsafe: bool = False) -> bytes | None:
    """The decoded bytes, or None if the text isn't base64."""
    try:
        raw = re.sub(r"\s", "", text).rstrip("=")
        raw += "=" * (-len(raw) % 4)
        return base64.b64decode(raw, altchars=b"-_" if urlsafe else None, validate=True)
    except (binascii.Error, ValueError):
        return None


def is_signed_token(text: str) -> bool:
    """True if the first two parts decode to JSON objects and the first names a signing algorithm."""
    parts = []
    for part in text.split(".")[:2]:
        try:
            parts.append(json.loads(from_base64(part, urlsafe=True) or b""))
        except (ValueError, RecursionError):
            return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def signed_tokens(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of the signed tokens. Every run of their characters is looked at once, from its first beginning."""
    start = text.find(JSON_BEGIN)
    while start >= 0:
        end = FIRST_PART.match(text, start).end()
        others = OTHER_PARTS.match(text, end)
        if others and is_signed_token(text[start : others.end()]):
            end = others.end()
            yield start, end, "jwt"
        start = text.find(JSON_BEGIN, end)


def der_item(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """``(tag, begin, end)`` of the value at ``at``, or None if it doesn't fit before ``end``."""
    if end - at < 2:
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or at + size > end:
            return None
        length, at = int.from_bytes(data[at : at + size], "big"), at + size
    return (tag, at, at + length) if at + length <= end else None


def der_items(data: bytes, begin: int, end: int) -> list[tuple[int, int, int]] | None:
    """``(tag, begin, end)`` of the values that fill ``data[begin:end]`` exactly, or None if their lengths don't."""
    items = []
    while begin < end:
        item = der_item(data, begin, end)
        if item is None:
            return None
        items.append(item)
        begin = item[2]
    return items


def is_der_key(data: bytes | None) -> bool:
    """True for one DER sequence of a public or private key, its inner lengths checked down to its parts."""
    outer = der_items(data, 0, len(data)) if data else None
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_items(data, *outer[0][1:])
    if not parts or any(tag == SEQUENCE and der_items(data, a, b) is None for tag, a, b in parts):
        return False
    tags = [tag for tag, _, _ in parts]
    algorithm_and_key = tags[:2] == [SEQUENCE, BIT_STRING] and len(tags) == 2
    versioned_key = tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING] or tags[:2] == [INTEGER, OCTET_STRING]
    numbers = set(tags) == {INTEGER} and len(tags) in (2, 6, 9) and parts[-1][2] - parts[0][1] >= 64
    return algorithm_and_key or versioned_key or numbers


def field_ends(data: bytes, at: int) -> Iterator[int]:
    """Ends of the length-prefixed fields from ``at`` on that fit into the data."""
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at > len(data):
            return
        yield at


def ssh_key_end(data: bytes, at: int) -> int | None:
    """Where the SSH key at ``at`` ends, or None if there is none. A private key that is cut off takes all the data."""
    if data.startswith(SSH_PRIVATE, at):
        # Cipher, key derivation and its options, the number of keys, the public keys, and the private part.
        head = list(islice(field_ends(data, at + len(SSH_PRIVATE)), 3))
        if len(head) < 3:
            return len(data)
        keys = int.from_bytes(data[head[2] : head[2] + 4], "big")
        return next(islice(field_ends(data, head[2] + 4), keys, None), len(data))
    ends = field_ends(data, at)
    kind = data[at + 4 : next(ends, at)]
    if not kind.startswith(SSH_TYPES):
        return None
    for fields, end in enumerate(ends, 2):
        if fields == SSH_FIELDS.get(kind) or end == len(data):
            return end
    return None


def encoded_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of the keys in base64."""
    for m in ENCODED.finditer(text):
        if m.end() - m.start() < LEAST_ENCODED * 4 / 3:
            continue
        cuts = [m.start(), *(cut for b in BREAK.finditer(text, *m.span()) for cut in b.span()), m.end()]
        lines = list(zip(cuts[::2], cuts[1::2], strict=True))
        digits = "".join(text[a:b] for a, b in lines)
        ends = list(accumulate(b - a for a, b in lines))
        # Four digits are three bytes, so that lines which begin at the same place of the four share their bytes.
        shifted: dict[int, bytes] = {}
        done = 0
        for (begin, stop), last in zip(lines, ends, strict=True):
            first = last - (stop - begin)
            if first < done or not BEGIN.match(text, begin):
                continue
            shift = first % 4
            if shift not in shifted:
                whole = len(digits) - ((len(digits) - shift) % 4 == 1)
                shifted[shift] = from_base64(digits[shift:whole]) or b""
            data, at = shifted[shift], first // 4 * 3
            item = der_item(data, at, len(data))
            if item and item[0] == SEQUENCE and is_der_key(data[at : item[2]]):
                kind, end = "der_key", item[2]
            else:
                kind, end = "ssh_key", ssh_key_end(data, at)
            if end is None or end - at < LEAST_ENCODED:
                continue
            done = first + -(-(end - at) * 4 // 3)
            line = bisect_left(ends, done)
            place = lines[line][1] - (ends[line] - done)
            padding = PADDING.match(text, place) if (end - at) % 3 else None
            yield begin, padding.end() if padding else place, kind


def hex_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of the DER keys in hexadecimal digits."""
    done = 0
    for m in HEX_DER.finditer(text):
        # The tag and the length take six bytes at most.
        head = re.match("(?:[0-9A-Fa-f]{2}){2,6}", text[m.start() : m.start() + 12])
        item = der_item(bytes.fromhex(head[0]), 0, len(text))
        if m.start() < done or item is None or m.start() + 2 * item[2] > len(text):
            continue
        end = m.start() + 2 * item[2]
        try:
            if is_der_key(bytes.fromhex(text[m.start() : end])):
                yield m.start(), end, "hex_key"
                done = end
        except ValueError:
            continue


def find_secrets(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret of one text, in code points, the end exclusive."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= LEAST_ASSIGNED:
            yield m.start(), m.end(), "assign"
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= LEAST_ACCESS:
            yield m.start(), m.end(), "access"
    for m in HEX.finditer(text):
        yield m.start(), m.end(), "hex"
    yield from hex_keys(text)
    yield from signed_tokens(text)
    yield from encoded_keys(text)


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the plain kinds, a digest of their spans, and all spans.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (of the plain kinds' spans, written like ``spans``) and ``spans``:
    ``kind:start:end`` in code points, the end exclusive, ordered by start and
    then by kind, joined by commas. Null and empty texts have no spans;
    repeated rows are scanned one by one and other columns are ignored.
    """

    def scan(batches):
        import pyarrow as pa

        for ids, texts in text_slices(batches):
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                found = sorted(find_secrets(text), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
                base = [s for s in found if s[2] in KINDS[:3]]
                kinds = [s[2] for s in base]
                digest = hashlib.sha256(joined(base).encode()).hexdigest()
                rows.append((doc_id, *map(kinds.count, KINDS[:3]), digest, joined(found)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return id_and_text(docs, id_col, text_col).mapInArrow(scan, schema)


def corpus_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(documents(spark, data_dir))
