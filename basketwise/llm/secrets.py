"""Secrets in texts: patterns, and candidates that decode to a known structure.

Three kinds are reported by their pattern alone: an assignment to a telling
name, an access key id and a long hexadecimal run. Two more are reported only
when their content decodes and parses: ``token``, a signed web token whose
header and payload are JSON objects and whose header names an algorithm, and
``key``, base64 or hexadecimal data holding a private key, with ASN.1 lengths
that nest exactly or the OpenSSH header.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.llm.words import blocks, column

#: Spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "token", "key")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_TOKEN = re.compile(rb"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{16,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")
#: Between lines of a key file, which may be indented or have escaped line breaks.
_BREAK = re.compile(rb"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
#: Encoded data of 24 bytes and more; the letter of an escaped line break before it isn't part of it.
_ENCODED = re.compile(rb"(?!(?<=\\)[nrt])[A-Za-z0-9+/]{32,}(?:%b[A-Za-z0-9+/]+)*={0,2}" % _BREAK.pattern)
_HEXADECIMAL = re.compile(rb"(?:[0-9a-f]{2}){24,}|(?:[0-9A-F]{2}){24,}")
#: A text that this doesn't match holds none of the above.
_ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9_-]{16}\.[A-Za-z0-9_-]{2}|[A-Za-z0-9+/]{32}"

_OPENSSH = b"openssh-key-v1\0"
#: What an encoded ASN.1 sequence of a key's size and the OpenSSH header begin with.
_KEY_START = re.compile(rb"M[B-I]|b3BlbnNzaC1rZXktdjE")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _header(part: bytes) -> dict | None:
    try:
        found = json.loads(base64.urlsafe_b64decode(part + b"=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that fill ``data`` exactly, or None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            digits = size & 0x7F
            if not 1 <= digits <= 4 or at + digits > len(data):
                return None
            size = int.from_bytes(data[at : at + digits], "big")
            at += digits
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a PKCS#1, SEC 1 or PKCS#8 private key, or an OpenSSH one."""
    if data.startswith(_OPENSSH):
        return True
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _elements(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if tags[1] == 0x04:  # SEC 1: version, key, parameters
        return inner[0][1] == b"\x01"
    if tags[1] == 0x30:  # PKCS#8: version, algorithm, key
        algorithm = _elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and tags[2] == 0x04
    return len(tags) >= 6 and set(tags) == {0x02}  # PKCS#1 and DSA: integers only


def _key_size(data: bytes) -> int:
    """The bytes that the key at the start of ``data`` takes by its own lengths, at most all."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        number = lambda: int.from_bytes(data[at : at + 4], "big")
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + number()
        keys = number()
        at += 4
        for _ in range(keys + 1):  # public keys, then the private ones
            if at >= len(data):
                break
            at += 4 + number()
        return min(at, len(data))
    digits = data[1] & 0x7F if len(data) > 1 and data[1] & 0x80 else 0
    size = int.from_bytes(data[2 : 2 + digits], "big") if digits else int.from_bytes(data[1:2], "big")
    return min(2 + digits + size, len(data))


def _key_end(found: bytes) -> int:
    """Where the private key at the start of encoded data ends, 0 if there is none.

    Lines of other text may follow it.
    """
    whole = found.rstrip(b"=")
    body = whole
    if found.startswith(b"M"):
        # The outer length tells how much to decode; line breaks take less room than the data.
        start = _BREAK.sub(b"", whole[:64])[:8]
        digits = base64.b64decode(start + b"=" * (-len(start) % 4))[1:6]
        size = int.from_bytes(digits[1 : 1 + (digits[0] & 0x7F)], "big") if digits[0] & 0x80 else digits[0]
        body = whole[: 64 + 3 * size]
    encoded = _BREAK.sub(b"", body)
    encoded = encoded[: len(encoded) - (len(encoded) % 4 == 1)]
    data = base64.b64decode(encoded + b"=" * (-len(encoded) % 4))
    size = _key_size(data)
    if not is_private_key(data[:size]):
        return 0
    wanted, at = -(-size * 4 // 3), 0
    for end, following in [*(m.span() for m in _BREAK.finditer(body)), (len(body), 0)]:
        wanted -= end - at
        if wanted <= 0:
            break
        at = following
    if wanted < 0 and not data.startswith(_OPENSSH):
        return 0
    return len(found) if end == len(whole) else end


def _keys(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Private keys that begin on any line of encoded data, which other lines of letters may precede."""
    for m in _ENCODED.finditer(text):
        after = 0
        for start in [0, *(b.end() for b in _BREAK.finditer(m[0]))]:
            if start >= after and _KEY_START.match(m[0], start) and (end := _key_end(m[0][start:])):
                after = start + end
                yield "key", m.start() + start, m.start() + after


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, first byte, past-last byte) of all secrets, by place."""
    out = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    out += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    out += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _TOKEN.finditer(text):
        header = _header(m[1])
        if header and isinstance(header.get("alg"), str) and _header(m[2]) is not None:
            out.append(("token", *m.span()))
    out += _keys(text)
    out += [("key", *m.span()) for m in _HEXADECIMAL.finditer(text) if is_private_key(bytes.fromhex(m[0].decode()))]
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _rows(texts: pa.Array) -> Iterator[tuple[int, bytes, list[tuple[str, int, int]]]]:
    """Row, text and secrets of the texts that have any."""
    rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_numpy(zero_copy_only=False))
    for row in rows.tolist():
        text = texts[row].as_py().encode()
        if found := find_secrets(text):
            yield row, text, found


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for block in blocks(batches):
        out: list[list[dict]] = [[]] * block.num_rows
        for row, text, found in _rows(column(block, "text")):
            # Code points before each byte: all bytes but those that continue a character.
            place = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
            out[row] = [{"kind": k, "start": int(place[a]), "end": int(place[b])} for k, a, b in found]
        yield pa.RecordBatch.from_arrays([column(block, "doc_id"), pa.array(out, kind)], ["doc_id", "spans"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; places are code points, ends exclusive.

    A null text has no spans. Every row is scanned by itself, so repeated rows
    and null ids come back as they are.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_spans, f"doc_id bigint, spans {SPANS}")


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        texts = column(block, "text")
        new = {}
        for row, text, found in _rows(texts):
            parts, at = [], 0
            for kind, start, end in found:
                if start >= at:
                    parts += [text[at:start], f"[{kind}]".encode()]
                at = max(at, end)
            new[row] = b"".join([*parts, text[at:]]).decode()
        if new:
            mask = np.zeros(len(texts), bool)
            mask[list(new)] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(new.values(), texts.type))
        at = block.schema.get_field_index("text")
        yield block.set_column(at, block.schema.field(at), texts)


def without_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by its kind in brackets."""
    return docs.mapInArrow(_masked, docs.schema)
