"""Secret scans that confirm encoded keys and signed tokens by their structure.

Plain patterns find assignments, access key ids and long hex strings.  Base64
and hex candidates are decoded, and reported only if what they hold parses: a
private key whose nested lengths fit each other, or a token whose header names
its signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.texts import text_function, text_or_empty

#: Kinds of spans in the order in which equal starts are listed: those of plain patterns, then the confirmed ones.
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "signed_token")

ASSIGNMENT = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")

#: A line break as it is or escaped, as in JSON and settings files, and the indentation behind it.
LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
#: Base64 over one or more lines, and hex; 40 characters hold no private key of any kind yet.
#: The letter of an escaped control character isn't part of the block behind it.
BASE64_BLOCK = re.compile(rf"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[nrt])|(?<=\\[nrt]))[A-Za-z0-9+/]{{40,}}(?:{LINE_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
#: How the encoded private keys begin: a DER sequence, or the magic of OpenSSH.
KEY_STARTS = ("M", "b3Bl")
HEX_BLOCK = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){40,}")
#: Base64url of an object that opens with a quoted name, and two more parts.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
SSH_MAGIC = b"openssh-key-v1\0"


def element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4 or start + width > end:
            return None
        length = int.from_bytes(data[start : start + width], "big")
        start += width
    return (tag, start, start + length) if start + length <= end else None


def der_key_length(data: bytes) -> int:
    """Bytes of the DER private key at the start of ``data``; 0 if there is none.

    The elements inside the outer sequence must fill it exactly, and their kinds
    must be those of an RSA key, a wrapped key of any algorithm, or a curve key.
    """
    outer = element(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE:
        return 0
    tags, at, end = [], outer[1], outer[2]
    while at < end:
        inner = element(data, at, end)
        if inner is None:
            return 0
        tags.append(inner[0])
        at = inner[2]
    rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    wrapped = tags[:3] == [INTEGER, SEQUENCE, OCTETS]
    curve = tags[:2] == [INTEGER, OCTETS]
    return end if rsa or wrapped or curve else 0


def ssh_key_length(data: bytes) -> int:
    """Bytes of the OpenSSH private key at the start of ``data``; 0 if there is none."""
    if not data.startswith(SSH_MAGIC):
        return 0
    at = len(SSH_MAGIC)
    # Cipher, derivation and its options, the number of keys, then the public and the private part.
    for field in ("text", "text", "text", "count", "text", "text"):
        if at + 4 > len(data):
            return 0
        at += 4 + (int.from_bytes(data[at : at + 4], "big") if field == "text" else 0)
    return at if at <= len(data) else 0


def private_keys(text: str):
    """Start and end of each encoded private key."""
    for match in BASE64_BLOCK.finditer(text):
        block, end = match.group(), 0
        packed, before = LINE_BREAK.sub("", block).rstrip("="), 0
        for start, line in encoded_lines(block):
            # Other encoded lines can stand right before a key.
            if start >= end and line.startswith(KEY_STARTS):
                rest = packed[before:]
                data = base64.b64decode(rest[: len(rest) // 4 * 4] + padded(rest[len(rest) // 4 * 4 :]))
                if size := der_key_length(data) or ssh_key_length(data):
                    end = start + encoded_end(block[start:], -(-size * 4 // 3))
                    yield match.start() + start, match.start() + end
            before += len(line)
    for match in HEX_BLOCK.finditer(text):
        data = binascii.unhexlify(match.group())
        if size := der_key_length(data) or ssh_key_length(data):
            yield match.start(), match.start() + 2 * size


def padded(rest: str) -> str:
    return rest + "=" * (-len(rest) % 4) if len(rest) > 1 else ""


def encoded_lines(block: str):
    """Offset and symbols of each line of a wrapped base64 block."""
    at = 0
    for line_break in LINE_BREAK.finditer(block):
        yield at, block[at : line_break.start()]
        at = line_break.end()
    yield at, block[at:].rstrip("=")


def encoded_end(block: str, symbols: int) -> int:
    """Offset in a wrapped base64 block behind so many symbols and the padding."""
    at = 0
    for start, line in encoded_lines(block):
        taken = min(symbols, len(line))
        symbols -= taken
        at = start + taken
        if not symbols:
            break
    while at < len(block) and block[at] == "=":
        at += 1
    return at


def signed_tokens(text: str):
    """Start and end of each web token whose header decodes and names an algorithm."""
    for match in TOKEN.finditer(text):
        head = match.group(1)
        try:
            header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield match.span()


def find_spans(text: str) -> list[dict]:
    """All secrets of a text by start, then kind: kind, start and end in code points, end exclusive."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m.group(2)) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    found += [("private_key", *span) for span in private_keys(text)]
    if "eyJ" in text:
        found += [("signed_token", *span) for span in signed_tokens(text)]
    order = PATTERN_KINDS + CONFIRMED_KINDS
    found.sort(key=lambda span: (span[1], order.index(span[0]), span[2]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id`` and ``spans``.

    ``spans`` is an array of ``kind``, ``start`` and ``end`` in code points, by
    start and kind; empty for null and empty texts and texts without secrets.
    Spans of different kinds may overlap.  There is one row for each row of
    ``docs``, repeated rows included; other columns are ignored.
    """
    spans = text_function(lambda: lambda texts: [find_spans(t) for t in texts], "array<struct<kind:string,start:int,end:int>>")
    return docs.select("doc_id", spans(text_or_empty()).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(kind: str) -> Column:
    """How many of a row's ``spans`` are of a kind."""
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
