"""Secrets in texts: patterns for common forms, and encoded values confirmed by their structure.

Patterns find assignments (password=...), access key ids and long hexadecimal strings. Values that only look
random are reported as well when decoding them proves what they are: a signed token whose header names an
algorithm, or a key whose nested lengths add up, in ASN.1 or in OpenSSH's own format. The lengths also say where a key
ends, so it is found on one line or many, indented, quoted or with escaped line ends, and whatever follows it. Text that
merely resembles base64 is left alone.

Defined cases: a null text counts as empty; places are code points with an exclusive end; matches of one kind
don't overlap, those of different kinds may.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus

KINDS = ["assign", "access", "hex", "signed_token", "key"]
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORD = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Where a key may start: in base64 a DER sequence starts with M, in hexadecimal with 30; an OpenSSH key with its format's name.
_KEY = re.compile(r"(?:(?<![A-Za-z0-9])|(?<=\\[nrt]))(?:M[A-P][A-Za-z0-9+/\\]{10}|b3BlbnNzaC1rZXktdjEA)|(?<![0-9A-Fa-f])30[0-9A-Fa-f]{16}")
#: What may stand between two lines of a key: white space, escapes, quotes with or without a plus, and marks of quoted lines.
_GAP = r"""(?:\\++[nrt]?|["']\s*+\+\s*+["']|[\s"'>#|,*])*+"""
_BASE64_PART, _HEX_PART = re.compile(f"([A-Za-z0-9+/]++){_GAP}"), re.compile(f"([0-9A-Fa-f]++){_GAP}")
_PADDING = re.compile("={0,2}")
_OPENSSH = b"openssh-key-v1\0"
#: No key is shorter, in bytes.
_LEAST_KEY = 23
#: Nor does any have more elements, or public keys, than this.
_MOST_PARTS = 64


def is_signed_token(text: str) -> bool:
    """Whether the first two parts decode to JSON objects and the first names an algorithm."""
    try:
        header, body = (json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict)


class _Stretch:
    """Digits of a text from a place on, joined across line ends. They are read once for all keys that may start in them."""

    def __init__(self, text: str, start: int, part: re.Pattern):
        self.part, self.places, self.upto, found, at = part, [], [0], [], start
        while match := part.match(text, at):
            found.append(match[1])
            self.places.append(match.start(1))
            self.upto.append(self.upto[-1] + len(match[1]))
            at = match.end()
        self.digits, self.end = "".join(found), self.places[-1] + len(found[-1]) if found else start

    def number_of(self, place: int) -> int:
        """The number of the digit that stands at a place of the text."""
        k = bisect_right(self.places, place) - 1
        return self.upto[k] + place - self.places[k]

    def place_after(self, number: int) -> int:
        """The place in the text behind so many digits."""
        k = bisect_left(self.upto, number) - 1
        return self.places[k] + number - self.upto[k]


class _Bytes:
    """The bytes that digits stand for from one of them on, decoded only where they are looked at."""

    def __init__(self, stretch: _Stretch, first: int):
        self.stretch, self.first = stretch, first
        self.in_hex = stretch.part is _HEX_PART
        digits = len(stretch.digits) - first
        self.size = digits // 2 if self.in_hex else digits * 3 // 4

    def read(self, start: int, end: int) -> bytes:
        """The bytes between two places, as far as there are any."""
        end = min(end, self.size)
        if start >= end:
            return b""
        if self.in_hex:
            return bytes.fromhex(self.stretch.digits[self.first + 2 * start:self.first + 2 * end])
        skipped = start // 3
        digits = self.stretch.digits[self.first + 4 * skipped:self.first + -(-end // 3) * 4]
        return base64.b64decode(digits + "=" * (-len(digits) % 4))[start - 3 * skipped:end - 3 * skipped]

    def number(self, start: int, size: int) -> int:
        return int.from_bytes(self.read(start, start + size))

    def place_after(self, size: int) -> int:
        """The place in the text behind so many bytes."""
        return self.stretch.place_after(self.first + (2 * size if self.in_hex else -(-4 * size // 3)))


def _element(data: _Bytes, at: int, within: int) -> tuple[int, int, int] | None:
    """Tag, first byte and end of the ASN.1 element at a place, if it ends before a limit."""
    head = data.read(at, min(at + 6, within))
    if len(head) < 2:
        return None
    size, start = head[1], at + 2
    if size & 0x80:
        start += size & 0x7F
        if not 1 <= size & 0x7F <= 4 or start > at + len(head):
            return None
        size = int.from_bytes(head[2:start - at])
    return (head[0], start, start + size) if start + size <= within else None


def _asn1_size(data: _Bytes) -> int:
    """Bytes of the key that the data starts with, or 0: one ASN.1 sequence, filled exactly by elements, with a number or
    an algorithm name in it."""
    outer = _element(data, 0, data.size)
    if outer is None or outer[0] != 0x30 or outer[2] < _LEAST_KEY:
        return 0
    at, tags = outer[1], []
    while at < outer[2]:
        inner = _element(data, at, outer[2])
        if inner is None or inner[0] not in (0x02, 0x03, 0x04, 0x06, 0x30, 0xA0, 0xA1) or len(tags) == _MOST_PARTS:
            return 0
        if inner[0] == 0x30:
            first = _element(data, inner[1], inner[2])
            if first is None or first[0] not in (0x02, 0x06, 0x30):
                return 0
        tags.append(inner[0])
        at = inner[2]
    return outer[2] if len(tags) >= 2 and tags[0] in (0x02, 0x30) else 0


def _openssh_size(data: _Bytes) -> int:
    """Bytes of the OpenSSH private key that the data starts with, or 0 if it isn't one or isn't whole."""
    def after(at: int, strings: int) -> int:
        for _ in range(strings):
            at += 4 + data.number(at, 4)
        return at

    if data.read(0, len(_OPENSSH)) != _OPENSSH:
        return 0
    cipher_end, count_at = after(len(_OPENSSH), 1), after(len(_OPENSSH), 3)  # cipher, key derivation and its options
    keys = data.number(count_at, 4)
    if not 1 <= keys <= _MOST_PARTS or count_at + 4 > data.size:
        return 0
    end = after(count_at + 4, keys + 1)  # the public keys and one block of private ones
    if data.read(cipher_end - 24, cipher_end).endswith((b"gcm@openssh.com", b"poly1305@openssh.com")):
        end += 16  # these ciphers put a check value behind the block
    return end if end <= data.size else 0


def _find_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every key whose structure proves that it is one."""
    at, read = 0, {}
    while found := _KEY.search(text, at):
        start = at = found.start()
        part = _HEX_PART if text[start] == "3" else _BASE64_PART
        if part not in read or start >= read[part].end:
            read[part] = _Stretch(text, start, part)
        data = _Bytes(read[part], read[part].number_of(start))
        size = _openssh_size(data) if text[start] == "b" else _asn1_size(data)
        if size:
            at = _PADDING.match(text, data.place_after(size)).end()
            yield start, at
        else:
            at += 1


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then kind as listed in KINDS."""
    text = text or ""
    found = []
    if _ASSIGN_WORD.search(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    found += [(start, 4, end) for start, end in _find_keys(text)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    for batch in batches:
        found = [[{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(t.as_py())] for t in batch["text"]]
        yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(found, spans)})


def scan_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every row; secrets is an array of (start, kind, end)."""
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, secrets array<struct<start:long,kind:string,end:long>>")


def _mask(text: str | None) -> str | None:
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if at else text


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns with every secret in text replaced; n_chars, where present, follows the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([_mask(t.as_py()) for t in batch["text"]], batch.schema.field(at).type))

    masked = documents.mapInArrow(run, documents.schema)
    return masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in documents.columns else masked


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole documents table: counts, a digest of the pattern matches and all spans."""
    found = scan_secrets(read_corpus(spark, folder))
    base = F.filter("secrets", lambda s: s["kind"].isin(KINDS[:3]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
