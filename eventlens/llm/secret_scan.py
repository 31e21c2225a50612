"""Secrets in whole texts: labelled values, access keys, and encodings confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import byte_slices

#: Kinds found by form alone, in the order that breaks ties.
FORMS = {
    "assign": re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
#: Kinds reported only when what they decode to parses.
CONFIRMED = ("signed_token", "private_key", "encoded_key")
KINDS = {kind: i for i, kind in enumerate([*FORMS, *CONFIRMED])}

SIGNED = re.compile(r"(?<![\w.-])(eyJ[\w-]+)\.(eyJ[\w-]+)\.[\w-]*", re.A)
ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|\\++[nrt])++)-----END \1PRIVATE KEY-----")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
#: Line ends as they are written inside JSON and other quoted text.
ESCAPED = re.compile(r"\\+[nrt]")
HEX = re.compile(r"[0-9A-Fa-f]+")
OPEN_KEY = b"openssh-key-v1\0"
#: How an armoured key begins when it is encoded once more, as in configuration files.
ARMOUR_BEGINS = b"-----BEGIN "


def decoded(text: str) -> bytes:
    """The bytes behind a hex or base64 text of either alphabet; empty if it is neither."""
    text = re.sub(r"\s", "", text).rstrip("=")
    try:
        if HEX.fullmatch(text) and len(text) % 2 == 0:
            return bytes.fromhex(text)
        return base64.b64decode(text.translate({45: "+", 95: "/"}) + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill ``data`` exactly; None if their lengths don't."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 128:
            width = size & 127
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def is_key(data: bytes) -> bool:
    """Whether the bytes are a key: one DER sequence of a known key layout, or an OpenSSH private key."""
    if data.startswith(OPEN_KEY):
        return len(data) >= len(OPEN_KEY) + 4 + int.from_bytes(data[len(OPEN_KEY):len(OPEN_KEY) + 4])
    outer = items(data) if data[:1] == b"\x30" else None
    inner = items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or inner[0][0] != 2:
        return False
    tags = [tag for tag, _ in inner]
    # version and the eight numbers of an RSA key, or the five of a DSA key
    plain = set(tags[:9]) == {2} and (len(tags) >= 9 or len(tags) == 6 and inner[0][1] == b"\0")
    wrapped = tags[1:3] == [0x30, 4] and items(inner[1][1]) is not None  # algorithm, then the key itself
    curve = tags[1:2] == [4] and all(tag in (0xA0, 0xA1) for tag in tags[2:]) and len(inner[1][1]) >= 20
    return plain or wrapped or curve


def is_armoured_key(text: str) -> bool:
    """Whether the text holds a private key between its BEGIN and END lines."""
    return any(is_key(decoded(ESCAPED.sub("", m[2]))) for m in ARMOUR.finditer(text))


def is_encoded_key(text: str) -> bool:
    """Whether a hex or base64 text decodes to a key, or to an armoured key."""
    data = decoded(text)
    return is_key(data) or data.lstrip().startswith(ARMOUR_BEGINS) and is_armoured_key(data.decode("latin-1"))


def is_signed_token(header: str, claims: str) -> bool:
    """Whether the two parts decode to JSON objects, the first naming an algorithm."""
    try:
        first, second = (json.loads(decoded(part)) for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and "alg" in first and isinstance(second, dict)


def find(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, by start, then kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), "assign") for m in FORMS["assign"].finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in FORMS["access"].finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in FORMS["hex"].finditer(text)]
    if "eyJ" in text:
        spans += [(m.start(), m.end(), "signed_token") for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    if "PRIVATE KEY-----" in text:
        spans += [(m.start(), m.end(), "private_key") for m in ARMOUR.finditer(text) if is_armoured_key(m[0])]
    spans += [(m.start(), m.end(), "encoded_key") for m in ENCODED.finditer(text) if is_encoded_key(m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS[s[2]], s[1]))


def secret_spans(text: Column) -> Column:
    """Every secret of each whole text as an array of (kind, start, end), in code points, end exclusive.

    Null and empty texts give an empty array.  ``assign`` spans cover name and value; a value inside may
    also be reported as what it decodes to.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in find(value)]
                            for _, texts in byte_slices(batch) for value in texts.to_pylist()], kind)

    return scan(text)


def secrets_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts per form, a digest of the spans found by form, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    by_form = F.filter("found", lambda s: s["kind"].isin(*FORMS))
    return found.select("doc_id", *map(count, FORMS), F.sha2(joined(by_form), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
