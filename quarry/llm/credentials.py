"""Finding and masking secrets in whole texts.

Three kinds of secret show by their surroundings or spelling: a value assigned to a telling
name (``assign``), an access key id (``access``) and a long hexadecimal value (``hex``).
Others are only random letters unless decoded, so base64 and hexadecimal candidates are
decoded and reported when their content has the structure of a secret: a signed token with
a proper header (``token``), or a private or public key whose nested lengths add up
(``key``), bare or in a PEM block. The block may have header lines, and line breaks escaped
as in JSON or an environment file.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from quarry.llm.textbytes import chunks, word_spans

KINDS = ("assign", "access", "hex", "token", "key")
SPANS = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long"))

_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_TOKEN = re.compile(rb"[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]*")
_BASE64 = re.compile(rb"[A-Za-z0-9+/_-]{40,}={0,2}")
_ANY_HEX = re.compile(rb"[0-9A-Fa-f]{64,}")
_PEM = re.compile(rb"-----BEGIN ([A-Z0-9 ]{1,40})-----([^-]*(?:-(?!----)[^-]*)*)-----END \1-----")
_ESCAPE = re.compile(rb"\\+([nrt/])")  # one more backslash for each time that the text was quoted


def decode64(text: bytes) -> bytes:
    """Base64 in either alphabet, padded or not; empty if it isn't base64."""
    text = re.sub(rb"\s", b"", text).rstrip(b"=").translate(bytes.maketrans(b"-_", b"+/"))
    try:
        return base64.b64decode(text + b"=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the ASN.1 element at ``at``, if its length fits before ``end``."""
    if at + 2 > end:
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length & 0x80:
        n = length & 0x7F
        if not 1 <= n <= 4 or at + n > end or data[at] == 0:
            return None
        length, at = int.from_bytes(data[at:at + n], "big"), at + n
    return (tag, at, at + length) if at + length <= end else None


def is_key_encoding(data: bytes) -> bool:
    """Whether bytes hold a key: an ASN.1 sequence of an RSA, DSA, EC, PKCS #8 (encrypted or
    not) or public key whose nested lengths fill it exactly, or a key in SSH's format of
    length-prefixed fields."""
    if data.startswith(b"openssh-key-v1\0") or data[4:8] == b"ssh-" or data[4:10] == b"ecdsa-":
        at, fields = (15, 0) if data[0] else (0, 0)
        while at + 4 <= len(data) and fields < 3:
            at, fields = at + 4 + int.from_bytes(data[at:at + 4], "big"), fields + 1
        return at <= len(data) and fields >= 2
    outer = _element(data, 0, len(data))
    if len(data) < 32 or not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _element(data, at, outer[2])
        if not inner:
            return False
        tags.append(inner[0])
        if inner[0] == 0x30 and not _element(data, inner[1], inner[2]):
            return False
        at = inner[2]
    if tags == [0x30, 4]:  # encrypted PKCS #8: the cipher has parameters, unlike the hash of a signature
        _, at, end = _element(data, outer[1], outer[2])
        name = _element(data, at, end)
        settings = _element(data, name[2], end)
        return name[0] == 6 and settings is not None and settings[0] == 0x30
    return (tags == [2] * 9 or tags == [2, 2]  # RSA private and public key
            or tags == [2] * 6  # DSA private key
            or tags[:3] == [2, 0x30, 4] or tags == [0x30, 3]  # PKCS #8, any public key
            or tags[:2] == [2, 4] and len(tags) <= 4)  # EC private key


def is_key_block(label: bytes, content: bytes) -> bool:
    """Whether a PEM block holds a key. If its headers name a cipher, the rest has no structure:
    then it is a private key if its label says so and it has a cipher's whole blocks."""
    lines = _ESCAPE.sub(lambda m: b"/" if m[1] == b"/" else b"\n", content).splitlines()
    data = decode64(b"".join(x for x in lines if b":" not in x))
    if any(x.startswith(b"DEK-Info:") for x in lines):
        return label.endswith(b"PRIVATE KEY") and len(data) >= 32 and len(data) % 8 == 0
    return is_key_encoding(data)


def is_signed_token(text: bytes) -> bool:
    """Whether ``header.claims.signature`` has a JSON header that names its algorithm."""
    try:
        header = json.loads(decode64(text.split(b".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: bytes, words: Iterable[tuple[int, int]], named: bool = True) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind) in code points, by start, then kind.

    ``words`` are the spans of its words of 20 or more bytes: no other word can hold an
    access key, a long value or a key. Only a ``named`` text, one that holds a telling name,
    is searched for assigned values. Matches of one kind don't overlap; short ones are
    dropped after matching.
    """
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6] if named else []
    for start, end in words:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text, start, end) if m.end() - m.start() >= 20]
        found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text, start, end)]
        tokens = [m.span() for m in _TOKEN.finditer(text, start, end) if is_signed_token(m.group())]
        keys = [m.span() for m in _BASE64.finditer(text, start, end) if is_key_encoding(decode64(m.group()))]
        keys += [m.span() for m in _ANY_HEX.finditer(text, start, end)
                 if is_key_encoding(bytes.fromhex(m.group()[:len(m.group()) // 2 * 2].decode()))]
        found += [(*span, 3) for span in tokens] + [(*span, 4) for span in keys]
    blocks = [m.span() for m in _PEM.finditer(text) if is_key_block(*m.groups())] if b"-----BEGIN" in text else []
    found = [x for x in found if x[2] != 4 or not any(a <= x[0] and x[1] <= b for a, b in blocks)]
    found = sorted({*found, *((a, b, 4) for a, b in blocks)}, key=lambda x: (x[0], x[2], x[1]))
    if found:
        before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        found = [(int(before[a]), int(before[b]), KINDS[k]) for a, b, k in found]
    return found


def mask(text: str, spans: Iterable[tuple[int, int, str]], by: str = "[secret]") -> str:
    """The text with every span (overlapping ones as one) replaced."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], by]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scan(batches: Iterable[pa.RecordBatch], column: str, out: str, masked: bool) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for rows, data, offsets in chunks(batches, column):
        starts, ends, _ = word_spans(data, offsets)
        long = ends - starts >= 20
        starts, ends = starts[long], ends[long]
        first = np.searchsorted(starts, offsets)
        whole = data.tobytes()
        lower = whole.lower()
        named = set()
        for name in _NAMES:
            at = lower.find(name)
            while at >= 0:
                doc = int(np.searchsorted(offsets, at, side="right")) - 1
                named.add(doc)
                at = lower.find(name, int(offsets[doc + 1]))
        spans: list[list] = [[] for _ in range(rows.num_rows)]
        for doc in sorted(named | set(np.flatnonzero(np.diff(first)).tolist())):
            a, words = int(offsets[doc]), slice(first[doc], first[doc + 1])
            spans[doc] = secret_spans(whole[a:int(offsets[doc + 1])],
                                      zip((starts[words] - a).tolist(), (ends[words] - a).tolist()), doc in named)
        if masked and any(spans):
            texts = [mask(t, s) if s else t for t, s in zip(rows.column(column).to_pylist(), spans)]
            rows = rows.set_column(rows.schema.get_field_index(column), column,
                                   pa.array(texts, rows.schema.field(column).type))
        found = [[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in spans]
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, kind)], [*rows.schema.names, out])


def find_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets", masked: bool = False) -> DataFrame:
    """Rows of ``docs`` with the secrets of their whole text: kind, start and end (exclusive)
    in code points, by start. With ``masked`` they are also replaced in the text. A null
    text has none. The new column must not be named like one of ``docs``."""
    if out in docs.columns:
        raise ValueError(f"docs has a column {out}; choose another name for the result")
    schema = StructType(list(docs.schema.fields)).add(out, SPANS)
    return docs.mapInArrow(lambda batches: _scan(batches, text_col, out, masked), schema)
