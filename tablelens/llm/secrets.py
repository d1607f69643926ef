"""Find credentials in documents and cut them out.

Assignments to secret-sounding names, access key ids and long hexadecimal
strings are reported by their form alone. Long base64 and hexadecimal
strings are also decoded, and are reported as keys or signed tokens only if
their content has the structure of one: a private key's nested lengths
must add up, and a token's header must name its signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablelens.llm import words as W
from tablelens.llm.columns import with_column

KINDS = ("assign", "access", "hex", "key", "token")
NAMES = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"({NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_RANDOM = re.compile(r"[0-9+/]|[a-z][A-Z]")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# In JSON and environment files, line breaks are written as \n or \r, and / and = may be escaped too.
_ESCAPE = r"\\+(?:[nr/]|u003d)"
# Older protected keys say so in lines before their body, which is ciphertext in whole blocks.
_PROTECTED = rf"\s*(?:{_ESCAPE})*Proc-Type: ?4,ENCRYPTED\s*(?:{_ESCAPE})*DEK-Info: ?[A-Z0-9-]+,[0-9A-Fa-f]+"
_ARMOUR = re.compile(rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----({_PROTECTED})?((?:[A-Za-z0-9+/=\s]|{_ESCAPE})+)-----END [A-Z0-9 ]*PRIVATE KEY-----")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
_LONG = 32
_IN_ENCODED = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"))


def _decoded(text: str) -> bytes:
    """Bytes of a hexadecimal, base64 or URL-safe base64 string; empty if it is none of them."""
    try:
        if re.fullmatch(r"(?:[0-9a-f]{2})+|(?:[0-9A-F]{2})+", text):
            return bytes.fromhex(text)
        plain = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except (ValueError, binascii.Error):
        return b""


def _unescaped(body: str) -> str:
    return re.sub(_ESCAPE, lambda m: "/" if m[0].endswith("/") else "", body)


def _elements(der: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the elements that fill `der` exactly, or None if their lengths do not add up."""
    found, at = [], 0
    while at < len(der):
        if at + 2 > len(der):
            return None
        tag, size = der[at], der[at + 1]
        at += 2
        if size > 0x80:
            width = size & 0x7F
            size = int.from_bytes(der[at : at + width], "big")
            at += width
        if size == 0x80 or at + size > len(der):
            return None
        found.append((tag, der[at : at + size]))
        at += size
    return found


# Identifiers, as elements, of the schemes that protect a key by a password (PKCS 5 and 12).
_PASSWORD_SCHEMES = (bytes.fromhex("06092a864886f70d0105"), bytes.fromhex("060a2a864886f70d010c01"))


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in OpenSSH form or as nested tag, length and value elements."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:
        return inner[0][1].startswith(_PASSWORD_SCHEMES)
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    rsa = len(tags) >= 9 and set(tags[:9]) == {0x02}
    dsa = tags == [0x02] * 6
    wrapped = tags[1:3] == [0x30, 0x04] and bool(_elements(inner[1][1]))
    curve = tags[1:2] == [0x04] and inner[0][1] == b"\x01"
    return rsa or dsa or wrapped or curve


def _is_armoured_key(data: bytes, protected: bool) -> bool:
    return len(data) >= 64 and len(data) % 8 == 0 if protected else is_private_key(data)


def is_signed_token(header: str) -> bool:
    """Whether the encoded header is a JSON object that names a signature algorithm."""
    try:
        fields = json.loads(_decoded(header))
    except ValueError:
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def secret_spans(text: str, assigned: bool = True, encoded: bool = True) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, sorted; the flags tell whether names and long strings can occur."""
    found = []
    if assigned:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if encoded:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        armoured = [(m.start(), 3, m.end()) for m in _ARMOUR.finditer(text) if _is_armoured_key(_decoded(_unescaped(m[2])), m[1] is not None)] if "PRIVATE KEY-----" in text else []
        found += armoured
        for m in _ENCODED.finditer(text):
            if is_private_key(_decoded(m[0])) and not any(s <= m.start() < e for s, _, e in armoured):
                found.append((m.start(), 3, m.end()))
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[1])]
    return sorted(found)


def _rows_with_long_strings(texts: pa.Array) -> np.ndarray:
    """Which rows hold a run of at least 32 characters of base64 or hexadecimal text."""
    data, row_bytes = W.text_bytes(texts)
    inside = np.append(_IN_ENCODED[data], False)
    breaks = np.flatnonzero(~inside)
    before = np.concatenate([[-1], breaks[:-1]])
    long = breaks - before > _LONG
    row = np.searchsorted(row_bytes, before[long] + 1, "right") - 1
    last = np.searchsorted(row_bytes, breaks[long] - 1, "right") - 1
    found = np.zeros(len(texts) + 1, np.int64)
    np.add.at(found, row, 1)
    np.add.at(found, last + 1, -1)
    return np.cumsum(found[:-1]) > 0


def _scanned(column: pa.Array) -> Iterator[tuple[pa.Array, dict[int, list[tuple[int, int, int]]]]]:
    """Parts of the column with the secrets of their rows, by row number."""
    for part in W.chunks(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
        texts = part.column(0)
        assigned = np.asarray(pc.match_substring_regex(texts, NAMES, ignore_case=True).fill_null(False))
        access = np.asarray(pc.match_substring_regex(texts, "AKIA|eyJ").fill_null(False))
        encoded = _rows_with_long_strings(texts)
        rows = np.flatnonzero(assigned | access | encoded).tolist()
        yield texts, {i: spans for i in rows if (spans := secret_spans(texts[i].as_py() or "", bool(assigned[i]), bool(encoded[i])))}


def find_secrets(documents: DataFrame, secrets: str = "secrets", text: str = "text") -> DataFrame:
    """`documents` with an array column of the secrets in each text: `kind`, `start` and `end` in characters, end exclusive.

    Secrets are sorted by start, then in the order of KINDS, and may overlap
    across kinds. Null and empty texts have none. Every row and all other
    columns stay; one called like `secrets` is replaced.
    """

    def spans(column: pa.Array) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts, found in _scanned(column):
            yield pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found.get(i, ())] for i in range(len(texts))], kind)

    return with_column(documents, secrets, text, "array<struct<kind:string,start:long,end:long>>", spans)


def redact_secrets(documents: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """`documents` with every secret in its texts replaced by `mark`, once for secrets that overlap.

    A value assigned to a secret-sounding name is replaced only if it looks
    random, not if it is a plain word as in "password: required".
    """

    def redacted(column: pa.Array) -> Iterator[pa.Array]:
        for texts, found in _scanned(column):
            if found:
                rows = texts.to_pylist()
                for i, spans in found.items():
                    rows[i] = _without(rows[i], spans, mark)
                texts = pa.array(rows, texts.type)
            yield texts

    return with_column(documents, text, text, "string", redacted)


def _without(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    pieces, at = [], 0
    for start, kind, end in spans:
        if kind == 0 and not _RANDOM.search(_ASSIGN.match(text, start)[2]):
            continue
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])
