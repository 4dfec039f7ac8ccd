"""Finding credentials in texts, and removing them.

Patterns find passwords, access keys and long hexadecimal strings. Longer runs
of base64 or hexadecimal characters are decoded and reported only if their
structure holds: the nested items of a private ASN.1 key, the length-prefixed
fields of a private SSH key, or the JSON header of a signed token. A key may begin anywhere in
a run, be written as a JSON string, or lie in a PEM file that is encoded as a whole.
"""

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans that start together are listed: patterns first, then decoded structures.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "signed_token", "der_key", "ssh_key")

#: Letters of the name count in either case, A-Z only.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
SHORTEST_VALUE = 8

#: Three parts, of which the first has a JSON object from its first "eyJ" on. No part is read twice.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))([A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)")
#: A key may be broken into lines, of which only the last is shorter; backslashes are those of JSON strings.
BASE64 = re.compile(r"[A-Za-z0-9+/_\\-]{40,}(?:\r?\n[ \t]*[A-Za-z0-9+/_\\-]{40,})*(?:\r?\n[ \t]*[A-Za-z0-9+/_\\-]+)?={0,2}")
HEX_BYTES = re.compile("[0-9a-fA-F]{80,}")
#: What stands between the letters of a run, or for one of them.
NOT_LETTERS = re.compile(r"\\+(?:u002[bBfF]|[nr])?|[\s=]+")
ESCAPED = {"002b": "+", "002f": "/"}

PEM_HEADER = b"-----BEGIN"
#: How an ASN.1 sequence, the container of a private SSH key and a PEM header begin in each encoding.
BASE64_STARTS = re.compile("M[A-I]|b3BlbnNzaC1r|LS0tLS1CRUdJT")
HEX_STARTS = re.compile("30|6f70656e7373682d|2d2d2d2d2d424547494e", re.IGNORECASE)
#: How many times over an encoded PEM file may be encoded.
MOST_LAYERS = 2

#: Tags of ASN.1 items, and those of a curve's optional parameters and public key.
INTEGER, OCTETS, NAME, SEQUENCE, OPTIONS = 0x02, 0x04, 0x06, 0x30, (0xA0, 0xA1)
#: Items of a private key at most: those of an RSA key with more than two primes.
MOST_ITEMS = 10
#: How the names of methods that encrypt keys with a password begin: PKCS #5 and PKCS #12.
ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))

SSH_CONTAINER = b"openssh-key-v1\0"
#: Keys of a container at most.
MOST_SSH_KEYS = 16

SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
REDACTION = "[removed]"


def decode_base64(text: str) -> bytes:
    """Bytes of a standard or URL-safe run with or without padding; none if it isn't base64."""
    letters = re.sub(r"[\r\n=]", "", text).translate({45: 43, 95: 47})
    letters = letters[: len(letters) - (len(letters) % 4 == 1)]
    try:
        return base64.b64decode(letters + "=" * (-len(letters) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def decode_hex(text: str) -> bytes:
    """Bytes of a run of hexadecimal digits, without a last one that has no partner."""
    return bytes.fromhex(text[: len(text) // 2 * 2])


def is_signed_token(text: str) -> bool:
    """Whether the first part is a JSON object that names a signing algorithm."""
    try:
        header = json.loads(decode_base64(text.split(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the ASN.1 item at a position, if its length fits."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        octets = length & 0x7F
        if not 1 <= octets <= 4 or start + octets > len(data):
            return None
        length, start = int.from_bytes(data[start : start + octets], "big"), start + octets
    return (tag, start, start + length) if start + length <= len(data) else None


def der_items(data: bytes, at: int, end: int, most: int) -> list[tuple[int, int, int]]:
    """Up to so many items one after another, if they fill the data up to end; none otherwise."""
    items: list[tuple[int, int, int]] = []
    while at < end and len(items) < most and (item := der_item(data, at)):
        items.append(item)
        at = item[2]
    return items if at == end else []


def der_key_length(data: bytes) -> int:
    """Bytes of the private ASN.1 key that the data start with, 0 if there is none.

    A private key begins with a version number. After it come the numbers of an
    RSA or DSA key, an algorithm and the key in its own form, or the secret of an
    elliptic curve. An encrypted key has the method of encryption in front.
    Certificates, public keys and signatures have none of these forms.
    """
    outer = der_item(data, 0)
    items = der_items(data, outer[1], outer[2], MOST_ITEMS) if outer and outer[0] == SEQUENCE else []
    if len(items) < 2:
        return 0
    (_, start, end), tags = items[0], bytes(tag for tag, *_ in items)
    if tags[0] == INTEGER and end == start + 1 and data[start] <= 1:
        algorithm = tags[1:3] == bytes([SEQUENCE, OCTETS]) and data[items[1][1]] == NAME
        curve = tags[1] == OCTETS and {*tags[2:]} <= {*OPTIONS}
        private = tags[:6] == bytes([INTEGER]) * 6 or algorithm or curve
    else:
        private = tags == bytes([SEQUENCE, OCTETS]) and bytes(data[start + 2 : start + 2 + len(ENCRYPTION[0])]) in ENCRYPTION
    return outer[2] if private else 0


def string_fields(data: bytes, at: int, most: int) -> list[int]:
    """Ends of up to so many length-prefixed fields from a position on, as far as they fit."""
    ends: list[int] = []
    while len(ends) < most and at + 4 <= len(data) and (end := at + 4 + int.from_bytes(data[at : at + 4], "big")) <= len(data):
        ends.append(end)
        at = end
    return ends


def ssh_key_length(data: bytes) -> int:
    """Bytes of the private SSH key that the data start with, 0 if there is none.

    Its container has three fields, a count, so many public keys and one private part.
    """
    options = string_fields(data, len(SSH_CONTAINER), 3) if data[: len(SSH_CONTAINER)] == SSH_CONTAINER else []
    if len(options) < 3:
        return 0
    count = int.from_bytes(data[options[-1] : options[-1] + 4], "big")
    keys = string_fields(data, options[-1] + 4, min(count, MOST_SSH_KEYS) + 1)
    return keys[-1] if 1 <= count == len(keys) - 1 else 0


def keys_at(data: memoryview) -> list[tuple[str, int, int]]:
    """Kind, start and end of the private key that the data start with."""
    kind, length = ("der_key", der_key_length(data)) if data[:1] == b"\x30" else ("ssh_key", ssh_key_length(data))
    return [(kind, 0, length)] if length else []


def key_spans(text: str, encoding: str, layer: int = 0) -> list[tuple[str, int, int]]:
    """Keys in the runs of an encoding, up to the last character that the key's own length covers.

    What a run decodes to is read for keys once more if it has a PEM header, from
    the first one on. So the time grows in proportion to the text.
    """
    pattern, starts, decode, size, octets = {"base64": (BASE64, BASE64_STARTS, decode_base64, 4, 3), "hex": (HEX_BYTES, HEX_STARTS, decode_hex, 2, 1)}[encoding]
    found = []
    for match in pattern.finditer(text):
        spaced = NOT_LETTERS.sub(lambda x: ESCAPED.get(x[0][-4:].lower(), "").rjust(len(x[0])), match[0])
        letters, places, decoded, files = spaced.replace(" ", ""), [], {}, set()
        start = starts.search(letters)
        while start:
            at, step = start.start(), start.start() % size
            if step not in decoded:
                decoded[step] = memoryview(decode(letters[step:]))
            following, data = at + 1, decoded[step][at // size * octets :]
            if data[: len(PEM_HEADER)] != PEM_HEADER:
                keys = keys_at(data)
            elif step in files or layer == MOST_LAYERS:
                keys = []
            else:
                keys = key_spans(str(data, "latin-1"), "base64", layer + 1)
                files.add(step)
            for kind, first, last in keys:
                places = places or [i for i, x in enumerate(spaced, match.start()) if x != " "]
                following = at - (-last * size // octets)
                end = places[following - 1] + 1
                while end < match.end() and text[end] == "=":
                    end += 1
                found.append((kind, places[at + first * size // octets], end))
            start = starts.search(letters, following)
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each secret, by start and then by kind."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("signed_token", *m.span(1)) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[1])]
    found += key_spans(text, "base64") + key_spans(text, "hex")
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str) -> str:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    parts, end = [], 0
    for _, start, stop in find_secrets(text):
        if start >= end:
            parts += [text[end:start], REDACTION]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of each whole text: doc_id and spans (kind, start, end), one row per input row.

    Ends are exclusive and count code points. A null or empty text has no spans.
    Repeated rows and null ids are kept; other columns of the input aren't read.
    """

    def scan(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(scan, SPANS)


def remove_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns, with a mark in place of each secret of a text.

    A null text stays null, repeated rows stay as often as they occur, and an empty table gives no rows.
    """

    def clean(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [None if text is None else redact(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
