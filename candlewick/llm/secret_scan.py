"""Secrets in source code, configuration and prose.

Fixed patterns find credentials by their own looks.  Beyond these, text is
lexed as assignments: names and the literals given to them.  Constants are
carried from name to name, so a literal counts by the most telling name it
reaches, and scores by that name and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.common import byte_texts, free_name

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

PRIVATE_KEY = re.compile(rb"(?s)\s*-----BEGIN [A-Z ]*PRIVATE KEY-----.{16}")

# A name, an assignment sign, and a PEM block over any lines, literals joined by plus signs, or another name.
LITERAL = rb"\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`"
ASSIGNMENT = re.compile(
    rb"(?<![\w.$-])(?P<name>[\w.$-]++)[\"'\]]{0,2}[ \t]*(?::=|=>|=(?!=)|:(?!:))[ \t]*"
    rb"(?:(?:[\"'`]{1,3}|[|>][+-]?)?\s*(?P<pem>-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)|(?P<text>(?:" + LITERAL + rb")(?:[ \t]*\+[ \t]*(?:" + LITERAL + rb"))*+)|(?P<ref>[A-Za-z_][\w.$]*+)(?=[ \t]*(?:[;,)}\r\n#]|$))|(?P<bare>[^\s\"'`;,(){}<>\[\]]{8,}+))"
)
QUOTED = re.compile(LITERAL)
# How telling a part of a name is, from 0 to 1.
NAME_PARTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0, "authkey": 1.0, "signingkey": 1.0, "encryptionkey": 1.0, "bearer": 0.9, "auth": 0.6, "key": 0.6,
}
TELLING = re.compile(rb"pass|pwd|secret|token|key|credential|bearer|auth", re.IGNORECASE)
NAME_SPLIT = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
PLACEHOLDER = re.compile(rb"(?i)^(?:x+|\*+|\.+|<.*>|\$\{.*\}|\{\{.*\}\}|%\(?\w+\)?s?|.*(?:example|changeme|placeholder|your[_-]).*|none|null|true|false)$")


class Span(NamedTuple):
    """Byte positions, end exclusive."""

    start: int
    kind: int
    end: int


def name_score(name: str) -> float:
    """How surely a name holds a secret: its most telling word or pair of words."""
    parts = [p.lower() for p in NAME_SPLIT.findall(name)]
    return max((NAME_PARTS.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def literal_score(value: bytes) -> float:
    """0 to 1 by length and by bits of information per character; 0 for placeholders and prose, 1 for private keys in PEM form."""
    if PRIVATE_KEY.match(value):
        return 1.0
    if len(value) < SHORTEST_VALUE or b" " in value or PLACEHOLDER.match(value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[^A-Za-z0-9]"))
    return min(1.0, bits / 4) * min(1.0, 0.4 + 0.2 * kinds + len(value) / 80)


def assigned_literals(text: bytes, least: float = 0.55) -> list[Span]:
    """Literals whose best name and own looks score at least ``least`` together."""
    values: dict[bytes, list[tuple[int, int, bytes]]] = {}
    names: dict[bytes, set[bytes]] = {}  # name -> names it is copied to
    for m in ASSIGNMENT.finditer(text):
        if m["ref"]:
            names.setdefault(m["ref"], set()).add(m["name"])
        if m["text"]:
            pieces = [(q.start() + 1, q.end() - 1) for q in QUOTED.finditer(text, *m.span("text"))]
        else:
            pieces = [m.span(next(k for k in ("pem", "bare", "ref") if m[k]))]
        values.setdefault(m["name"], []).append((pieces[0][0], pieces[-1][1], b"".join(text[a:b] for a, b in pieces)))
    found = []
    for name, literals in values.items():
        reached, todo = {name}, [name]
        while todo:
            new = names.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        telling = max(name_score(n.decode("ascii", "replace")) for n in reached)
        if telling:
            found += [Span(a, 3, b) for a, b, value in literals if value not in values and telling * literal_score(value) >= least]
    return found


def secret_spans(text: bytes) -> list[Span]:
    """All spans of one text by start and then kind; patterns first, literals where no equal span is known."""
    spans = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    if b"AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if (b"=" in text or b":" in text) and TELLING.search(text):
        spans += assigned_literals(text)
    return sorted(spans)


def in_characters(text: bytes, spans: list[Span]) -> list[Span]:
    """The same spans in code points."""
    if not spans or text.isascii():
        return spans
    begun = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [Span(int(begun[s.start]), s.kind, int(begun[s.end])) for s in spans]


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with a last column of secrets: array of ``(kind, start, end)`` in code points, end exclusive.

    Null and empty texts have none.  The column is named ``secrets`` or, where
    that is taken, ``secrets_``.
    """
    text_at, added = docs.columns.index("text"), free_name(docs, "secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in in_characters(t, secret_spans(t))] for t in byte_texts(batch.column(text_at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, added])

    spans = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(added, spans)]))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: secrets of each pattern, a digest of those, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(docs.select("doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("literal"),
    )


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay."""
    text_at, cover = docs.columns.index("text"), mask.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_at)
            texts = [masked(t, cover) if column[i].is_valid else None for i, t in enumerate(byte_texts(column))]
            yield batch.set_column(text_at, batch.schema.field(text_at), pa.array(texts, pa.binary()).cast(column.type))

    return docs.mapInArrow(run, docs.schema)


def masked(text: bytes, cover: bytes) -> bytes:
    """``text`` with the union of its secret spans covered; of a pattern match with a name, only the value goes."""
    parts, at = [], 0
    for span in secret_spans(text):
        start = span.start
        if span.kind == 0:
            start = ASSIGN.match(text, start).start(2)
        if start >= at:
            parts += [text[at:start], cover]
        at = max(at, span.end)
    return b"".join([*parts, text[at:]])
