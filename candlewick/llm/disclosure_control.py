"""Personal data in text, and the words that give it away.

Addresses and numbers are found by their form.  A name beside them has no form,
but the corpus tells: if a word keeps turning up next to one address and hardly
anywhere else, reading the word reveals the address.  How much it reveals is
pointwise mutual information as a share of the information in the address
itself.  Words above one limit are generalised, and above a second one removed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.common import byte_texts, free_name, stored
from candlewick.llm.secret_scan import Span, in_characters

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(rb"[A-Za-z0-9\x80-\xff]+")
NOT_DIGIT = re.compile(rb"[^0-9]+")
HELD_COUNTS = 200_000  # distinct words a task counts before it passes them on
FILTER_BITS = 25  # the word filter sent to tasks has 2**25 bits, whatever the corpus

SPANS = T.ArrayType(T.StructType().add("kind", "integer").add("start", "integer").add("end", "integer"))
WORDS = T.ArrayType(T.StructType().add("term", "binary").add("start", "integer").add("end", "integer"))
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
WORDS_ARROW = pa.list_(pa.struct([("term", pa.binary()), ("start", pa.int32()), ("end", pa.int32())]))


def passes_luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def email_spans(text: bytes) -> Iterator[Span]:
    """From every ``@`` back to the start of the local part, so that long words cost no rescans."""
    begin, at = 0, text.find(b"@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        begin = domain.end() if domain else at + 1
        if domain:
            yield Span(start, 0, begin)
        at = text.find(b"@", begin)


def personal_spans(text: bytes) -> list[Span]:
    """Addresses and numbers of one text, by kind and then start, in bytes."""
    spans = list(email_spans(text))
    spans += [Span(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip(b"0")) < 4 and int(p.lstrip(b"0") or 0) < 256 for p in m.group().split(b"."))]
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                digits = NOT_DIGIT.sub(b"", m.group())
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    spans.append(Span(m.start(), kind, m.end()))
    return spans


def entity_name(text: bytes, span: Span) -> bytes:
    """One spelling for all mentions of an address or number."""
    found = text[span.start : span.end]
    return found.lower() if span.kind < 2 else NOT_DIGIT.sub(b"", found)


def blanked(text: bytes, spans: list[Span]) -> bytes:
    """``text`` with spaces in place of its spans, so that positions stay."""
    if not spans:
        return text
    out = bytearray(text)
    for s in spans:
        out[s.start : s.end] = b" " * (s.end - s.start)
    return bytes(out)


def words_around(text: bytes, span: Span, reach: int) -> list[bytes]:
    """Up to ``reach`` words on either side of a span of blanked text, each side looked through for 32 bytes a word."""
    lo, hi = max(0, span.start - 32 * reach), min(len(text), span.end + 32 * reach)
    before, after = list(TERM.finditer(text, lo, span.start)), list(TERM.finditer(text, span.end, hi))
    if before and before[0].start() == lo and lo and TERM.match(text, lo - 1):
        del before[0]  # its beginning is out of sight
    if after and after[-1].end() == hi and TERM.match(text, hi):
        del after[-1]
    return [m.group() for m in before[-reach:] + after[:reach]]


def count_neighbours(texts: DataFrame, reach: int) -> DataFrame:
    """``(entity, term, together, settings)``: mentions of an entity with a word nearby.

    ``settings`` counts different neighbourhoods, so a copied passage is one of
    them.  The empty term counts all mentions.  Only words next to a mention are
    passed on, so rows grow with the mentions and not with all pairs in a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[bytes, bytes, bytes]] = []
            for text in byte_texts(batch.column(0)):
                spans = personal_spans(text)
                free = blanked(text, spans).lower() if spans else text
                for span in spans:
                    words = words_around(free, span, reach)
                    setting = b" ".join(words)
                    out += [(entity_name(text, span), term, setting) for term in {b"", *words}]
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], names=["entity", "term", "setting"])

    found = texts.select("text").mapInArrow(run, "entity binary, term binary, setting binary")
    each = found.groupBy("entity", "term", F.xxhash64("setting").alias("setting")).agg(F.count("*").alias("n"))
    return each.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("settings"))


def word_filter(terms: DataFrame) -> bytes:
    """A bit for every hash of the words in column ``term``: misses none of them, and lets few others through.

    Its size is the same for every corpus, so it can go to all tasks.  What it
    lets through is then checked by a join.
    """
    place = F.crc32("term") % F.lit(2**FILTER_BITS) + 1  # bitmap functions count places from 1
    rows = terms.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    parts = {r["bucket"]: bytes(r["bits"]) for r in rows}
    size = 2**15 // 8
    return b"".join(parts.get(i, bytes(size)) for i in range(1, 2**FILTER_BITS // 8 // size + 1))


def passes(bits: bytes, word: bytes) -> int:
    place = crc32(word) % 2**FILTER_BITS
    return bits[place >> 3] >> (place & 7) & 1


def count_terms(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(term, n)``: how often words occur outside personal data, for those in ``wanted`` and few others.

    The empty term counts all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(word_filter(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            kept = {w: n for w, n in held.items() if passes(shared.value, w)} | {b"": held.total()}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.binary()), pa.array(kept.values(), pa.int64())], names=["term", "n"])

        for batch in batches:
            for text in byte_texts(batch.column(0)):
                held.update(TERM.findall(blanked(text, personal_spans(text)).lower()))
                if len(held) > HELD_COUNTS:
                    yield flush()
        yield flush()

    return texts.select("text").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))


def telling_terms(docs: DataFrame, reach: int, least_settings: int, limit: float) -> DataFrame:
    """``(term, share)`` of the words that reveal at least ``limit`` of some entity.

    The information in an entity is that of meeting one of its mentions at a
    random word.  A word reveals all of it if it only occurs near the entity.
    """
    pairs = stored(count_neighbours(docs, reach).where(F.col("settings") >= least_settings), "neighbours")
    words = pairs.where("term <> X''")
    mentions = pairs.where("term = X''").select("entity", F.col("together").alias("mentions"))
    counts = stored(count_terms(docs, words), "term-counts")
    total = counts.where("term = X''").first()["n"]
    information = F.log2(F.lit(float(max(total, 1))) / F.col("mentions"))
    given = F.log2(F.least(F.col("together") / F.col("n"), F.lit(1.0)))
    shares = words.join(mentions, "entity").join(counts, "term").where(information > 0).groupBy("term").agg(F.max(1 + given / information).alias("share"))
    return stored(shares.where(F.col("share") >= limit), "telling-terms")


def personal_data(docs: DataFrame, keep: Sequence[str], reach: int = 8, least_settings: int = 5, generalise: float = 0.9, remove: float = 0.97) -> DataFrame:
    """The columns ``keep`` of ``docs``, and a last column of all that is personal in ``text``.

    That is an array of ``(kind, start, end, removed)`` by kind and then start, in
    code points, end exclusive; ``kind`` counts through ``KINDS``.  A term is a word
    that stood near one entity in at least ``least_settings`` different
    neighbourhoods of ``reach`` words on either side, and reveals the share
    ``generalise`` of it; from ``remove`` on, ``removed`` is true.

    Null and empty texts hold nothing.  Rows stay, repeated or not.  The column is
    named ``personal`` or, where that is taken, ``personal_``.
    """
    telling = telling_terms(docs, reach, least_settings, generalise)
    shared = docs.sparkSession.sparkContext.broadcast(word_filter(telling))
    source = docs.select(*[F.col(c) for c in keep], F.col("text").cast("string").alias(free_name(docs, "raw")))
    held = [T.StructField(free_name(docs, "spans"), SPANS), T.StructField(free_name(docs, "words"), WORDS)]
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, words = [], []
            for text in byte_texts(batch.column(n)):
                found = personal_spans(text)
                free = blanked(text, found).lower()
                likely = {w for w in set(TERM.findall(free)) if passes(shared.value, w)}
                terms = [Span(m.start(), 4, m.end()) for m in TERM.finditer(free) if m.group() in likely] if likely else []
                spans.append([{"kind": s.kind, "start": s.start, "end": s.end} for s in in_characters(text, found)])
                words.append([{"term": free[t.start : t.end], "start": s.start, "end": s.end} for t, s in zip(terms, in_characters(text, terms))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(spans, SPANS_ARROW), pa.array(words, WORDS_ARROW)], names=names)

    schema = T.StructType([*source.schema.fields[:n], *held])
    names = schema.names
    found = source.mapInArrow(run, schema).select(F.struct(*names[:n]).alias("doc"), F.col(names[n]).alias("spans"), F.col(names[n + 1]).alias("words"))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    # Filtered words that aren't telling after all find no partner here.
    hits = found.select("row", F.inline("words")).join(telling, "term").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(F.lit(4).alias("kind"), "start", "end", (F.col("share") >= remove).alias("removed")))).alias("terms")
    )
    known = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("removed")))
    every = F.when(F.col("terms").isNull(), known).otherwise(F.concat(known, "terms"))
    return found.join(hits, "row", "left").select("doc.*", every.alias(free_name(docs, "personal")))


def personal_data_report(docs: DataFrame, **limits: float) -> DataFrame:
    """One row per document: numbers of each kind, a digest of what has a fixed form, and all spans as text."""
    spans = F.col("personal")
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return personal_data(docs.select("doc_id", "text"), ["doc_id"], **limits).select(
        "doc_id", *map(count, range(4)), F.sha2(listed(F.filter(spans, lambda s: s["kind"] < 4)), 256).alias("base_sha256"), listed(spans).alias("spans"), count(4)
    )


def sanitised(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets, and the most telling words gone.

    Other telling words become ``[name]``, ``[number]`` or ``[word]``.  All rows and columns stay.
    """
    marked = personal_data(docs, docs.columns, **limits)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [covered(t, s) if s else t for t, s in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, batch.column(at).type), *batch.columns[at + 1 : -1]], names=batch.schema.names[:-1])

    return marked.mapInArrow(run, docs.schema)


def covered(text: str, spans: list[dict]) -> str:
    """``text`` with its spans replaced; of overlapping ones the first is named."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], s["kind"])):
        if s["start"] >= at:
            word = text[s["start"] : s["end"]]
            general = "number" if word.isdigit() else "name" if word[:1].isupper() else "word"
            gap = "" if text[max(0, s["start"] - 1)].isspace() else " "  # what is left must not join into a new address
            parts += [text[at : s["start"]], gap if s["removed"] else f"[{general if s['kind'] == 4 else KINDS[s['kind']]}]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])
