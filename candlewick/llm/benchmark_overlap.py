"""Benchmark passages inside training documents, found with a suffix automaton.

The normalised test items form one generalised suffix automaton over words.
Reading a document word by word, the automaton keeps the longest run of words
ending there that occurs in some item.  A run of ``window_words`` or more, or a
whole shorter item, marks the words it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.common import byte_texts, free_name, stored

# Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
PART_BYTES = 8 << 20


def item_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of test items, with what marks a contaminated word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window_words: int):
        self.window = window_words
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[tuple[int, ...], set[str]] = {}
        self.short_lengths: list[int] = []
        short = set()
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            last = 0
            for word in ids:
                last = self._extend(last, word)
            if 0 < len(ids) < window_words:
                short.add(len(ids))
            for i in range(max(1, len(ids) - window_words + 1) if ids else 0):
                self.windows.setdefault(tuple(ids[i : i + window_words]), set()).add(name)
        self.short_lengths = sorted(short)

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word``, cloned if it also stands for longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ``[start, end)`` word spans of ``words`` found in items, and those items."""
        ids = list(map(self.vocabulary.get, words))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        moves, link, length, window, shorter = self.next, self.link, self.length, self.window, self.short_lengths
        state = run = 0
        for i, word in enumerate(ids):
            if word is None:
                state = run = 0
                continue
            while state and word not in moves[state]:
                state = link[state]
                run = length[state]
            if word in moves[state]:
                state = moves[state][word]
                run += 1
            if run >= window or shorter and run >= shorter[0]:
                for size in (*shorter, window):
                    if size <= run and (names := self.windows.get(tuple(ids[i + 1 - size : i + 1]))):
                        found |= names
                        start = i + 1 - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, i + 1))
        return spans, found


def _items(rows: DataFrame) -> list[tuple[str, list[bytes]]]:
    return sorted((r["item"] or "", item_words(r["text"].encode())) for r in rows.collect())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            start, end = merged[-1][0], max(merged.pop()[1], end)
        merged.append((start, end))
    return merged


def overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with a struct ``overlap (n_words, spans, items)``: start and end words found, ids sorted as text.

    A null text has no words.  Items without words match nothing; repeated
    items count once per id, and a null id is the empty text.  Items are sent to
    every task in parts of about ``part_bytes`` of text; each further part reads the
    documents again and adds what it finds.  The struct is the last column, named
    ``overlap`` or, where that is taken, ``overlap_``.
    """
    text_at, width, context = docs.columns.index("text"), len(docs.columns), docs.sparkSession.sparkContext
    added = free_name(docs, "overlap")
    types = [pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.string())]
    kind = T._parse_datatype_string("n_words long, spans array<array<int>>, items array<string>")
    schema = T.StructType([*docs.schema.fields, T.StructField(added, kind)])

    def add_part(found: DataFrame, items: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(items.value, window_words)
            for batch in batches:
                earlier = batch.column(width).to_pylist() if batch.num_columns > width else [None] * len(batch)
                counts, spans, names = [], [], []
                for text, known in zip(byte_texts(batch.column(text_at)), earlier):
                    words = item_words(text)
                    here, of = automaton.match(words)
                    counts.append(len(words))
                    spans.append(merge_spans([*here, *map(tuple, known["spans"])]) if known else here)
                    names.append(sorted(of.union(known["items"]) if known else of))
                overlap = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip((counts, spans, names), types)], ["n_words", "spans", "items"])
                yield pa.RecordBatch.from_arrays([*batch.columns[:width], overlap], names=[*batch.schema.names[:width], added])

        return found.mapInArrow(run, schema)

    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    parts = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // part_bytes)
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    found = add_part(docs, context.broadcast(_items(rows.where(part == 0))))
    for i in range(1, parts):
        # Written in between, so that a task holds one automaton at a time.
        found = add_part(stored(found, "overlaps"), context.broadcast(_items(rows.where(part == i))))
    return found


def _hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def overlap_report(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """One row per document: words, words hit, items found with a digest of their ids, and the verdict."""
    return overlaps(docs.select("doc_id", "text"), benchmark, window_words).select(
        "doc_id",
        "overlap.n_words",
        _hit_words(F.col("overlap.spans")).alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
    )


def without_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; same columns.

    A document in which more than ``max_share`` of the words are hit goes as a
    whole.  Documents without a hit stay exactly as they are.  From the others
    each found run goes with the punctuation inside it, up to the next word.
    """
    found, width, text_at = overlaps(docs, benchmark, window_words), len(docs.columns), docs.columns.index("text")
    added = F.col(found.columns[-1])
    found = found.where(_hit_words(added["spans"]) <= added["n_words"] * max_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if any(spans := batch.column(width).field("spans").to_pylist()):
                texts = [t.as_py() if not s else cut_words(t.as_py(), s) for t, s in zip(batch.column(text_at), spans)]
                batch = batch.set_column(text_at, batch.schema.field(text_at), pa.array(texts, batch.column(text_at).type))
            yield batch.select(range(width))

    return found.mapInArrow(run, docs.schema)


def cut_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of the given ``[start, end)`` spans and the marks between them."""
    raw = text.encode()
    is_word = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32
    edge = np.diff(np.concatenate(([0], is_word.view(np.int8))))
    starts = np.append(np.nonzero(edge == 1)[0], len(raw))
    parts, at = [], 0
    for first, end in spans:
        parts.append(raw[at : starts[first]])
        at = int(starts[end])
    return b"".join([*parts, raw[at:]]).decode()
