"""Byte ranges that repeat across a corpus, found by ranking growing prefixes.

Every position that starts a full ``length`` of bytes asks whether the same
bytes start anywhere else.  Sorting all positions by doubled prefixes would move
several times the corpus in each round, so positions are ranked in runs:

1. Each position is tied to an anchor inside its window, chosen by the window's
   bytes alone.  Equal windows therefore sit at equal distances from equal
   anchors, and runs of neighbouring positions cut at fixed distances line up.
2. All positions of a run share a prefix.  Spark ranks runs by that prefix; a
   run whose prefix is unique can't repeat and leaves.  If the whole span of
   the run repeats, all its positions do, and it is settled.
3. What is left is cut into shorter runs, which share a longer prefix, and
   ranked again, until runs are single positions and prefixes have full length.

Each round moves counts and short keys of runs, never text of unique passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import byte_texts, stored

GRAM_BYTES = 32
RUN_WIDTHS = (128, 16, 1)
CHUNK_STARTS = 1 << 18  # positions per numpy pass; positions in a chunk fit POSITION_BITS
POSITION_BITS = np.uint64((1 << 20) - 1)
BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
RUN_SCHEMA = "doc long, anchor long, near int, far int, prefix long, span long"
MARKS = 1 << 20
NO_ID = -(2**63)


def anchor_runs(chunk: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a chunk and, for each, the nearest and farthest position before it that it serves.

    The anchor of a position is the leftmost smallest hash of 32 bytes within
    the ``length`` bytes that start there.
    """
    data, size = np.frombuffer(chunk, np.uint8), 1
    grams = BYTE_CODES[data]
    while size < GRAM_BYTES:
        grams = grams[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + grams[size:]
        size *= 2
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least = (grams & ~POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    window, starts, size = length - GRAM_BYTES + 1, len(data) - length + 1, 1
    while size * 2 <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:starts], least[window - size : window - size + starts])
    anchor = (least & POSITION_BITS).astype(np.int64)
    first = np.concatenate(([0], np.nonzero(np.diff(anchor))[0] + 1))
    last = np.append(first[1:], starts) - 1
    return anchor[first], anchor[first] - last, anchor[first] - first


def _ranked_runs(text: memoryview, base: int, runs: Iterator[tuple[int, int, int]], width: int, length: int) -> Iterator[tuple[int, ...]]:
    """Cut runs at multiples of ``width`` and hash the shared prefix and the whole span of each piece."""
    for anchor, near, far in runs:
        for cell in range(near - near % width, far + 1, width):
            lo, hi = max(near, cell), min(far, cell + width - 1)
            prefix = xxhash.xxh3_64_intdigest(text[anchor - cell : anchor - cell - width + 1 + length], cell)
            span = xxhash.xxh3_64_intdigest(text[anchor - hi : anchor - lo + length], lo * length + hi + 1)
            yield base + anchor, lo, hi, prefix, span


def _run_batch(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
    doc, anchor, near, far, prefix, span = zip(*rows)
    keys = [pa.array(np.array(k, np.uint64).view(np.int64)) for k in (prefix, span)]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(anchor, pa.int64()), pa.array(near, pa.int32()), pa.array(far, pa.int32()), *keys],
        names=["doc", "anchor", "near", "far", "prefix", "span"],
    )


def _flushed(rows: Iterator[tuple[int, ...]], most: int = 100_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, ...]] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield _run_batch(held)
            held = []
    if held:
        yield _run_batch(held)


def _first_runs(texts: DataFrame, length: int) -> DataFrame:
    """The widest runs of every document that is long enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                for base in range(0, len(text) - length + 1, CHUNK_STARTS):
                    chunk = text[base : base + CHUNK_STARTS + length - 1]
                    runs = zip(*(x.tolist() for x in anchor_runs(chunk, length)))
                    for row in _ranked_runs(memoryview(chunk), base, runs, RUN_WIDTHS[0], length):
                        yield doc, *row

    return texts.select("doc", "text").mapInArrow(lambda batches: _flushed(rows(batches)), RUN_SCHEMA)


def _marked(texts: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` split into rows that may be in ``docs`` and rows that are not.

    Ids are hashed to ``MARKS`` values, so the set sent to every task has a
    fixed largest size.  A chance hit only sends a text to a join it didn't need.
    """
    mark = F.pmod(F.xxhash64("doc"), F.lit(MARKS)).alias("mark")
    marks = F.broadcast(docs.select(mark).distinct())
    texts = texts.withColumn("mark", mark)
    return texts.join(marks, "mark", "left_semi").drop("mark"), texts.join(marks, "mark", "left_anti").drop("mark")


def _next_runs(texts: DataFrame, open_runs: DataFrame, width: int, length: int) -> DataFrame:
    """Unsettled runs cut to ``width`` positions and hashed again from their documents."""
    wanted = open_runs.groupBy("doc").agg(F.collect_list(F.struct("anchor", "near", "far")).alias("runs"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        for batch in batches:
            for doc, text, runs in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), batch.column(2)):
                todo = ((r["anchor"], r["near"], r["far"]) for r in runs.as_py())
                for row in _ranked_runs(memoryview(text), 0, todo, width, length):
                    yield doc, *row

    found = _marked(texts, wanted)[0].join(wanted, "doc").select("doc", "text", "runs")
    return found.mapInArrow(lambda batches: _flushed(rows(batches)), RUN_SCHEMA)


def _repeated(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose whole span occurs again, and the runs to look at more closely.

    The latter are one run for each different span around a shared prefix:
    equal spans answer alike, but one of them must stay to meet the others.
    """
    prefixes = runs.groupBy("prefix").count().where("count > 1").select("prefix")
    alike = stored(runs.join(prefixes, "prefix", "left_semi"), "alike")
    spans = stored(alike.groupBy("prefix", "span").agg(F.count("*").alias("n"), F.min(F.struct("doc", "anchor", "near", "far")).alias("one")), "spans")
    mixed = spans.groupBy("prefix").count().where("count > 1").select("prefix")
    return alike.join(spans.where("n > 1").select("prefix", "span"), ["prefix", "span"], "left_semi"), spans.join(mixed, "prefix", "left_semi").select("one.*")


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc, ranges)``: byte ranges ``[start, end)`` of each document covered by repeated strings.

    Ranges may touch or overlap; documents without any are left out.  ``doc``
    is the id, with the smallest long for null.
    """
    if length < 2 * RUN_WIDTHS[0] + GRAM_BYTES:
        raise ValueError(f"length must be at least {2 * RUN_WIDTHS[0] + GRAM_BYTES} bytes")
    texts = _texts(docs)
    runs = stored(_first_runs(texts, length), "runs")
    found = []
    for width in (*RUN_WIDTHS[1:], 0):
        settled, unsettled = _repeated(runs)
        found.append(settled.select("doc", (F.col("anchor") - F.col("far")).alias("start"), (F.col("anchor") - F.col("near") + length).alias("end")))
        if width:
            runs = stored(_next_runs(texts, unsettled, width, length), "runs")
    ranges = found[0]
    for more in found[1:]:
        ranges = ranges.union(more)
    return ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def without(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the given ranges, and the number of separate runs removed."""
    parts, at, removed = [], 0, 0
    end = -1
    for start, stop in sorted(ranges):
        if start > end:
            parts.append(text[at:start])
            removed += 1
        at = end = max(end, stop)
    return b"".join([*parts, text[at:]]), removed


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_spans)`` for every row of ``docs``.

    ``kept`` holds the bytes left after removing each byte that some repeated
    string of ``length`` bytes covers; a cut may fall inside a character.
    Nulls and texts shorter than ``length`` stay whole (a null is empty).  Exact
    repeats of a long row remove each other.  Rows that share an id, or have
    none, share the ranges found in any of them.
    """
    texts = _texts(docs)
    ranges = stored(repeated_ranges(docs, length), "ranges")
    hit, clean = _marked(texts, ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, found in zip(byte_texts(batch.column(1)), batch.column(2)):
                left, n = without(text, [(r["start"], r["end"]) for r in found.as_py() or ()])
                kept.append(left)
                spans.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), batch.column(3), pa.array(spans, pa.int64())], names=["doc_id", "kept", "n_bytes", "n_spans"])

    size = F.octet_length("text").cast("long").alias("n_bytes")
    cut = hit.join(ranges, "doc", "left").select(F.col("doc_id").cast("long"), "text", "ranges", size)
    return cut.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_spans long").union(
        clean.select("doc_id", F.col("text").cast("binary"), size, F.lit(0).cast("long"))
    )


def repeat_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: size, bytes removed, separate spans removed, and a digest of what is left."""
    kept = without_repeats(docs, length)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
