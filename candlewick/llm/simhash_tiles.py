"""Near-duplicate documents by SimHash fingerprints compared exactly, tile by tile.

A fingerprint is the bitwise majority of the hashes of all word shingles of a
text.  Two texts link when their fingerprints differ in at most ``max_bits``
bits, and linked texts form groups.

Every pair within the radius is found.  The 64 bits are cut into
``max_bits + 2`` blocks, so such a pair agrees in at least two whole blocks;
fingerprints are dealt out by each pair of blocks.  What meets there is
compared in tiles by exclusive-or and bit counts.  A bucket larger than a tile
is dealt out again by bit count and hash, and only tile pairs whose bit counts
lie within the radius are ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import byte_texts, stored
from candlewick.llm.components import component_roots

HASH_SEED = 42
SHINGLE_BLOCK = 1 << 15


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of one text as an unsigned 64-bit number; a text without words has 0.

    A-Z are lower-cased, words end at ASCII blanks, and repeated shingles count
    each time.  A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), SHINGLE_BLOCK):
        part = shingles[start : start + SHINGLE_BLOCK]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(HASH_SEED)), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; ``bits`` holds the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([text_fingerprint(t, shingle_words) for t in byte_texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _block_masks(max_bits: int) -> list[int]:
    """Signed masks covering each pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [sum(1 << i for i in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of the positions ``a[i]`` and ``b[i]``; a class is named by its first position."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, flat := label[label]):
            label = flat


def tile_classes(tile: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """The position of the first member of each row's class, comparing rows of equal ``tile`` only.

    Rows are sorted by tile and then by bit count.  All rows are compared with
    the row ``step`` places further at once; a row leaves as soon as the bit
    counts have drifted apart by more than the radius, as they only grow.
    """
    label, weight = np.arange(len(bits)), np.bitwise_count(bits).astype(np.int64)
    row, step = np.arange(len(bits)), 1
    while len(row := row[row + step < len(bits)]):
        near = (tile[row] == tile[row + step]) & (weight[row + step] - weight[row] <= max_bits)
        row = row[near]
        linked = row[np.bitwise_count(bits[row] ^ bits[row + step]) <= max_bits]
        if len(linked):
            label = _joined(label, linked, linked + step)
        step += 1
    return label


def fingerprint_links(classes: DataFrame, max_bits: int, tile_rows: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``classes (bits, node)`` that span every group within the radius.

    A tile returns one link for each row that isn't the first of its class,
    never all pairs, so a large group of near copies costs as many links as it
    has fingerprints.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("bits").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(_block_masks(max_bits))]))
    dealt = classes.select("bits", "node", F.bit_count("bits").alias("w"), keys.alias("at")).select("bits", "node", "w", "at.t", "at.k")
    # Of each bucket with more rows than a tile: how many tiles every bit count is cut into.
    full = (
        dealt.groupBy("t", "k", "w").count()
        .groupBy("t", "k").agg(F.sum("count").alias("n"), F.collect_list(F.struct("w", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))).alias("cut"))
        .where(F.col("n") > tile_rows).drop("n")
    )
    own = F.struct("w", F.pmod(F.xxhash64("bits"), F.element_at(F.map_from_entries("cut"), F.col("w"))).cast("int").alias("i"))
    beside = F.flatten(F.transform(F.filter("cut", lambda c: F.abs(c["w"] - F.col("w")) <= max_bits), lambda c: F.transform(F.sequence(F.lit(0), c["tiles"] - 1), lambda i: F.struct(c["w"].alias("w"), i.alias("i")))))
    pairs = F.transform("beside", lambda o: F.struct(F.least("own", o).alias("x"), F.greatest("own", o).alias("y")))
    tiled = (
        dealt.join(full, ["t", "k"], "left")
        .withColumn("own", F.when(F.col("cut").isNotNull(), own))
        .withColumn("beside", F.when(F.col("cut").isNotNull(), beside))
        .select("bits", "node", "w", "t", "k", F.explode_outer(pairs).alias("pair"))
        .select(F.xxhash64("t", "k", "pair").alias("tile"), "w", "bits", "node")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["tile", "bits", "node"], [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, batch.column(n).to_numpy()]) for h, n in zip(held, names)]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last tile may go on
            held = [x[last:] for x in rows]
            yield from _star_links(*(x[:last] for x in rows), max_bits)
        yield from _star_links(*held, max_bits)

    return tiled.repartition("tile").sortWithinPartitions("tile", "w").mapInArrow(run, "a long, b long")


def _star_links(tile: np.ndarray, bits: np.ndarray, node: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    first = tile_classes(tile, bits.view(np.uint64), max_bits)
    rest = np.nonzero(first != np.arange(len(first)))[0]
    if len(rest):
        yield pa.RecordBatch.from_arrays([pa.array(node[rest]), pa.array(node[first[rest]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, tile_rows: int = 1024) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row
    itself included.  Null and empty texts have fingerprint zero and link like
    any other.  Rows with a null id keep it and join no search; rows that
    repeat an id stay and share its component.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    known = classes.where("node IS NOT NULL")
    roots = component_roots(fingerprint_links(known, max_bits, tile_rows))
    placed = known.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(placed, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
