"""Find damaged records of web archives by comparing hash trees of two replicas.

Every record is a leaf, hashed with its place in its file.  Nodes above cover
fixed ranges of file offsets, each sixteen times as wide as those below, up to
the root of the file.  Comparing starts at the roots and goes down only where
hashes differ, so two sound replicas exchange one row for each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import stored

RANGE_BYTES = 1 << 20
FANOUT = 16
LEVELS = 4  # levels of offset ranges between records and roots
LANES = range(0, 64, 8)


def warc_records(captures: DataFrame, files: Column) -> DataFrame:
    """``captures (url, payload)`` laid out as WARC response records: ``(file, offset, record binary)``.

    Records of a file follow each other by URL; ``files`` names the file of a
    row and should keep files to a gigabyte or so.
    """
    body = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    rows = captures.select(files.alias("file"), F.coalesce("url", F.lit("")).alias("url"), F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))
    sized = rows.select("*", F.octet_length("record").cast("long").alias("size"), F.xxhash64("record").alias("h"))
    before = Window.partitionBy("file").orderBy("url", "h").rowsBetween(Window.unboundedPreceding, -1)
    return sized.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), "record")


def _combined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One node for each key: a hash over the number of children and the sums of their hash lanes.

    Sums don't depend on order and add up in parts before the shuffle; the
    order of records counts because each leaf hashes its own offset.
    """
    lanes = [F.sum(F.conv(F.substring("digest", i + 1, 8), 16, 10).cast("long")).alias(f"s{i}") for i in LANES]
    sums = rows.groupBy(*keys).agg(F.count("*").alias("n"), *lanes)
    return sums.select(*keys, F.sha2(F.concat_ws(":", "n", *[f"s{i}" for i in LANES]), 256).alias("digest"))


def hash_tree(records: DataFrame) -> DataFrame:
    """``records (file, offset, record)`` to nodes ``(level, file, slot, digest)``, written once.

    Level 0 holds records by offset, the highest level file roots.  A null
    record is hashed as empty; records at one offset share a leaf.
    """
    leaf = F.sha2(F.concat(F.coalesce("offset", F.lit(-1)).cast("string").cast("binary"), F.lit(b":"), F.coalesce(F.col("record").cast("binary"), F.lit(b""))), 256)
    nodes = stored(_combined(records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).alias("slot"), leaf.alias("digest")), ["file", "slot"]), "leaves")
    tree = nodes.select(F.lit(0).alias("level"), "file", "slot", "digest")
    for level in range(1, LEVELS + 2):
        nodes = _combined(nodes.withColumn("slot", parent_slot(F.col("slot"), level)), ["file", "slot"])
        tree = tree.union(nodes.select(F.lit(level).alias("level"), "file", "slot", "digest"))
    return stored(tree, "hash-tree")


def parent_slot(slot: Column, level: int) -> Column:
    """The range of ``level`` that holds a node of the level below."""
    if level > LEVELS:
        return F.lit(0).cast("long")
    return F.floor(slot / (RANGE_BYTES if level == 1 else FANOUT)).cast("long")


def damaged(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records on which two trees disagree: ``(file, offset, state)``.

    ``state`` is ``changed``, or ``missing`` from the right or the left replica.
    """
    suspects = None
    for level in range(LEVELS + 1, -1, -1):
        sides = []
        for name, tree in (("l", left), ("r", right)):
            nodes = tree.where(F.col("level") == level).select("file", "slot", F.col("digest").alias(name))
            if suspects is not None:
                nodes = nodes.withColumn("parent", parent_slot(F.col("slot"), level + 1)).join(suspects, ["file", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        apart = sides[0].join(sides[1], ["file", "slot"], "full").where("NOT l <=> r")
        suspects = stored(apart.select("file", F.col("slot").alias("parent")), "suspects") if level else None
    state = F.when(F.col("r").isNull(), "missing right").when(F.col("l").isNull(), "missing left").otherwise("changed")
    return apart.select("file", F.col("slot").alias("offset"), state.alias("state"))
