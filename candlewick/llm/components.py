"""Connected components of a link table, as rounds of grouped minima and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _hook_larger(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them (links go from large to small)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``links (a, b)`` of long node ids to ``(node, root)`` for every node that is not its own root.

    The root is the smallest id of the component.  Alternating the two hooking
    steps shrinks every component to a star in a logarithmic number of rounds.
    Each round is written to the shared folder, and only two numbers come back
    to the driver.  Self links and nulls are ignored; no links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    state = _state(links)
    while state[0]:
        links = stored(_hook_smaller(_hook_larger(links)), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
