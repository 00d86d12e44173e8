"""Web captures judged by the URL lists that held when they were fetched.

List changes are dated.  Each pattern's changes become intervals in which it is
listed, and every capture is joined to the intervals around its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import free_name

HOST = r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
FOLDER = r"^(?:[a-z][a-z0-9+.\-]*:)?//[^/?#]*/([^/?#]+)"
BUCKET_SECONDS = 30 * 24 * 3600
MARKS = 1 << 20
SHARES = 8  # a listed host with a large part of all captures is dealt to so many tasks a month


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and each parent domain, alone and with the first path part."""
    lower = F.lower(F.trim(url))
    host = F.split(F.regexp_extract(lower, HOST, 1), r"\.")
    domains = F.transform(host, lambda _, i: F.array_join(F.slice(host, i + 1, F.size(host)), "."))
    folder = F.regexp_extract(lower, FOLDER, 1)
    inside = F.when(folder != "", F.transform(domains, lambda d: F.concat(d, F.lit("/"), folder))).otherwise(F.array().cast("array<string>"))
    return F.coalesce(F.filter(F.array_distinct(F.concat(domains, inside)), lambda p: ~p.startswith("/") & (p != "")), F.array().cast("array<string>"))


def listed_intervals(changes: DataFrame) -> DataFrame:
    """``changes (pattern, action, changed_at)`` to ``(pattern, since, until)``; ``until`` is exclusive, null while listed.

    ``action`` is ``add`` or ``remove``.  At equal times a removal wins.
    Repeated additions extend nothing, and rows with nulls are ignored.
    """
    known = changes.where("pattern IS NOT NULL AND changed_at IS NOT NULL AND action IN ('add', 'remove')")
    states = known.groupBy(F.lower("pattern").alias("pattern"), "changed_at").agg(F.min(F.col("action") == "add").alias("listed"))
    history = Window.partitionBy("pattern").orderBy("changed_at")
    turns = states.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed <> before")
    return turns.withColumn("until", F.lead("changed_at").over(history)).where("listed").select("pattern", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with a last column of the patterns listed at ``fetched_at``, sorted; empty if the URL was allowed.

    Only patterns that may be on a list leave a capture's task.  Intervals and
    captures meet by pattern, month and a share of the URLs, so neither a long history
    nor a host with many captures becomes one task.
    Captures without URL or fetch time match nothing.  Repeated rows stay.
    """
    bucket = lambda time: F.floor(F.unix_timestamp(time) / BUCKET_SECONDS)
    row, added = free_name(captures, "capture_row"), free_name(captures, "listed")
    # The same URL and time get the same answer, so repeats are looked up once.
    asked = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    span = captures.agg(F.max("fetched_at").alias("last")).first()["last"]
    last = F.lit(span).cast("timestamp")
    known = listed_intervals(changes).where(F.col("since") <= last)
    # Marks stand for patterns, so the set sent to every task has a fixed largest size; a chance hit finds no interval.
    mark = F.pmod(F.xxhash64("pattern"), F.lit(MARKS)).alias("mark")
    keys = asked.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern")).withColumn("mark", mark)
    keys = keys.join(F.broadcast(known.select(mark).distinct()), "mark", "left_semi")
    keys = keys.select("url", "fetched_at", "pattern", bucket(F.col("fetched_at")).alias("month"), F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SHARES)).alias("share"))
    months = F.explode(F.sequence(bucket(F.col("since")), bucket(F.least(F.coalesce("until", last), last)))).alias("month")
    dealt = known.select("*", months).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<bigint>")))
    hits = keys.join(dealt, ["pattern", "month", "share"]).where("fetched_at >= since AND (until IS NULL OR fetched_at < until)")
    found = hits.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("pattern")).alias(row)).withColumnsRenamed({"url": "_url", "fetched_at": "_at"})
    joined = captures.join(found, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
    return joined.select(*[captures[c] for c in captures.columns], F.coalesce(F.col(row), F.array().cast("array<string>")).alias(added))
