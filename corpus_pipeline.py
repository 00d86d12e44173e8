"""From raw documents to a training mix: filter, remove copies and leaks, mask secrets, sample.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
``run`` writes what a stage returns to the shared checkpoint folder before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import benchmark_overlap, secret_scan, simhash_tiles, source_mixing, toxicity
from candlewick.llm.common import free_name, id_remainder, stored
from candlewick.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under 0.7."""
    scored = toxicity.score_toxicity(docs, read_table(spark, folder, "labels"), id_remainder("doc_id", 3) != 1)
    return scored.where(F.col(scored.columns[-1])["predicted"] == 0).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    An id stands for one document: of rows that repeat it one stays, even if their
    texts differ.  Rows without an id belong to no group; of equal texts among them
    one stays.
    """
    first, place = free_name(docs, "first"), free_name(docs, "place")
    firsts = simhash_tiles.near_duplicates(docs).where("doc_id <=> component_id OR doc_id IS NULL").select(F.col("doc_id").alias(first)).distinct()
    kept = docs.join(firsts, F.col("doc_id").eqNullSafe(F.col(first)), "left_semi")
    print_ = F.xxhash64("text")
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), print_)).orderBy(print_)
    return kept.withColumn(place, F.row_number().over(same)).where(F.col(place) == 1).select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark text go."""
    return _sized(benchmark_overlap.without_overlaps(docs, read_table(spark, folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts covered."""
    return _sized(secret_scan.without_secrets(docs))


def sample_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sampled documents with their topic, tokens, mixing weight and probability; a taken name gets an underscore."""
    mixed = source_mixing.mix(docs)
    mix = F.col(mixed.columns[-1])
    return mixed.where(mix["sampled"]).select(*docs.columns, *[mix[name].alias(free_name(docs, name)) for name in ("topic", "tokens", "weight", "probability")])


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("source mix", sample_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
