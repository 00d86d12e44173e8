"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import (
    benchmark_overlap,
    disclosure_control,
    embedding_whitening,
    hidden_markov,
    quality_rules,
    repeated_passages,
    secret_scan,
    shallot_clusters,
    simhash_tiles,
    source_mixing,
    toxicity,
)
from candlewick.llm.common import id_remainder
from candlewick.sources.tables import read_table


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a hidden Markov model; a tenth of the ids is held out of training."""
    return hidden_markov.score_texts(read_table(spark, folder, "documents"), id_remainder("doc_id", 10) == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its mixing weight and whether the sample holds it."""
    return source_mixing.mix(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).select("doc_id", "mix.*")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it is in."""
    return simhash_tiles.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the ids are held out of training."""
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"), id_remainder("doc_id", 3) != 1)
    return scored.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "toxicity.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind that."""
    return quality_rules.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 400 bytes that occur elsewhere leaves of each document."""
    return repeated_passages.repeat_report(read_table(spark, folder, "documents"))


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten words in a row, or a whole shorter item, of the benchmark."""
    return benchmark_overlap.overlap_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    return embedding_whitening.whiten(read_table(spark, folder, "embeddings"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after five exact rounds of k-means with forty centroids."""
    return shallot_clusters.cluster(read_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, or words that give it away."""
    return disclosure_control.personal_data_report(read_table(spark, folder, "documents"))
