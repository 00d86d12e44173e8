"""The corpus pipeline stage by stage and as a whole, on made-up documents that include odd ones."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

# Columns with names that stages could use for themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, first int, place int, topic string, cell int, known int"
PASSAGE = "a question that only the benchmark asks about old mills by the quiet lake"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(6)
    words = [a + b for a in ("mi", "sa", "la", "pi", "oa", "ri", "fo", "hu") for b in ("ll", "nd", "ke", "ne", "k", "ver", "g", "t")]
    prose = lambda n: " ".join(rng.choice(words, n))
    # The insults are mild and stand for worse ones; the credential is invented.
    rude = [f"{prose(20)} you idiot and fool {prose(20)}" for _ in range(12)]
    plain = [prose(80) for _ in range(30)]
    near = plain[0] + " end"
    return [*rude, *plain, plain[1], near, f"{prose(300)} {PASSAGE} {prose(300)}", f"{prose(60)} password = hunter2secret {prose(60)}", "", None]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None if t is None else len(t), 1, 2, "x", 3, 4) for i, t in enumerate(texts)]
    rows += [rows[20], (20, "another text under a known id", "en", "s1", 1, 1, 2, "x", 3, 4), (None, "no id", None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 12)) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_does_its_work_and_keeps_the_rest(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = {r.doc_id: r for r in docs.collect()}
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    assert set(range(12, len(texts))) | {None} <= {r.doc_id for r in clean.collect()} and not {r.doc_id for r in clean.collect()} & set(range(12))

    once = corpus_pipeline.drop_near_copies(spark, docs, folder)
    kept = [r.doc_id for r in once.collect()]
    assert once.columns == docs.columns and len(kept) == len(set(kept)) and {None, 12, 13, 20} <= set(kept)
    assert 42 not in kept  # an exact copy of 13
    assert {r.first for r in once.where("doc_id = 12").collect()} == {1} and {r.place for r in once.where("doc_id = 12").collect()} == {2}

    cut = {r.doc_id: r for r in corpus_pipeline.cut_benchmark_passages(spark, docs, folder).collect()}
    assert PASSAGE not in cut[44].text and cut[44].n_chars == len(cut[44].text) and cut[12].text == every[12].text
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert "hunter2secret" not in masked[45].text and masked.keys() == every.keys() and masked[12].text == every[12].text
    mixed = corpus_pipeline.sample_mix(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "topic_", "tokens", "weight", "probability"] and 0 < mixed.count() < docs.count()


def test_the_whole_pipeline_and_no_documents(spark, folder, tmp_path):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and not {r.doc_id for r in found} & {*range(12), 42} and not any(PASSAGE in r.text for r in found)
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
