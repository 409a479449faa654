"""Accuracy of the classifiers on labelled documents kept from training."""

import os

import pytest

from ratioflow.llm import jobs
from ratioflow.llm.quality import score_quality, train_quality
from ratioflow.llm.toxicity import score_toxicity, train_toxicity


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.98), (jobs.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").where(f"{label} is not null").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least


@pytest.mark.parametrize("size, least", [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_toxic_documents_are_found(spark, size, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted for r in rows) / len(rows) >= least


def test_a_word_that_only_a_few_toxic_texts_hold_counts(spark):
    # Invented texts: every tenth is labelled toxic and holds a made-up insult.
    words = ["river", "stone", "garden", "window", "paper", "summer", "bread"]
    rows = [(i, f"{words[i % 7]} {words[i // 7 % 7]} {'zorgblat ' if i % 10 == 0 else ''}{words[i % 5]}", int(i % 10 == 0))
            for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs, docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "paper zorgblat stone"), (2, "paper stone")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in score_toxicity(new, model).collect()} == {1: 1, 2: 0}


def test_texts_without_words_and_tables_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "word " * 50, 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 1), (9, 0), (1, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert scores[1] == scores[2] == 1.0 and scores[3] > 0.5
    assert {r.score for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}
    model = train_toxicity(docs, labels.withColumnRenamed("quality", "toxic").limit(0))
    assert score_toxicity(docs, model).where("score > 0.001 or predicted = 1").count() == 0
