"""The quality classifier: known splits, odd texts and accuracy on documents it hasn't seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mercadito.llm.quality import N_STATISTICS, fit_trees, score_quality, statistics, train
from mercadito.llm.queries import document_quality


def test_trees_learn_an_interaction() -> None:
    x = np.random.default_rng(3).random((4000, 5))
    y = ((x[:, 1] > 0.3) ^ (x[:, 4] > 0.6)).astype(float)
    found = fit_trees(x[:2000], y[:2000]).score(x[2000:])
    assert ((found >= 0.5) == y[2000:]).mean() > 0.97


def test_one_class_and_no_rows_give_the_share() -> None:
    assert fit_trees(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert (fit_trees(np.zeros((9, 3)), np.ones(9)).score(np.zeros((2, 3))) > 0.9).all()


def test_odd_texts_have_scores(spark: SparkSession) -> None:
    texts = [None, "", " ", "\n\n", "a" * 2_000_000, "word " * 100_000, "ñ\0"]
    assert np.isfinite(statistics(texts)).all() and statistics(texts).shape == (7, N_STATISTICS)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    none = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    rows = score_quality(docs, train(docs, none)).collect()
    assert {r.score for r in rows} == {0.5}


def test_held_out_accuracy(spark: SparkSession, medium_dir: str) -> None:
    scored = document_quality(spark, medium_dir)
    assert scored.count() == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int"))
    assert right.groupBy().avg().first()[0] > 0.95
