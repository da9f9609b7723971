"""The stages on test tables and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_contaminated, keep_one_of_each, run


def test_whole_pipeline(spark: SparkSession, small_dir: str) -> None:
    packed = run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_two_texts_under_one_id(spark: SparkSession, small_dir: str) -> None:
    # Made-up texts; only the copy and the document with the benchmark passage may go.
    first, other = "a b c d e f g h i j k l m n o p q r s t", "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, first), (2, first + " u"), (2, other)], "doc_id int, text string")
    assert sorted(tuple(r) for r in keep_one_of_each(spark, docs, small_dir).collect()) == [(1, first), (2, other)]
    passage = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 50").first().text
    docs = spark.createDataFrame([(1, first), (2, passage), (2, other), (None, passage)], "doc_id int, text string")
    assert sorted(tuple(r) for r in drop_contaminated(spark, docs, small_dir).collect()) == [(1, first), (2, other)]


@pytest.mark.parametrize("name, stage", STAGES)
def test_odd_rows(spark: SparkSession, small_dir: str, name: str, stage) -> None:
    # Made-up rows: nulls, repeats, a long text, and columns named like the operators' own.
    fine = "A quiet river runs past the old mill, and the miller waves to every boat that goes by in the evening."
    rows = [(1, fine, None), (1, fine, None), (2, None, "a"), (3, "", "b"), (None, "lost id " + fine, None), (4, fine + " Card 4111111111111111.", "c")]
    rows += [(5, "one two three four five " * 20_000, "d")]
    docs = spark.createDataFrame([(*r, 1.0, "x", 7) for r in rows], "doc_id bigint, text string, lang string, score double, private string, n_chars int")
    for table in (docs, docs.where("false")):
        out = stage(spark, table, small_dir)
        found = out.collect()
        if stage is not STAGES[-1][1]:
            assert out.columns == docs.columns and {r.score for r in found} <= {1.0} and {r.private for r in found} <= {"x"}
        if "duplicates" in name and found:
            assert sorted(r.doc_id or 0 for r in found) == [0, 1, 2, 3, 5]  # 4 is 1 with three more words
        if "private" in name and found:
            assert len(found) == 7 and not any("4111111111111111" in (r.text or "") for r in found)
