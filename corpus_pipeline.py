"""From crawled documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder with the
other tables. It returns documents with the same columns; the last one returns packed pieces.
Between stages the documents are written to the session's shared folder, so a stage never
runs the ones before it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadito.llm.decontamination import passage_rows
from mercadito.llm.encoding import tokenizer_path
from mercadito.llm.packing import pack, token_pieces
from mercadito.llm.pseudonyms import without_private
from mercadito.llm.quality import quality_score, train
from mercadito.llm.queries import held_out, pseudonym_key
from mercadito.llm.similar_sets import similar_rows
from mercadito.llm.tables import may_match, stored, table, text_hash
from mercadito.session import configure


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents that are not among ``rows`` (doc_id, text_hash). Only those that may be are moved for the join.

    Another text under the same doc_id is another document.
    """
    near = may_match(docs, rows)
    same = near["doc_id"].eqNullSafe(rows["doc_id"]) & (text_hash(near) == rows["text_hash"])
    return may_match(docs, rows, "left_anti").unionAll(near.join(rows, same, "left_anti"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier scores 0.5 or more. Null and empty texts score like any other."""
    configure(spark)
    trees = train(docs, table(spark, folder, "labels").where(~held_out()))
    return docs.where(quality_score(F.col("text"), trees) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least doc_id of each class of near duplicates, and all others.

    Rows that repeat a doc_id with the same text are one document. Documents without a doc_id stay.
    """
    configure(spark)
    classes = stored(similar_rows(docs, similarity=0.8, n=5), "classes")
    kept = without(docs, classes.where("doc_id > class_id").select("doc_id", "text_hash").distinct())
    repeated = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage. Null and empty texts hold none; repeated rows are judged alike.

    Items of fewer than 12 characters are words that any text may hold, so they condemn no document.
    """
    configure(spark)
    items = table(spark, folder, "benchmark").where(F.length("text") >= 12)
    found = passage_rows(docs, items, share=0.05)
    leaking = stored(found.select("doc_id", "text_hash").distinct(), "leaking")
    return without(docs, leaking)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and ``n_chars`` counted anew. Null texts stay null."""
    configure(spark)
    docs = docs.withColumn("text", without_private(F.col("text"), pseudonym_key(spark)).getField("text"))
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048, with a checksum of each piece's ids."""
    configure(spark)
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, longest=2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_contaminated),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
