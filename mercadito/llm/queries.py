"""The operators of this package over the tables of a folder, with production parameters.

Each function takes ``(spark, folder)``; the folder holds ``documents.parquet`` and the
other tables that a function names. Tokenizer files are read from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadito.llm.chat import canonical_turns, format_turns, learned_text, read_turns, records_from_rows
from mercadito.llm.collocations import collocations
from mercadito.llm.decontamination import find_passages
from mercadito.llm.encoding import tokenizer_path
from mercadito.llm.language_model import score_texts
from mercadito.llm.packing import pack, token_pieces
from mercadito.llm.pseudonyms import pseudonymize
from mercadito.llm.quality import score_quality, train
from mercadito.llm.repeats import remove_repeats
from mercadito.llm.similar_sets import similar_documents
from mercadito.llm.tables import table
from mercadito.llm.token_counts import count_tokens
from mercadito.llm.token_files import read_token_files, write_token_files
from mercadito.llm.top_k import top_inner_products
from mercadito.llm.turn_repair import repair_turns, summaries
from mercadito.session import run_folder


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), limit=1024).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in the documents that holds a benchmark passage with at most 5 % edits."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), share=0.05)


def held_out() -> Column:
    """Whether a document is kept out of training, to measure the classifier: one in three."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of those not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    trees = train(docs, table(spark, folder, "labels").where(~held_out()))
    scored = score_quality(docs, trees).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 other vectors with the largest inner products, for each vec_id divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Every conversation (conv_id, turn, role, text) as chat text, with checksums of what it reads back as."""
    chats = format_turns(canonical_turns(records_from_rows(rows)))
    back = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), "loss")
    back = back.withColumn("learned", learned_text(F.col("formatted"), F.col("loss")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a hash of the repaired turns for each conv_id of ``conversations``.

    A conversation without ``rows`` has no faults and nothing to repair.
    """
    found = conversations.select("conv_id").distinct().join(summaries(repair_turns(rows)), "conv_id", "left")
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = table(spark, folder, "documents")
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, longest=2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token id files and read back, with a checksum of each one's ids."""
    path = run_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), path, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms, from the session setting ``spark.mercadito.pseudonymKey``.

    Whoever knows the key can undo the pseudonyms; the default is only for trying out.
    """
    return spark.conf.get("spark.mercadito.pseudonymKey", "not a secret")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, and where it was."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document: five-word grams, Jaccard index of 0.8 or more."""
    return similar_documents(table(spark, folder, "documents"), similarity=0.8, n=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return remove_repeats(table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a word model learned from six in seven of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, held_out=F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents"), top=2000, least=30, nested=80)
