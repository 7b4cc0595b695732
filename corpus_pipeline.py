"""Prepare a corpus for training: the stages in order, each over all documents that the one before kept.

``run(spark, base_dir)`` applies them to the folder's ``documents``.  Every stage but
the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import contamination, language, repeated_bytes, simhash, unigram
from storepulse.llm.sieve import sifted
from storepulse.llm.texts import read_table, stored
from storepulse.session import shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: those without a letter.

    Profiles are learned from the labelled ones.  A text with letters stays even if
    its language cannot be told, as when no document has a label.
    """
    found = language.predict_language(docs, language.learn_profiles(docs))
    return found.where("has_letters").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest doc_id, or one without a doc_id if none has any.

    A hash of the whole row, nulls included, says which row it is, so that repeated rows count as one.
    """
    key = F.xxhash64(*[part for c in docs.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key"))
    groups = simhash.near_duplicate_groups(docs.select(order.alias("doc_id"), "text")).select("doc_id.key", F.col("component_id.key").alias("kept"))
    dropped = groups.where("key <> kept").select("key").distinct()
    repeated = groups.where("key = kept").groupBy("key").count().where("count > 1").select("key")
    touched = stored(dropped.withColumn("goes", F.lit(True)).unionByName(repeated.withColumn("goes", F.lit(False))))
    # Only rows that may go are shuffled.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    found, untouched = sifted(rows, "key", touched)
    once = found.join(touched.where("goes"), "key", "left_anti").dropDuplicates(["key"])
    return once.select("row").unionByName(untouched.select("row")).select("row.*")


def without_repeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take strings of 200 bytes that occur again anywhere out of the texts.  A character that is cut in two becomes U+FFFD.

    Rows without a doc_id are treated like any others: a hash of their text stands for it.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    named = docs.select(row, F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text")
    found = repeated_bytes.remove_repeated_bytes(named, keep=["row"])
    text = F.when(F.size("spans") == 0, F.col("row.row.text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    return found.select("row.row", text.alias("text")).select(*[_column(c) for c in docs.columns])


def _column(name: str):
    """A document's column after its text was cut."""
    own = F.col(f"row.`{name}`")
    return {"text": F.col("text"), "n_chars": F.length("text").cast("long")}.get(name, own).alias(name)


def uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = contamination.find_passages(docs, read_table(spark, base_dir, "benchmark"))
    return found.where(~contamination.contaminated()).select("row.*")


def as_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's id, the ids of its pieces, and whether decoding them gives its text back."""
    vocabulary = unigram.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = unigram.encode(docs, vocabulary, ["doc_id"], read_back=True)
    return tokens.select("row.doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "exact")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated text", without_repeated_text),
    ("benchmark passages", uncontaminated),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens of the folder's documents after all stages; each stage's table is written to the shared folder."""
    docs, folder = read_table(spark, base_dir, "documents"), shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
