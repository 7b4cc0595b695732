"""Jobs over a folder of corpus tables: ``f(spark, base_dir)`` returns one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import archive, contamination, language, main_text, periodic, repeated_bytes, repeated_words, simhash, unigram, url_filter
from storepulse.llm.texts import read_table


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = contamination.find_passages(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"]
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item"]), lambda i: i.isNotNull())))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
        "spans",
    )


def document_tokens(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Every document as ids of the tokenizer's pieces, and whether decoding them gives its text back."""
    vocabulary = unigram.Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    digest = docs.withColumn("digest", F.xxhash64("text"))
    tokens = unigram.encode(digest, vocabulary, ["doc_id", "digest"]).select("row.*", "token_ids")
    return unigram.decode(tokens, vocabulary).select(
        "row.doc_id",
        F.coalesce(F.size("row.token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "row.token_ids",
        (F.col("row.digest") == F.xxhash64("text")).alias("exact"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(read_table(spark, base_dir, "pages"), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, predicted by profiles of the documents outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = language.fold("doc_id") == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.predict_language(docs.withColumn("held_out", held_out), profiles, ["doc_id", "held_out"])
    return found.select("row.*", "lang_pred", "score")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _removed() -> tuple[Column, Column]:
    """How many units were removed, and a digest of what is kept."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")


def corpus_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur again anywhere."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    found = repeated_bytes.remove_repeated_bytes(docs, keep=["doc_id", "n_bytes"])
    removed, digest = _removed()
    return found.select("row.*", removed, F.size("spans").cast("long").alias("n_spans"), digest)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier document has."""
    found = repeated_words.remove_repeated_passages(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    removed, digest = _removed()
    kept = F.when(F.octet_length("kept") == 0, 0).otherwise(F.octet_length("kept") - F.octet_length(F.translate(F.col("kept").cast("string"), " ", "")) + 1)
    return found.select("row.doc_id", (removed + kept).cast("long").alias("n_words"), removed, digest)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which rule."""
    found = url_filter.judge_urls(read_table(spark, base_dir, "pages"), keep=["page_id"])
    return found.select("row.page_id", "host", "path", "rule", "verdict")


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the longest one, and digests of all runs and of the words kept."""
    found = periodic.collapse_runs(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the archives of all pages hold for each page, read back from the archives."""
    packages = archive.write_packages(read_table(spark, base_dir, "pages"))
    found = archive.read_packages(packages, payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
