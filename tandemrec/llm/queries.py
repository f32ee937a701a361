"""Queries of ``(spark, data_dir)`` that apply the text operators to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemrec.llm.collocations import best_collocations, collocations
from tandemrec.llm.decontamination import benchmark_hits
from tandemrec.llm.language import predict_languages
from tandemrec.llm.near_duplicates import near_duplicates
from tandemrec.llm.packing import pack_documents
from tandemrec.llm.quality import score_quality
from tandemrec.llm.repeated_text import without_repeats
from tandemrec.llm.secrets import KINDS, described, secret_spans
from tandemrec.llm.set_similarity import similar_sets
from tandemrec.llm.toxicity import score_toxicity
from tandemrec.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of four words, up to four differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by form, and where they stand."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", *[count(kind.name).alias(f"n_{kind.name}") for kind in KINDS],
                       F.sha2(described(known), 256).alias("base_sha256"), described("found").alias("spans"))


def held_out_ids(folds: int, fold: int) -> Column:
    """Whether a document is kept for testing: the checksum of its id falls into that fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(read_table(spark, data_dir, "documents"), labels, ~held_out_ids(4, 2))
    return scores.select("doc_id", held_out_ids(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents that name theirs."""
    found = predict_languages(read_table(spark, data_dir, "documents"), ~held_out_ids(3, 1))
    return found.select("doc_id", held_out_ids(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels, ~held_out_ids(5, 0))
    return scores.select("doc_id", held_out_ids(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), capacity=1024)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when passages of 200 bytes that stand elsewhere too are removed."""
    rest = without_repeats(read_table(spark, data_dir, "documents"), length=200)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rest.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    found = best_collocations(collocations(read_table(spark, data_dir, "documents"), min_count=10), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one of each to keep."""
    found = similar_sets(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
