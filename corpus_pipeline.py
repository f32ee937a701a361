"""Prepares a document table for training, in stages that each hand on what they keep.

Documents of low quality go; of near duplicates one stays; documents that hold
benchmark passages go; credentials are blacked out; and what is left is packed
into training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemrec.llm.decontamination import benchmark_hits
from tandemrec.llm.near_duplicates import near_duplicates
from tandemrec.llm.packing import pack_documents
from tandemrec.llm.quality import score_quality
from tandemrec.llm.secrets import redacted, secret_spans
from tandemrec.session import work_dir
from tandemrec.sources.tables import read_table

#: Documents that score less are dropped.
LEAST_QUALITY = 0.5


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; documents without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from all labels, rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return without(docs, score_quality(docs, labels).where(F.col("score") < LEAST_QUALITY))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group; rows that share an id stay together."""
    groups = near_duplicates(docs, shingle_words=4, max_bits=4)
    return without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that passages of benchmark items make up a twentieth of, or more."""
    return without(docs, benchmark_hits(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Black out credentials; every document stays, and its length is counted anew where its text changed."""
    cleaned = docs.withColumn("text", redacted(F.col("text"), secret_spans("text")))
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 1024 tokens: the token ids of every document, and their places."""
    return pack_documents(docs, capacity=1024, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each stage's table is stored in the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, data_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
