"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written and read
again as the next stage's documents. ``root`` holds the tables that a stage
learns from or compares with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import decontamination, jaccard, packing, quality, secrets
from roadpulse.llm.tables import read_table, without, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    judged = quality.judged_documents(docs, read_table(spark, root, "labels"))
    return without(docs, judged.where("not keep").select("row"), quality.row_hash())


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; those without an id stay."""
    groups = written(jaccard.near_copies(docs), "near-copies")
    kept = without(docs, groups.where("doc_id != component_id").select("doc_id"), F.col("doc_id"))
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    leaks = decontamination.leaked_passages(docs, read_table(spark, root, "benchmark"))
    return without(docs, leaks.select("doc_id"), F.col("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every credential in the texts, and count their characters anew."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the texts' tokens into training sequences."""
    return packing.packed_sequences(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the table ``documents`` under ``root`` through all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
