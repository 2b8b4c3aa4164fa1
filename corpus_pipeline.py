"""Prepare documents for training, stage by stage.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of documents. ``run`` writes the result of every stage
to the shared work folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.llm.benchmarks import WINDOW_WORDS, find_benchmark_items
from clickwave.llm.language import identify_language, train
from clickwave.llm.line_dedup import drop_repeated_lines
from clickwave.llm.near_dup import near_copies
from clickwave.llm.packing import pack_documents
from clickwave.llm.rows import documents, restored_id, saved
from clickwave.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    return identify_language(docs, train(docs)).where(~F.col("rejected")).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that many documents repeat out of all but one."""
    columns = [F.col("kept").alias("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]
    return drop_repeated_lines(docs).select(*columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the largest ``doc_id`` of each group of near-copies.

    That is where lines that the whole group repeats are left. Every row counts
    as a document of its own, also when its ``doc_id`` is repeated or missing.
    """
    row = F.struct(*docs.columns).alias("document")
    numbered = saved(docs.select(row, F.monotonically_increasing_id().alias("number")), "numbered-documents")
    groups = near_copies(numbered.select(F.col("number").alias("doc_id"), "document.text"))
    members = numbered.select("number", "document.doc_id").join(groups.select(F.col("id").alias("number"), "component"), "number")
    kept = members.groupBy("component").agg(F.max(F.struct("doc_id", "number")).alias("last")).select("last.number")
    return numbered.join(kept, "number", "left_semi").select("document.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of one benchmark item.

    Items with fewer words, such as the answers "yes" or "12", also stand in
    clean texts, even side by side. They drop no document.
    """
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    found = find_benchmark_items(docs, benchmark.where(n_words >= WINDOW_WORDS))
    return found.where(F.size("spans") == 0).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, placed in sequences of full length."""
    packed = pack_documents(docs, tokenizer_file())
    return packed.select(restored_id().alias("doc_id"), "piece", "start", "length", "sequence_id", "offset", "ids")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
