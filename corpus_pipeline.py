"""From raw documents to packed training sequences.

Five stages: reject documents of poor quality, keep one of each group of near-duplicates, cut passages
that occur earlier in the collection, drop documents that hold benchmark items, and pack the rest. Each
stage takes all documents that the one before kept, with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.decontamination import benchmark_matches
from pedalwise.llm.exchange import stored
from pedalwise.llm.near_duplicates import near_duplicate_components
from pedalwise.llm.packing import pack_documents, tokenizer_file
from pedalwise.llm.quality import score_quality, train_quality
from pedalwise.llm.substrings import remove_repeated_passages
from pedalwise.sources.tables import table_scan


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.7, learnt from the source's labels."""
    model = train_quality(docs, table_scan(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.7").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that have a near-duplicate with a smaller id; of equal rows with an id one stays."""
    ids = near_duplicate_components(docs).where("id IS NOT NULL").groupBy(F.col("id").alias("doc_id")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    kept = docs.join(ids.where("NOT kept"), "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("kept AND rows > 1")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").union(kept.join(repeated, "doc_id", "left_semi").distinct())


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; ``n_chars`` follows the shortened text."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    # Rows are told apart by id and text, as ids may be missing or repeated.
    row = F.xxhash64("doc_id", "text")
    leaks = benchmark_matches(docs.select(row.alias("doc_id"), "text"), table_scan(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select(F.col("id").alias("_leak")).distinct(), row == F.col("_leak"), "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [("quality", good_documents), ("near_duplicates", distinct_documents), ("repeated_passages", new_passages),
          ("benchmark_leaks", clean_of_benchmarks), ("packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the source's documents, storing what each of them keeps."""
    docs = table_scan(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
