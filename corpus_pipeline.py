"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept and
returns those that it keeps, with the same columns; the last returns the packed pieces. ``run``
writes each result as a table on shared storage and reads it again for the next stage, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, line_dedup, packing, quality, simhash_dedup
from encore.llm.tables import read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on all labels, accepts."""
    return quality.keep_accepted(docs, read_table(spark, folder, "labels"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line runs that stand earlier in the corpus; nothing but repeats: gone."""
    found = line_dedup.delete_repeats(docs)
    left = found.where((F.col("deleted_lines") == 0) | (F.trim("text") != "")).drop("deleted_lines")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near-duplicates."""
    return simhash_dedup.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document and their places in sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
