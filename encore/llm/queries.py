"""The corpus jobs over a folder of tables: documents, pages, embeddings, benchmark, labels.

Each function takes a session and the folder, runs one operator over the whole tables and
returns one row per document, page or vector, or per finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash_dedup,
    token_counts,
    warc_archive,
)
from encore.llm.tables import read_table
from encore.session import work_dir


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = packing.pack(read_table(spark, folder, "documents"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def delete_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that stand earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.delete_repeats(docs)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, for a fair test of the scores."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scores = quality.score_documents(read_table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"),
    )


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item, with the number of edits."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in a content-addressed web archive, as read back from it."""
    archive = warc_archive.archive_pages(read_table(spark, folder, "pages"), F.current_timestamp())
    return warc_archive.record_summaries(archive).withColumnRenamed("id", "page_id")


#: Shards over which documents are spread.
SHARDS = 256


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard in which every document was written, and where it would go if one more shard were added."""
    path = work_dir(spark, "shards")
    sharding.write_shards(read_table(spark, folder, "documents"), "doc_id", sharding.shard_names(SHARDS), path)
    written = spark.read.parquet(path).select("doc_id", "slot", F.col("shard").alias("shard_now"))
    grown = sharding.place(written, "doc_id", sharding.shard_names(SHARDS + 1))
    return grown.select("doc_id", "slot", F.col("shard_now").alias("shard"), F.col("shard").alias("shard_if_one_more"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = html_extraction.extract(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links of every embedding vector and the group of near-equal vectors that it belongs to."""
    return embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"))


#: The tokenizer whose tokens are counted, a file in the folder that TOKENIZER_DIR names.
COUNTED_WITH = "piece_bpe_32k.model"
#: Tokens that fit into the model's context.
CONTEXT_TOKENS = 4096


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it is too long for the model's context.

    The cache of counts begins empty, so the result never rests on an earlier run.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], COUNTED_WITH)
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer, work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
