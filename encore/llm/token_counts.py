"""Token counts of whole texts, with a cache so that no text is encoded twice.

A count belongs to what was counted and what it was counted with, so the cache holds one row
for each digest of a text and each digest of a tokenizer's file. A run joins the digests of its
texts with the cache, encodes each missing text once however often it occurs, and appends the
new counts. Another tokenizer, or another version of one, never meets older counts.

Texts travel to the encoding tasks once, after repeats have been merged where they are read; the
documents themselves are joined by digest alone.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One row for each counted text. Runs at the same time may add a text twice, with equal counts.
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
#: Texts encoded at once; their ids are held in memory until they are counted.
TEXTS_AT_ONCE = 64


def token_counter(kind: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens.

    ``kind`` is the ending of the tokenizer's file: .model for sentencepiece, .json for
    tokenizers. Texts are encoded whole, without tokens that mark their beginning or end.
    """
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in model.encode(texts, add_bos=False, add_eos=False, num_threads=1)]
    if kind == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    raise ValueError(f"no tokenizer library for files that end in {kind!r}: expected .model or .json")


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens): the counts that the folder ``cache`` holds for one tokenizer version."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """(id_col, n_bytes, n_tokens): the size of every document's text in UTF-8 bytes and in tokens.

    ``cache`` is a folder on shared storage, made by the first run and added to by later ones.
    ``normalise`` may map texts that are sure to have equal counts to one text, such as lower
    case for a tokenizer that ignores case; by default only equal texts share a count.

    A null text counts as empty. Every row is returned, also with a null or repeated id; other
    columns are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    kind = os.path.splitext(tokenizer_path)[1]
    definition = spark.sparkContext.broadcast(content)

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = normalise(text) if normalise else text
    given = docs.select(F.col(id_col).alias("id"), text.alias("text"), counted.alias("counted")).withColumn(
        "digest", F.unhex(F.sha2("counted", 256))
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(kind, definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                counts = pa.array(count(some.column("counted").to_pylist()), pa.int64())
                yield pa.record_batch([some.column("digest"), counts], ["digest", "n_tokens"])

    distinct = given.groupBy("digest").agg(F.any_value("counted").alias("counted"))
    misses = distinct.join(cached_counts(spark, cache, version), "digest", "left_anti")
    misses.mapInArrow(encoded, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version)).write.partitionBy(
        "tokenizer"
    ).mode("append").parquet(cache)

    sized = given.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sized.join(cached_counts(spark, cache, version), "digest", "left").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens"
    )
