"""Token counts with a digest cache, on small made-up texts."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import token_counts
from encore.session import work_dir

TEXTS = ["one two", "", None, "one two", "</s> <s> <|endoftext|>", "漢字 🎉 é\x00", " " * 3000, "word " * 30000, "x" * 5000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (0, texts[0], 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest long").repartition(3)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_librarys(spark, name):
    docs = documents(spark, TEXTS)
    got = token_counts.count_tokens(docs, path(name), work_dir(spark, "counts")).collect()
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path(name))
        count = lambda text: len(model.encode(text))
    else:
        tokenizer = Tokenizer.from_file(path(name))
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    want = [(r["doc_id"], len((r["text"] or "").encode()), count(r["text"] or "")) for r in docs.collect()]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def stored(spark, cache):
    return spark.read.parquet(cache)


def test_a_text_is_encoded_once_for_each_tokenizer(spark):
    cache = work_dir(spark, "counts")
    first = token_counts.count_tokens(documents(spark, ["a", "b", "a", None]), path("piece_bpe_32k.model"), cache)
    assert first.count() == 6
    assert stored(spark, cache).count() == 4  # a, b, the empty text and "no id"
    # Known counts are taken from the cache: this one is made up.
    made_up = stored(spark, cache).withColumn("n_tokens", F.lit(77))
    changed = work_dir(spark, "counts")
    made_up.write.partitionBy("tokenizer").parquet(changed)
    more = token_counts.count_tokens(documents(spark, ["a", "new"]), path("piece_bpe_32k.model"), changed)
    assert {r["doc_id"]: r["n_tokens"] == 77 for r in more.collect()} == {0: True, 1: False, None: True}
    assert stored(spark, changed).count() == 5
    token_counts.count_tokens(documents(spark, ["a"]), path("word_bpe_49k.json"), changed)
    assert stored(spark, changed).count() == 7


def test_counts_stored_twice_and_texts_that_count_alike(spark):
    cache = work_dir(spark, "counts")
    docs = documents(spark, ["Some Text", "some text"])
    token_counts.count_tokens(docs, path("word_bpe_49k.json"), cache, normalise=F.lower)
    assert stored(spark, cache).count() == 2
    stored(spark, cache).coalesce(1).write.partitionBy("tokenizer").mode("append").parquet(cache)
    assert token_counts.count_tokens(docs, path("word_bpe_49k.json"), cache, normalise=F.lower).count() == 4


def test_no_documents_and_unknown_tokenizers(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert token_counts.count_tokens(docs, path("piece_bpe_32k.model"), work_dir(spark, "counts")).count() == 0
    with pytest.raises(ValueError, match="no tokenizer library"):
        token_counts.token_counter(".txt", b"")
