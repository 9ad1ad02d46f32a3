"""The whole corpus pipeline on small made-up documents, odd rows and clashing columns included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    return " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(n))


def document(i: int) -> str:
    """Good prose for odd numbers, junk for even ones; half of each on two lines."""
    text = sentences(i, 5 + i % 15) + ("\n" if i % 4 < 2 else " ") + sentences(i + 2000, 8)
    return text if i % 2 else "\n".join(" ".join(w + "$$$" for w in line.split()) for line in text.split("\n"))


@pytest.fixture
def folder(spark, tmp_path):
    passage, item = sentences(9001, 8), sentences(9002, 3)
    rows = [(i, document(i)) for i in range(400)]
    rows += [
        (1001, f"{sentences(1001, 9)}\n{passage}"),
        (1002, f"{sentences(1002, 9)}\n{passage}"),  # holds a passage of the one before
        (1003, document(1)),  # all of document 1
        (1004, document(3).replace(". ", ".  ")),  # document 3 in other spacing
        (1005, f"{sentences(1005, 9)} {item} {sentences(1006, 2)}"),  # holds a benchmark item
        (1007, None),
        (1008, ""),
        (1009, " \n "),
        (399, document(399)),  # a row twice
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    docs = docs.withColumns({"n_chars": F.length("text").cast("long"), "score": F.lit("x"), "component_id": F.lit(1), "piece": F.lit("y")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, i % 2 if i % 9 else None) for i in range(300)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_every_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = {i for i in range(1, 400, 2)}
    kept = clean & left["quality"].keys()
    assert len(kept) >= 0.97 * len(clean) and len([i for i in left["quality"] if i < 400 and i % 2 == 0]) <= 6
    assert {1001, 1002, 1004, 1005} <= left["quality"].keys()
    assert left["line dedup"][1002].strip() == sentences(1002, 9)
    assert left["line dedup"][1001] == left["quality"][1001]
    assert 1003 not in left["line dedup"]
    assert 1004 in left["line dedup"] and 1004 not in left["near-duplicates"]
    assert 1005 in left["near-duplicates"] and 1005 not in left["decontamination"]
    assert kept <= left["decontamination"].keys()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == left["decontamination"].keys()


def test_no_documents_and_no_labels(spark, folder, tmp_path):
    empty = tmp_path / "empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
