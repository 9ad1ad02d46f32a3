"""Removal of runs of lines that repeat within or across documents.

The documents are read as sequences of line ids. A run is deleted where its lines have
``min_words`` words or more in total and stood earlier in the corpus, in the order of document
ids; the first copy stays. The steps:

1. Lines that occur once in the corpus cannot be part of a repeated run. They cut the documents
   into stretches of repeated lines, and stretches of too few words are set aside.
2. Equal stretches (those of copied documents above all) are deleted but for the first, which
   alone goes on. A group of copies, however large, counts as one from here.
3. The suffixes of the remaining stretches are ranked by prefix doubling: ranks over 1, 2, 4 ...
   lines come from sorting the pairs of ranks of their halves. Every line with words counts at
   least one, so a run reaches ``min_words`` within that many lines and the suffix array needs
   no deeper order than that: six rounds for 50 words, however long the documents are.
4. For each line, the shortest run of enough words that starts or ends there is looked up in the
   suffix array: the suffixes that share it form one interval of common prefixes, named by the
   ranks of the run's two overlapping halves. All but the first suffix of an interval are later
   copies. Together these runs cover exactly the maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import written

MIN_WORDS = 50

#: A document is known by its id and a hash of its text, so repeated rows are one document
#: and rows with different texts under one id, or under none, stay apart.
DOC = ["id", "text_hash"]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))


def _lines(docs: DataFrame) -> DataFrame:
    """(id, text_hash, place, line, digest, words) for every line with words.

    ``line`` counts all lines of the text, ``place`` those with words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, place, number, digests, words = [], [], [], [], []
            for k, text in enumerate(batch.column(2)):
                before = len(source)
                for i, line in enumerate((text.as_py() or "").split("\n")):
                    if n := len(line.split()):
                        place.append(len(source) - before)
                        source.append(k)
                        number.append(i)
                        digests.append(xxhash.xxh3_128_digest(line.strip().encode("utf-8", "surrogatepass")))
                        words.append(n)
            at, int32 = pa.array(source, pa.int64()), pa.int32()
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(place, int32)]
            columns += [pa.array(number, int32), pa.array(digests, pa.binary()), pa.array(words, int32)]
            yield pa.record_batch(columns, [*DOC, "place", "line", "digest", "words"])

    return docs.mapInArrow(rows, f"{_doc_type(docs)}, place int, line int, digest binary, words int")


def _doc_type(df: DataFrame) -> str:
    return f"id {df.schema['id'].dataType.simpleString()}, text_hash long"


def _ranked(keys: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``keys`` with increasing numbers in their order, as a written table."""
    return written(keys.orderBy(*keys.columns).withColumn(name, F.monotonically_increasing_id()), "ranks")


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """(id, text_hash, first, last, lines, ranks, words): neighbouring repeated lines.

    Only stretches of ``min_words`` words or more; the last three columns have an entry a line.
    """
    repeated = lines.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    known = lines.join(_ranked(repeated, "rank"), "digest")
    whole = known.groupBy(*DOC).agg(F.sort_array(F.collect_set(F.struct("place", "line", "rank", "words"))).alias("p"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, found = [], []
            for k, parts in enumerate(batch.column(2)):
                runs: list[list[dict]] = []
                for x in parts.as_py():
                    if not runs or x["place"] != runs[-1][-1]["place"] + 1:
                        runs.append([])
                    runs[-1].append(x)
                for run in runs:
                    if sum(x["words"] for x in run) >= min_words:
                        source.append(k)
                        found.append([[x[c] for x in run] for c in ("line", "rank", "words")])
            at, int32 = pa.array(source, pa.int64()), pa.int32()
            columns = [batch.column(0).take(at), batch.column(1).take(at)]
            columns += [pa.array([x[0][i] for x in found], int32) for i in (0, -1)]
            columns += [pa.array([x[i] for x in found], pa.list_(t)) for i, t in enumerate((int32, pa.int64(), int32))]
            yield pa.record_batch(columns, [*DOC, "first", "last", "lines", "ranks", "words"])

    kinds = "first int, last int, lines array<int>, ranks array<long>, words array<int>"
    return whole.mapInArrow(rows, f"{_doc_type(lines)}, {kinds}")


def _suffix_ranks(stretches: DataFrame, depth: int) -> DataFrame:
    """(stretch, at, line, words, r0, r1, ...): the rank of each suffix by its first 1, 2, 4 ... lines.

    Ranks are given until a prefix of ``depth`` lines is covered by two of them.
    """
    table = stretches.select("stretch", F.posexplode(F.arrays_zip("lines", "ranks", "words")).alias("at", "x")).select(
        "stretch", "at", F.col("x.lines").alias("line"), F.col("x.words").alias("words"), F.col("x.ranks").alias("r0")
    )
    level = 0
    while 2 ** (level + 1) <= depth:
        now, then = f"r{level}", f"r{level + 1}"
        ahead = F.lead(now, 2**level, -1).over(Window.partitionBy("stretch").orderBy("at"))
        table = table.withColumn("next", ahead)
        pairs = _ranked(table.select(now, "next").distinct(), then)
        table = written(table.join(pairs, [now, "next"]).drop("next"), "suffixes")
        level += 1
    return table


def shortest_runs(words: list[int], min_words: int) -> list[tuple[int, int]]:
    """(start, length) of the shortest runs of ``min_words`` words that start or end at each line."""
    found, end, total = set(), 0, 0
    for start in range(len(words)):
        while end < len(words) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        found.add((start, end - start))
        total -= words[start]
    start, total = 0, 0
    for end, n in enumerate(words, 1):
        total += n
        while total - words[start] >= min_words:
            total -= words[start]
            start += 1
        if total >= min_words:
            found.add((start, end - start))
    return sorted(found)


def _later_runs(suffixes: DataFrame, stretches: DataFrame, min_words: int) -> DataFrame:
    """(id, text_hash, first, last): runs of lines in the stretches that stood earlier elsewhere."""
    levels = [f"r{k}" for k in range(sum(c.startswith("r") for c in suffixes.columns))]
    parts = F.sort_array(F.collect_list(F.struct("at", "line", "words", F.array(*levels).alias("r"))))
    whole = suffixes.groupBy("stretch").agg(parts.alias("p"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for stretch, p in zip(batch.column(0).to_pylist(), batch.column(1)):
                p = p.as_py()
                for start, n in shortest_runs([x["words"] for x in p], min_words):
                    level = n.bit_length() - 1
                    halves = p[start]["r"][level], p[start + n - 2**level]["r"][level]
                    out.append((stretch, n, *halves, p[start]["line"], p[start + n - 1]["line"]))
            columns = list(zip(*out)) or [()] * 6
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                ["stretch", "n", "a", "b", "first", "last"],
            )

    runs = whole.mapInArrow(rows, "stretch long, n int, a long, b long, first int, last int")
    runs = written(runs.join(stretches.select("stretch", *DOC), "stretch"), "runs")
    earliest = runs.groupBy("n", "a", "b").agg(
        F.count("*").alias("copies"), F.min(F.struct(*DOC, "first", "last")).alias("kept")
    )
    apart = ~(
        F.col("id").eqNullSafe(F.col("kept.id"))
        & (F.col("text_hash") == F.col("kept.text_hash"))
        & (F.col("first") <= F.col("kept.last"))
    )
    return runs.join(earliest.where("copies > 1"), ["n", "a", "b"]).where(apart).select(*DOC, "first", "last")


def _merged(ranges: DataFrame) -> DataFrame:
    """(id, text_hash, cuts): the ranges of each document, joined where they touch or overlap."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = []
            for given in batch.column(2):
                merged: list[dict] = []
                for r in given.as_py():
                    if merged and r["first"] <= merged[-1]["last"] + 1:
                        merged[-1]["last"] = max(merged[-1]["last"], r["last"])
                    else:
                        merged.append(r)
                cuts.append(merged)
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cuts, kind)], [*DOC, "cuts"])

    grouped = ranges.groupBy(*DOC).agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("r"))
    id_type = ranges.schema["id"].dataType.simpleString()
    return grouped.mapInArrow(rows, f"id {id_type}, text_hash long, cuts array<struct<first:int,last:int>>")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, text_hash, cuts): the lines to delete from each document that repeats earlier lines.

    ``cuts`` holds ranges (first, last) of line numbers, counted from 0. Lines are compared
    without the white space around them; lines without words never make or break a run and go
    with the run around them. Copies that overlap the first copy are left alone.
    """
    lines = written(_lines(_keyed(docs, id_col, text_col)), "lines")
    found = written(_stretches(lines, min_words), "stretches")
    place = F.struct(*DOC, "first", "last", "lines", "words")
    firsts = found.groupBy("ranks").agg(F.min(place).alias("kept")).select("ranks", "kept.*")
    firsts = written(firsts.withColumn("stretch", F.monotonically_increasing_id()), "distinct-stretches")
    same = [found[c].eqNullSafe(firsts[c]) for c in (*DOC, "first")]
    copies = found.join(firsts, same[0] & same[1] & same[2], "left_anti").select(*DOC, "first", "last")
    longest = firsts.agg(F.max(F.size("ranks"))).first()[0] or 0
    suffixes = _suffix_ranks(firsts, min(min_words, longest))
    return _merged(copies.union(_later_runs(suffixes, firsts, min_words)))


def delete_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the text free of repeated runs, and the number of lines deleted.

    The new last column ``deleted_lines`` is 0 for texts left as they were. A text deleted as a
    whole becomes empty. Null and empty texts stay as they are. Rows keep their number and their
    other columns; a column of the name ``deleted_lines`` is replaced.
    """
    cuts = repeated_runs(docs, id_col, text_col, min_words)
    keyed = docs.drop("deleted_lines").withColumn("_text_hash", F.xxhash64(text_col))
    cuts = cuts.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("cuts").alias("_cuts"))
    joined = keyed.join(cuts, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    inside = lambda i: F.exists("_cuts", lambda c: (c["first"] <= i) & (i <= c["last"]))
    left = F.array_join(F.filter(F.split(text_col, "\n", -1), lambda _, i: ~inside(i)), "\n")
    text = F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(left).alias(text_col)
    gone = F.aggregate("_cuts", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    others = [text if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "deleted_lines"]
    return joined.select(*others, F.coalesce(gone, F.lit(0)).alias("deleted_lines"))
