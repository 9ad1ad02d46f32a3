"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A document's 64-bit fingerprint holds the majority of its shingle hashes, bit by bit; two
documents are linked when their fingerprints differ in at most three bits.

Comparing all fingerprints is replaced by an equality join. The 64 bits are cut into segments
of 22, 21 and 21 bits, each read as a word of the binary Golay code of length 23. Three
differing bits leave at least two of the three segments with at most one error each. The code
is perfect: every word lies within three bits of exactly one codeword. A word two or fewer bits
from its codeword shares it with every word one bit away. A word exactly three bits away also
has five codewords at a distance of four, and one of these six is the codeword of any word one
bit away. So, for words x and y at most one bit apart, the nearest codeword of x is among the
one to six near codewords of y. For each pair of segments, one side of the join gives the
nearest codeword of the first and the near codewords of the second segment, the other side the
reverse, and two fingerprints that agree that well meet in one common 24-bit key. Each meeting
is verified by counting the differing bits.

Documents with equal fingerprints are reduced to one row before the join, so a group of copies
of any size costs one row there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.rows import keyed, matched
from encore.llm.tables import written

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Where each segment of a fingerprint starts, and its number of bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
#: Generator polynomial of the binary Golay code (23, 12), highest power first.
GOLAY_GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 for a text without words."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones, step = np.zeros(64, np.int64), 1 << 16
    for i in range(0, n, step):  # a bounded number of shingles at a time, however long the text
        hashes = np.array(
            [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[i : i + step], stops[i : i + step])], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def golay_errors() -> np.ndarray:
    """For each of the 2,048 remainders, the error patterns of up to four bits that leave it.

    Rows of six patterns, the lightest first; where there are fewer, the first is repeated.
    """
    bits = np.zeros(23, np.int64)
    for i in range(23):
        r = 1 << i
        for p in range(22, 10, -1):
            if r >> p & 1:
                r ^= GOLAY_GENERATOR << (p - 11)
        bits[i] = r
    found: list[list[int]] = [[] for _ in range(2048)]
    patterns = [(0, 0, -1)]
    for _ in range(5):
        for error, remainder, _last in patterns:
            found[remainder].append(error)
        patterns = [
            (error | 1 << i, remainder ^ int(bits[i]), i)
            for error, remainder, last in patterns
            for i in range(last + 1, 23)
        ]
    return np.array([(x + x[:1] * 6)[:6] for x in found], np.int64)


@lru_cache(maxsize=1)
def _remainders() -> np.ndarray:
    """The remainder of every 12-bit upper part of a 23-bit word, for a two-step division."""
    upper = np.arange(4096, dtype=np.int64) << 11
    for p in range(22, 10, -1):
        upper ^= np.where(upper >> p & 1, GOLAY_GENERATOR << (p - 11), 0)
    return upper


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords within four bits of each 23-bit word, nearest first.

    Six columns; a word with a single near codeword repeats it.
    """
    left = _remainders()[words >> 11] ^ (words & 0x7FF)
    return (words[:, None] ^ golay_errors()[left]) >> 11


def segment_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of both sides, each of shape (fingerprints, 18), repeats included."""
    near = [near_codewords((fingerprints >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64)) for s, n in SEGMENTS]
    left = [(k << 24) + (near[a][:, :1] << 12) + near[b] for k, (a, b) in enumerate(SEGMENT_PAIRS)]
    right = [(k << 24) + (near[a] << 12) + near[b][:, :1] for k, (a, b) in enumerate(SEGMENT_PAIRS)]
    return np.hstack(left), np.hstack(right)


def _key_rows(side: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.sort(segment_keys(prints.view(np.uint64))[side], axis=1)
            first = np.ones(keys.shape, bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.record_batch(
                [pa.array(np.repeat(prints, first.sum(1))), pa.array(keys[first].astype(np.int32))], ["print", "key"]
            )

    return rows


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print): the fingerprint of every document as a signed 64-bit integer."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(rows, f"id {given.schema['id'].dataType.simpleString()}, print long")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, column ``print``, that differ in 1 to ``max_bits`` bits.

    The keys find every pair of up to three differing bits; a pair can appear more than once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the segment keys find pairs of at most 3 differing bits")
    one = prints.select("print")
    left = one.mapInArrow(_key_rows(0), "a long, key int")
    right = one.mapInArrow(_key_rows(1), "b long, key int")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id_col, fingerprint, component_id) of every document.

    ``fingerprint``: 16 lowercase hex digits. ``component_id``: the smallest id that can be
    reached over links, the document's own if there is none smaller. Words are separated by
    ASCII white space and compared without regard to the case of A to Z. A null or empty text,
    or one of white space only, has the fingerprint zero and is linked like any other. Repeated
    rows give repeated rows; rows with a null id keep a null component unless they share a
    fingerprint's group. Other columns are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(distinct, max_bits))
    linked = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("group")
    )
    # Components are named by fingerprint so far; the smallest document id renames them.
    named = linked.join(linked.groupBy("group").agg(F.min("first_id").alias("component_id")), "group")
    return prints.join(named.select("print", "component_id"), "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, the one with the smallest id.

    Options as for :func:`near_duplicates`. Rows with a null id come after all others, and of
    rows that repeat both id and text any one stays.
    """
    found = written(near_duplicates(keyed(docs, id_col, text_col), "row", "text", **options), "groups")
    repeated = found.where(F.col("component_id") == F.col("row")).groupBy("row").count().where("count > 1").select("row")
    repeated = written(repeated, "repeated-rows")
    gone = found.where(F.col("component_id") < F.col("row")).select("row").distinct().union(repeated)
    single = matched(docs, gone, id_col, text_col, "left_anti")
    several = matched(docs, repeated, id_col, text_col, "left_semi").withColumn("_text_hash", F.xxhash64(text_col))
    return single.union(several.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash"))
