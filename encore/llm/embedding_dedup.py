"""Groups of nearly equal embedding vectors, found through randomly rotated binary codes.

A rotation by a random orthogonal matrix spreads a vector's length evenly over its dimensions.
The signs of the rotated vector are its code: one bit a dimension, stored with a correction
factor, the product of the vector and its code. From the code of x and the rotated vector y, the
cosine is estimated without bias, with an error that the factor bounds. Pairs whose upper bound
stays under the threshold are done with; only the others are computed from the full vectors.

Which pairs are looked at comes from several such rotations: two vectors meet where the first
bits of their codes agree for one of them. More vectors need more bits, so that a bucket holds about as
many unrelated ones at every size, and more bits need more rotations for the same recall. Both follow
from the number of vectors: 10 bits and 16 rotations up to 32,768 vectors a label, 20 bits and 65
rotations for a thousand times as many. A pair at the threshold is then missed with a chance of about
0.5 %, one at a cosine of 0.97 or more with less than one in a thousand. Buckets of any size are covered in full: large ones are cut into blocks, and each
pair of blocks is a group of its own. No pairs leave a group, only counts and, for each vector,
one link towards the others that it is connected with there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.tables import written

MIN_COSINE = 0.93
#: Share of the pairs at the threshold that meet in some rotation.
RECALL = 0.9945
#: Unrelated vectors that share a bucket, about, and the fewest bits that make one.
STRANGERS = 32
LEAST_BITS = 10
#: Standard errors that the confidence bounds allow.
ERRORS = 5.0
#: Vectors of a bucket that are compared with each other at once.
BLOCK = 1024
SEED = 11


def bits_and_rotations(n_vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """How many bits make a bucket, and how many rotations let pairs at ``min_cosine`` meet.

    A random direction tells two vectors apart with a chance of their angle over half a turn.
    """
    bits = max(LEAST_BITS, math.ceil(math.log2(max(n_vectors, 1) / STRANGERS)))
    meet = (1 - math.acos(min(min_cosine, 1.0)) / math.pi) ** bits
    return bits, 1 if meet >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - meet))


@lru_cache(maxsize=256)
def rotation(dimensions: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is asked for."""
    drawn = np.random.default_rng([SEED, dimensions, number]).normal(size=(dimensions, dimensions))
    q, r = np.linalg.qr(drawn)
    return (q * np.sign(np.diag(r))).astype(np.float32)


def codes(unit: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """(bits, factors) of unit vectors, one a row, under a rotation."""
    turned = unit @ rotation(unit.shape[1], number)
    return turned > 0, np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


def cosine_bounds(bits: np.ndarray, factors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(estimates, errors): cosines of all coded vectors with all rotated ones, and bounds by coded vector."""
    n = bits.shape[1]
    estimates = ((2 * bits.astype(np.float32) - 1) / np.sqrt(n)) @ turned.T / factors[:, None]
    return estimates, ERRORS * np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(n - 1, 1))


def linked_pairs(a: dict, b: dict, table: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of the pairs of at least ``min_cosine`` first met in this table."""
    estimates, errors = cosine_bounds(a["bits"], a["factors"], b["unit"].astype(np.float32) @ rotation(b["unit"].shape[1], table))
    i, j = np.nonzero(estimates + errors[:, None] >= min_cosine - 1e-4)
    for earlier in range(table):
        new = a["keys"][i, earlier] != b["keys"][j, earlier]
        i, j = i[new], j[new]
    near = np.concatenate(
        [np.einsum("ij,ij->i", a["unit"][i[k : k + 65536]], b["unit"][j[k : k + 65536]]) for k in range(0, len(i), 65536)]
        or [np.zeros(0)]
    )
    return i[near >= min_cosine], j[near >= min_cosine]


def smallest_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node reachable over the links (i, j)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            return label


def _bucket_rows(n_rotations: int, bits: int):
    """Each vector once a rotation, with its bucket, its code and the buckets in all rotations."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(3).offsets.to_numpy())
            flat = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for n in np.unique(sizes):
                at = np.nonzero(sizes == n)[0]
                vectors = flat[starts[at][:, None] + np.arange(n)]
                unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
                coded = [codes(unit.astype(np.float32), t) for t in range(n_rotations)]
                powers = 1 << np.arange(min(bits, n))
                keys = np.stack([c[:, : len(powers)] @ powers for c, _ in coded], 1).astype(np.int32)
                some = batch.take(pa.array(at))
                for t, (code, factor) in enumerate(coded):
                    packed = np.packbits(code, axis=1, bitorder="little")
                    yield pa.record_batch(
                        [
                            *some.columns,
                            pa.array(np.full(len(at), t, np.int32)),
                            pa.array(keys[:, t]),
                            pa.array([x.tobytes() for x in packed], pa.binary()),
                            pa.array(factor.astype(np.float32)),
                            pa.array([x.tobytes() for x in keys], pa.binary()),
                        ],
                        ["label", "id", "copies", "vector", "rotation", "key", "code", "factor", "keys"],
                    )

    return rows


def _compare(min_cosine: float):
    """The links within a bucket, or between two blocks of it, summed up for each vector."""

    def one(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        column = lambda name: table[name].combine_chunks()
        vectors = column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        n = vectors.shape[1]
        binary = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(len(ids), -1)
        whole = {
            "unit": vectors / np.linalg.norm(vectors, axis=1)[:, None],
            "bits": np.unpackbits(binary("code", np.uint8), axis=1, bitorder="little")[:, :n],
            "factors": table["factor"].to_numpy(),
            "keys": binary("keys", np.int32),
        }
        rotation_number, low, high = (table[c][0].as_py() for c in ("rotation", "low", "high"))
        block = table["block"].to_numpy()
        left, right = np.nonzero(block == low)[0], np.nonzero(block == high)[0]
        part = lambda at: {k: v[at] for k, v in whole.items()}
        i, j = linked_pairs(part(left), part(right), rotation_number, min_cosine)
        i, j = left[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        order = np.argsort(ids)
        place = np.argsort(order)
        reached = ids[order][smallest_connected(len(ids), place[i], place[j])[place]]
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "other": reached[some]})

    return one


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    rotations: int | None = None,
    bucket_bits: int | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every vector.

    Vectors of one label and one size are linked from a cosine of ``min_cosine``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id reachable over
    links and ``kept`` says whether that is the vector's own. Vectors that are null, empty, zero
    or hold a null or non-finite component, and those with a null label, link with nothing.
    Ids are whole numbers; rows that repeat one are vectors of their own that count as linked if
    their vectors are. ``rotations`` and ``bucket_bits`` follow from the largest label unless given.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), F.col(label_col).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    # Copies of a vector become one row; each counts as a link of the others.
    distinct = written(
        given.where(usable & F.col("id").isNotNull()).groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    largest = distinct.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 0
    bits, turns = bits_and_rotations(largest, min_cosine)
    bits, turns = bucket_bits or bits, rotations or turns
    # Ids of their own keep vectors apart that share an id.
    numbered = written(distinct.withColumn("id", F.monotonically_increasing_id()), "numbered-vectors")
    kinds = f"label {given.schema['label'].dataType.simpleString()}, id long, copies long, vector array<float>"
    coded = numbered.select("label", "id", "copies", "vector").mapInArrow(
        _bucket_rows(turns, bits), f"{kinds}, rotation int, key int, code binary, factor float, keys binary"
    )
    coded = written(coded.withColumn("size", F.size("vector")), "vector-codes")
    bucket = ["label", "size", "rotation", "key"]
    sizes = coded.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = coded.join(sizes, bucket).withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = dealt.drop("blocks", "other", "n").groupBy(*bucket, "low", "high").applyInArrow(_compare(min_cosine), "id long, links long, other long")
    found = written(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id > other"), "id", "other")
    known = numbered.join(links, "id", "left").join(groups, numbered["id"] == groups["node"], "left")
    known = known.withColumn("group", F.coalesce("component", numbered["id"]))
    named = known.join(known.groupBy("group").agg(F.min("first_id").alias("component_id")), "group")
    named = named.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = given.join(named, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
