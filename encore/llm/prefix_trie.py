"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves.

The trie is built by truncation peeling. It starts with the longest conversations and works towards
the root: conversations that end at the depth at hand join the nodes that came up from below, each
node then loses its last turn, and nodes that have become equal are merged. A node's totals are
complete the moment it is discovered, so one pass over the turns gives them all.

A conversation is the joined digests of its turns. Sorted, all conversations below one node lie next to
each other, so the table is cut into ranges and each range is peeled in a task of its own, however
many conversations share a beginning. Only nodes on the first and last conversation of a range can
reach into another range. These few are dealt into fewer ranges and peeled again, until one range is
left. Texts never leave the task that reads them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import written

#: Hexadecimal digits that stand for one turn.
DIGITS = 32
#: Conversations with equal turns are listed in blocks of neighbouring ids, which differ in so many low bits.
ID_BITS_IN_BLOCK = 16
#: Turns peeled in one task. At about 100 bytes each they fit in a task's memory.
TURNS_IN_RANGE = 1_000_000
#: How many ranges are merged into one for the next round.
MERGED_RANGES = 64

#: Beside the totals: ``path`` and ``sizes`` are the digests and bytes of a node's turns, ``ids`` a block of
#: conversations that end there, ``key`` and ``parent_key`` short digests of the paths of nodes that cross ranges.
STATE = {
    "path": ("string", pa.string()),
    "block": ("long", pa.int64()),
    "sizes": ("array<long>", pa.list_(pa.int64())),
    "ids": ("string", pa.string()),
    "first_id": ("long", pa.int64()),
    "depth": ("long", pa.int64()),
    "parent_id": ("long", pa.int64()),
    "n_convs": ("long", pa.int64()),
    "n_children": ("long", pa.int64()),
    "n_leaves": ("long", pa.int64()),
    "saved": ("long", pa.int64()),
    "ends": ("string", pa.string()),
    "key": ("string", pa.string()),
    "parent_key": ("string", pa.string()),
    "crosses": ("boolean", pa.bool_()),
}
STATE_SCHEMA = ", ".join(f"{name} {kind}" for name, (kind, _) in STATE.items())
NO_ENDS = hashlib.sha256().hexdigest()


class Node:
    """Totals of one beginning, as far as they are known."""

    __slots__ = ("sizes", "first_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "children")

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.first_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = None  # digest of the ids that end here: a hash to add to, or its hexadecimal digits
        self.children: list[dict] = []

    def add(self, first_id: int | None, n_convs: int, n_leaves: int, saved: int, sizes: list[int]) -> None:
        if first_id is not None:
            self.first_id = first_id if self.first_id is None else min(first_id, self.first_id)
        self.n_convs += n_convs
        self.n_leaves += n_leaves
        self.saved += saved
        self.sizes = sizes

    def add_ends(self, ids: str | None, ends: str | None) -> None:
        if ids is not None and self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        elif ids is not None:
            self.ends.update(f",{ids}".encode())
        elif ends is not None:
            self.ends = ends

    def row(self, depth: int) -> dict:
        ends = self.ends if self.ends is None or isinstance(self.ends, str) else self.ends.hexdigest()
        return {
            "first_id": self.first_id,
            "depth": depth,
            "n_convs": self.n_convs,
            "n_children": self.n_children,
            "n_leaves": self.n_leaves,
            "saved": self.saved,
            "ends": ends,
        }


def short(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:DIGITS]


def peel(rows: Iterable[dict], whole: bool, again: bool) -> Iterator[dict]:
    """The nodes above ``rows``, one range of the sorted table, from the deepest to the root.

    ``whole``: no other range exists. Otherwise nodes that may reach into another range are passed
    on as they are, marked ``crosses``, and their children name them by ``parent_key``. ``again``: the
    rows are such nodes, so they get the ``key`` by which children may already name them.
    """
    by_depth: dict[int, dict[str, Node]] = defaultdict(lambda: defaultdict(Node))
    first = last = None
    for row in rows:
        last = row["path"]
        first = last if first is None else first
        node = by_depth[len(last) // DIGITS][last]
        node.add(row["first_id"], row["n_convs"], row["n_leaves"], row["saved"], row["sizes"])
        node.n_children += row["n_children"]
        node.add_ends(row["ids"], row["ends"])
    if first is None:
        return
    for depth in range(max(by_depth), -1, -1):
        above = by_depth[depth - 1]
        for path, node in by_depth.pop(depth, {}).items():
            if not whole and (first.startswith(path) or last.startswith(path)):
                key = short(path)
                yield from (child | {"parent_key": key} for child in node.children)
                yield node.row(depth) | {"path": path, "sizes": node.sizes[:depth], "crosses": True}
                continue
            node.n_leaves = node.n_leaves if node.n_children else 1
            if depth:
                node.saved += (node.n_convs - 1) * node.sizes[depth - 1]
            yield from (child | {"parent_id": node.first_id} for child in node.children)
            found = node.row(depth) | {"ends": node.row(depth)["ends"] or NO_ENDS, "crosses": False}
            if again:
                found["key"] = short(path)
            if not depth:
                yield found
                continue
            parent = above[path[:-DIGITS]]
            parent.add(node.first_id, node.n_convs, node.n_leaves, node.saved, node.sizes)
            parent.n_children += 1
            parent.children.append(found)


def _peeled(level: DataFrame, whole: bool, again: bool) -> DataFrame:
    kinds = pa.schema([(name, kind) for name, (_, kind) in STATE.items()])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        for node in peel((row for batch in batches for row in batch.to_pylist()), whole, again):
            found.append(node)
            if len(found) == 4096:
                yield pa.RecordBatch.from_pylist(found, kinds)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, kinds)

    return level.sortWithinPartitions("path", "block").mapInArrow(rows, STATE_SCHEMA)


def _sequences(turns: DataFrame, ids: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row for each different conversation and block of ids that have it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    # The role's length keeps its end apart from the beginning of the text.
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGITS)
    number = F.col(turn_col)
    turn = F.struct(number.isNotNull().alias("numbered"), number.alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    conversations = turns.select(F.col(id_col).alias("id"), turn.alias("turn")).where("id is not null")
    conversations = conversations.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if ids is not None:
        known = ids.select(F.col(id_col).alias("id")).where("id is not null").distinct()
        conversations = known.join(conversations, "id", "left").withColumn("turns", F.coalesce("turns", F.array()))
    return (
        conversations.select(
            "id",
            F.array_join(F.transform("turns", lambda t: t["digest"]), "").alias("path"),
            F.transform("turns", lambda t: t["size"]).alias("sizes"),
        )
        .groupBy("path", F.shiftright("id", ID_BITS_IN_BLOCK).alias("block"))
        .agg(
            F.any_value("sizes").alias("sizes"),
            F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids"),
            F.min("id").alias("first_id"),
            F.count("*").alias("n_convs"),
        )
    )


def prefix_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one included.

    ``turns`` holds one row for each turn; ``ids`` may name all conversations, so that those without
    turns count too. Columns: id_col (the smallest conversation that begins so), depth (turns),
    parent_<id_col> (that of the beginning one turn shorter; null for the root), n_convs, n_children,
    n_leaves (beginnings in the subtree that nothing continues), saved_tokens (UTF-8 bytes of turns that need
    not be processed again, over the subtree: each beginning's last text once less than it occurs),
    ends_sha256 (digest of the ids, ascending and comma-joined, that end there).

    Turns go by number, those without one first, and turns with equal numbers in an order that
    depends on their content alone. A null role or text counts as empty, repeated rows are turns
    of their own and rows with a null id are left out. No conversations give no rows. The digests
    of one conversation's turns have to fit in a task.
    """
    spark = turns.sparkSession
    empty = {"n_children": "0L", "n_leaves": "0L", "saved": "0L", "ends": "string(null)"}
    level = written(_sequences(turns, ids, id_col, turn_col, role_col, text_col), "sequences")
    n_turns = level.agg(F.sum(F.size("sizes"))).first()[0] or 0
    level = level.withColumns({name: F.expr(value) for name, value in empty.items()})
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // TURNS_IN_RANGE + 1)
    nodes = None
    while True:
        whole = ranges == 1
        dealt = level.repartition(1) if whole else level.repartitionByRange(ranges, "path")
        found = written(_peeled(dealt, whole, again=nodes is not None), "trie")
        known = found.where("not crosses")
        nodes = known if nodes is None else nodes.unionByName(known)
        if whole:
            break
        level = found.where("crosses")
        ranges = -(-ranges // MERGED_RANGES)
    # Children of nodes that crossed ranges learn their parent's id from the round that completed it.
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("first_id").alias("found_id"))
    orphans = nodes.where("parent_key is not null").join(parents, "parent_key", "left").withColumn("parent_id", F.col("found_id"))
    return (
        nodes.where("parent_key is null")
        .unionByName(orphans.drop("found_id"))
        .select(
            F.col("first_id").alias(id_col),
            "depth",
            F.col("parent_id").alias(f"parent_{id_col}"),
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved").alias("saved_tokens"),
            F.col("ends").alias("ends_sha256"),
        )
    )
