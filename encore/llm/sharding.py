"""Placement of rows on shards through a lookup table that hardly changes with the shards.

Every shard has its own order of preference over the slots of a table of prime size: a start and
a step, both from a hash of its name, reach each slot once. The shards take turns, each claiming
its most preferred free slot, until the table is full. Each shard gets the same number of slots
give or take one, and removing a shard moves little beyond its own slots. A row's slot is a hash
of its key, so placing it costs one lookup in a broadcast table of fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, about a hundred times the number of shards or more.
SLOTS = 65_537


def _preference(shard: str, slots: int) -> tuple[int, int]:
    digest = hashlib.sha256(shard.encode("utf-8")).digest()
    return int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that owns it."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("give between one shard and one per slot, each once")
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be an odd prime")
    owner, left = [-1] * slots, slots
    order = sorted(range(len(shards)), key=lambda k: shards[k])  # the table doesn't depend on the order given
    wish = {k: _preference(shards[k], slots) for k in order}
    while left:
        for k in order[:left]:
            at, step = wish[k]
            while owner[at] >= 0:
                at = (at + step) % slots
            owner[at], wish[k] = k, ((at + step) % slots, step)
            left -= 1
    return owner


def shard_names(n: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def place(rows: DataFrame, key_col: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the new last columns ``slot`` and ``shard``; columns of these names are replaced.

    Equal keys go to one shard. Rows with a null key have nothing to keep them together and are
    spread by a hash of the whole row.
    """
    given = rows.drop("slot", "shard")
    whole = F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in given.columns])))
    turn = F.pmod(F.when(F.col(key_col).isNotNull(), F.xxhash64(key_col)).otherwise(whole), F.lit(slots)).cast("int")
    owners = [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, slots))]
    table = rows.sparkSession.createDataFrame(owners, "_slot int, shard string")
    placed = given.withColumn("slot", turn)
    return placed.join(F.broadcast(table), placed["slot"] == table["_slot"], "left").drop("_slot")


def write_shards(rows: DataFrame, key_col: str, shards: Sequence[str], path: str, slots: int = SLOTS, files: int = 1) -> None:
    """Write ``rows`` as Parquet with a folder for each shard, each of about ``files`` files."""
    placed = place(rows, key_col, shards, slots)
    spread = F.pmod(F.xxhash64("slot", F.lit("file")), F.lit(files))
    placed.repartition(len(shards) * files, "shard", spread).write.partitionBy("shard").parquet(path)
