"""Packing of documents into token sequences of a fixed length.

Each task reads its documents once, turns them into token ids and places them by best fit into
a bounded number of open sequences. Open sequences are kept in lists by free space, and an
integer with one bit for each free space says which lists have any: the sequence that a piece
fits best is the lowest set bit at or above the piece's length. When no open sequence has room
and all places are taken, the fullest one is closed. The pieces of a batch of rows go longest
first, so that short ones fill the gaps.

No row leaves its task, so the job has no shuffle, its memory does not depend on the input, and
a lost task is simply run again. Each task leaves about one sequence part-filled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 4096
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE vocabularies split a text before merging.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_symbols() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, for a tokenizer given as the text of its JSON file.

    A plain byte-level BPE vocabulary whose ids follow its merges gives the same ids through
    tiktoken at several times the speed; any other tokenizer runs as it is, and so does a text
    that tiktoken cannot split.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    plain = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    spec = json.loads(definition)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    usual = (
        model.get("type") == "BPE"
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space", True)
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
        and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
    )
    if not usual:
        return plain
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if any(b <= a for a, b in zip(ids, ids[1:])):
        return plain
    import tiktoken

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except Exception:
            return plain(text)

    return encode


class OpenSequences:
    """Best fit into at most ``limit`` open sequences of ``length`` tokens."""

    def __init__(self, length: int, limit: int, first_id: int = 0):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.bits = self.open = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes the next ``size`` tokens, and where they start in it."""
        if fitting := self.bits >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, sequence = self.length, self.next_id
            self.next_id += 1
        if left := free - size:
            if not self.by_free[left]:
                self.bits |= 1 << left
            self.by_free[left].append(sequence)
            self.open += 1
        return sequence, self.length - free


def piece_bounds(n: int, length: int) -> list[tuple[int, int]]:
    """(start, size) of the pieces of ``n`` tokens: all full but the first, which takes the rest."""
    first = n % length or length
    return [(0, first), *((s, length) for s in range(first, n, length))]


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """(id_col, piece, start, length, ids, sequence_id, offset): every token with its place.

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id``
    alone. Only documents of more than ``length`` tokens are cut. ``ids`` holds the piece's ids
    as little-endian unsigned 32-bit integers. The pieces of a sequence follow each other from
    offset 0 without gaps. Repeated rows and null ids are packed like any others.

    ``tokenizer_path``: a tokenizer's JSON file, by default byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names. It is read here and sent to the tasks.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [id_col, "piece", "start", "length", "ids", "sequence_id", "offset"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        places = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces: list[tuple] = []
            for k, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                pieces += [(size, k, i, start, ids[start : start + size]) for i, (start, size) in enumerate(piece_bounds(len(ids), length))]
            pieces.sort(key=lambda p: -p[0])
            for at in range(0, len(pieces), 4096):
                some = pieces[at : at + 4096]
                columns = zip(*((i, start, size, ids.tobytes(), *places.place(size)) for size, _, i, start, ids in some))
                owner = batch.column(0).take(pa.array([p[1] for p in some]))
                yield pa.record_batch([owner, *map(pa.array, columns, kinds)], names)

    given = docs.select(F.col(id_col), F.col(text_col))
    id_type = given.schema[0].dataType.simpleString()
    return given.mapInArrow(
        rows, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
