"""Repair of conversations whose turns were lost, emptied, repeated, cut short or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user turn and an assistant
turn, or nothing at all. Each turn can be kept, given another role or deleted, and empty turns can
be inserted; every edit has a cost, and the cheapest edits that leave a sound conversation win. Of
equally cheap ones those win whose initials (Delete, Insert, Keep, Rerole) come first in the
alphabet.

The edits are found by a Viterbi search over four states: nothing yet, after the system turn, after
a user turn, after an assistant turn. For each state the search keeps one survivor, the best edits
that end there. Survivors share their beginnings in a tree of back pointers. Each node counts what
refers to it: nodes that nothing refers to are dropped, and once every survivor descends from
one node the edits up to it are certain and leave the search. Memory thus holds the turns since the
survivors last agreed, not the conversation.

Survivors are kept in the alphabetical order of all their edits so far, so a tie between two is
settled by their whole unresolved ends without reading them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: White space, as a class of a regular expression.
SPACE = r"\x20\x09-\x0D"
#: Pairs of role initials that may follow each other.
LEGAL_PAIRS = {"su", "ua", "au"}

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that has to come next in each state when a turn is inserted or given a new role.
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEXT_STATE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns to insert in each state for a sound end.
MISSING_AT_END = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


@dataclass(frozen=True)
class Costs:
    """What each edit costs; keeping a turn is free. ``truncated`` is added for each kept turn that was cut short."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError("costs must not be negative, and inserting a turn must cost something")


def state_after(state: int, initial: str) -> int | None:
    """The state after a turn whose role begins with ``initial``, or None if it may not stand there."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    return NEXT_STATE[state] if NEXT_ROLE[state][0] == initial else None


@lru_cache(maxsize=1 << 16)
def advance(survivors: tuple[tuple[int, int], ...], initial: str, unusable: bool, truncated: bool, costs: Costs) -> tuple:
    """The survivors after one more turn, and how each of them came about.

    ``survivors`` are (state, cost above the cheapest) in the alphabetical order of their edits.
    Returns the new survivors in that form and, for each, (index of its ancestor, its new edits).
    """
    best: dict[int, tuple[int, int, str]] = {}

    def offer(state: int | None, *way) -> None:
        if state is not None and (state not in best or way < best[state]):
            best[state] = way

    for index, (state, cost) in enumerate(survivors):
        offer(state, cost + costs.delete, index, "D")
        if unusable:
            continue
        cost += costs.truncated * truncated
        for inserted in ("", "I", "II"):  # a third insertion would lead to the state after the first
            offer(state_after(state, initial), cost, index, inserted + "K")
            offer(NEXT_STATE[state], cost + costs.rerole, index, inserted + "R")
            state, cost = NEXT_STATE[state], cost + costs.insert
    # From a sound end, any later turns can be treated as from another state at a bounded extra cost. A
    # survivor that is dearer than that can never win, and would keep the others from agreeing.
    sound = min(cost + MISSING_AT_END[s] * costs.insert for s, (cost, _, _) in best.items())
    extra = {NOTHING: costs.delete, SYSTEM: 0, USER: costs.insert, ASSISTANT: 0}
    best = {s: way for s, way in best.items() if way[0] <= sound + extra[s]}
    least = min(cost for cost, _, _ in best.values())
    ordered = sorted(best.items(), key=lambda b: b[1][1:])
    return tuple((s, cost - least) for s, (cost, _, _) in ordered), tuple((i, edits) for _, (_, i, edits) in ordered)


class Node:
    """Edits at one turn, with the number of later nodes and survivors that rest on them."""

    __slots__ = ("parent", "edits", "turn", "references")

    def __init__(self, parent: Node | None, edits: str, turn: tuple | None):
        self.parent, self.edits, self.turn, self.references = parent, edits, turn, 0
        if parent:
            parent.references += 1


def release(node: Node | None) -> None:
    """Give up one reference to ``node``; what nothing refers to any more goes as well."""
    while node:
        node.references -= 1
        if node.references:
            break
        node = node.parent


class Search:
    """The search over one conversation: ``add`` each turn (turn, fault, role, text), then ``finish``.

    Both return the edits that became certain, as (turn, fault, role, edit, new role, text, cost).
    """

    def __init__(self, costs: Costs):
        self.costs = costs
        self.root = Node(None, "", None)
        self.root.references = 1
        self.survivors, self.heads = ((NOTHING, 0),), [self.root]
        self.state = NOTHING  # after the last edit that became certain
        self.waiting, self.look_at = 0, 16

    def add(self, turn: tuple) -> list[tuple]:
        _, fault, role, _ = turn
        self.survivors, ways = advance(self.survivors, role[:1], fault in ("blank", "duplicate"), fault == "truncated", self.costs)
        heads = [Node(self.heads[i], edits, turn) for i, edits in ways]
        for head in heads:
            head.references += 1
        for head in self.heads:
            release(head)
        self.heads = heads
        self.waiting += 1
        # Looking only after as many turns as were left last time keeps the work in proportion.
        return self.settled() if self.waiting >= self.look_at else []

    def settled(self) -> list[tuple]:
        path, node = [], self.heads[0]
        while node is not self.root:
            path.append(node)
            node = node.parent
        found: list[tuple] = []
        while path and self.root.references == 1:
            self.root = path.pop()
            self.root.parent = None
            found += self.replay(self.root.edits, self.root.turn)
            self.root.turn = None
        self.waiting = len(path)
        self.look_at = max(16, 2 * self.waiting)
        return found

    def finish(self) -> list[tuple]:
        ends = [(cost + MISSING_AT_END[s] * self.costs.insert, i) for i, (s, cost) in enumerate(self.survivors)]
        _, chosen = min(ends)
        last = self.survivors[chosen][0]
        for i, head in enumerate(self.heads):
            if i != chosen:
                release(head)
        self.heads = [self.heads[chosen]]
        return self.settled() + self.replay("I" * MISSING_AT_END[last], None)

    def replay(self, edits: str, turn: tuple | None) -> list[tuple]:
        """The rows of certain edits, with the roles that they lead to."""
        found = []
        for edit in edits:
            if edit == "I":
                number, fault, role, text = None, None, None, ""
                cost = self.costs.insert
            else:
                number, fault, role, text = turn
                cost = {"D": self.costs.delete, "K": 0, "R": self.costs.rerole}[edit]
                cost += self.costs.truncated * (fault == "truncated" and edit != "D")
            if edit == "D":
                new_role, text = None, None
            elif edit == "K":
                new_role, self.state = role, state_after(self.state, role[:1])
            else:
                new_role, self.state = NEXT_ROLE[self.state], NEXT_STATE[self.state]
            found.append((number, fault, role, edit, new_role, text, cost))
        return found


def with_faults(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(id, turn, role, text, copy, fault) with the rows of a conversation together and in order.

    ``fault`` is the first of: blank (nothing but white space), duplicate (the conversation has the
    same role and text before), truncated (no full stop, exclamation or question mark at the end).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = conversations.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        text.alias("text"),
    ).repartition("id")
    before = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    return (
        rows.withColumn("copy", F.row_number().over(before))
        .withColumn("fault", fault)
        .sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "copy")
    )


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


EDIT_COLUMNS = {
    "turn": ("long", pa.int64()),
    "fault": ("string", pa.string()),
    "role": ("string", pa.string()),
    "edit": ("string", pa.string()),
    "new_role": ("string", pa.string()),
    "text": ("string", pa.string()),
    "cost": ("long", pa.int64()),
}


def repair(
    conversations: DataFrame,
    costs: Costs = Costs(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row for each, in order.

    Columns: id_col, turn, fault, role (as given), edit (D, I, K or R), new_role, text, cost. The
    repaired conversation is the rows whose edit is not D. An inserted turn has no number, fault
    or given role; a deleted one has no new role or text. The rows of a conversation stand together
    in one partition, by turn.

    Rows without a number come first; rows with equal numbers go by role and text. A null role or
    text counts as empty. Rows with a null id form one conversation. Blank and repeated turns are
    always deleted. One task reads a conversation as a stream.
    """
    rows = with_faults(conversations, id_col, turn_col, role_col, text_col)
    names = [id_col, *EDIT_COLUMNS]
    limit = 4096

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, current, id_type = None, None, pa.int64()
        kinds = [id_type, *(k for _, k in EDIT_COLUMNS.values())]
        found: list[tuple] = []
        for batch in batches:
            kinds[0] = batch.schema.field("id").type
            columns = (batch.column(c).to_pylist() for c in ("id", "turn", "fault", "role", "text"))
            for conversation, *turn in zip(*columns):
                if search is None or conversation != current:
                    if search:
                        found += [(current, *e) for e in search.finish()]
                    search, current = Search(costs), conversation
                found += [(current, *e) for e in search.add(tuple(turn))]
                if len(found) >= limit:
                    yield _batch(found, names, kinds)
                    found = []
        if search:
            found += [(current, *e) for e in search.finish()]
        if found:
            yield _batch(found, names, kinds)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(edits, ", ".join([f"`{id_col}` {id_type}", *(f"{n} {k}" for n, (k, _) in EDIT_COLUMNS.items())]))


class Summary:
    """Counts and digests of one conversation, from its edits in order."""

    def __init__(self) -> None:
        self.turns: list[int] = []  # smallest, largest and number of different ones
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.initial: str | None = None
        self.audit: list[str] = []
        self.repaired = None

    def add(self, turn, fault, role, edit, new_role, text, cost) -> None:
        if turn is not None:
            least, most, different = self.turns or (turn, None, 0)
            self.turns = [least, turn, different + (turn != most)]
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            self.illegal += self.initial is not None and self.initial + role[:1] not in LEGAL_PAIRS
            self.initial = role[:1]
        if edit != "D":
            line = f"{new_role}:{text}".encode()
            if self.repaired is None:
                self.repaired = hashlib.sha256(line)
            else:
                self.repaired.update(b"\n" + line)
        self.audit.append(edit)
        self.cost += cost

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        digest = (self.repaired or hashlib.sha256()).hexdigest()
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), digest


SUMMARY_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s result, which has to be passed on as it is.

    Columns: the id; gaps (turn numbers missing between the smallest and the largest); the numbers of
    blank, duplicate and truncated turns; illegal (neighbouring turns as given whose roles may not
    follow each other); cost; audit (the edits' initials in order); repaired_sha256, the digest of
    the repaired turns as lines of role:text.
    """
    id_col = edits.columns[0]
    kinds = [pa.int64(), *[pa.int64()] * 6, pa.string(), pa.string()]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, current, found = None, None, []
        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if summary is None or conversation != current:
                    if summary:
                        found.append((current, *summary.row()))
                    summary, current = Summary(), conversation
                summary.add(*edit)
            if found:
                yield _batch(found, [id_col, *SUMMARY_COLUMNS], kinds)
                found = []
        if summary:
            yield _batch([(current, *summary.row())], [id_col, *SUMMARY_COLUMNS], kinds)

    id_type = edits.schema[0].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in SUMMARY_COLUMNS[:6])
    return edits.mapInArrow(summed, f"`{id_col}` {id_type}, {counts}, audit string, repaired_sha256 string")
