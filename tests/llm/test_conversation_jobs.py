"""Repair of conversations and the trie of their beginnings, on small made-up chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from encore.llm import conversation_repair as cr
from encore.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([(*r, 0) for r in rows], schema).repartition(3)


# --- repair ---------------------------------------------------------------------------


def cheapest(turns, costs):
    """(cost, initials) over every way to edit ``turns`` (role, fault), with up to two insertions at any place."""
    best = None
    places = [i + e for i in ("", "I", "II") for e in "DKR"]
    for ways in itertools.product(places, repeat=len(turns)):
        for tail in ("", "I", "II"):
            options = [[]]
            cost = 0
            for (role, fault), way in zip(turns + [(None, None)], [*ways, tail]):
                for edit in way:
                    cost += {"I": costs.insert, "D": costs.delete, "K": 0, "R": costs.rerole}[edit]
                    if edit in "KR" and fault in ("blank", "duplicate"):
                        cost += 10**6
                    cost += costs.truncated * (edit in "KR" and fault == "truncated")
                    if edit == "K":
                        options = [[*o, role[:1] or "-"] for o in options]
                    elif edit != "D":
                        options = [[*o, r] for o in options for r in "ua"]
            if any(re.fullmatch("(s?(ua)+)?", "".join(o)) for o in options):
                found = cost, "".join(ways) + tail
                best = found if best is None or found < best else best
    return best


@pytest.mark.parametrize("costs", [cr.Costs(), cr.Costs(1, 3, 1, 1), cr.Costs(2, 2, 2, 0), cr.Costs(0, 1, 1, 2)])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(costs):
    rng = random.Random(4)
    kinds = [None, None, None, "blank", "duplicate", "truncated"]
    for size in [0, 1, 1, *[2] * 20, *[3] * 25]:
        turns = [(rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(kinds)) for _ in range(size)]
        search = cr.Search(costs)
        edits = [e for i, (role, fault) in enumerate(turns) for e in search.add((i, fault, role, "t"))] + search.finish()
        assert (sum(e[6] for e in edits), "".join(e[3] for e in edits)) == cheapest(turns, costs), turns
        kept = "".join(e[4][0] for e in edits if e[3] != "D")
        assert re.fullmatch("(s?(ua)+)?", kept)


def test_certain_edits_leave_the_search_early():
    search, most = cr.Search(cr.Costs()), 0
    for i in range(20_000):
        search.add((i, None, "user" if i % 2 == 0 else "assistant", "Fine."))
        most = max(most, search.waiting)
    assert most <= 16
    # Only the end of a run of user turns tells which of two ways is the cheapest.
    search, edits = cr.Search(cr.Costs()), []
    for i in range(5_001):
        edits += search.add((i, None, "user", "Fine."))
    edits += search.finish()
    assert "".join(e[3] for e in edits) == "D" + "KR" * 2_500


def test_faults_edits_and_summaries(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Because."),
        (2, None, "user", "Hello."),
        (2, 3, "user", "Hello."),
        (2, 3, "assistant", " \t\n"),
        (2, 6, "assistant", "It ends in the midd"),
        (3, 0, None, None),
        (None, 0, "user", "A!"),
        (None, 1, "assistant", "B! \n"),
        (4, 0, "user", "Separator  after a stop. "),
    ]
    edits = cr.repair(frame(spark, rows))
    assert [(r["fault"], r["edit"]) for r in edits.where("conv_id = 2").collect()] == [
        (None, "D"), ("blank", "D"), ("duplicate", "D"), ("truncated", "D")
    ]
    got = {r[0]: tuple(r)[1:] for r in cr.summaries(edits).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:Because.")),
        2: (2, 1, 1, 1, 0, 8, "DDDD", digest()),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        4: (0, 0, 0, 1, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:A!", "assistant:B! \n")),
    }
    assert cr.summaries(cr.repair(frame(spark, rows).limit(0))).count() == 0


def test_long_conversations_and_costs(spark):
    long_text = "word " * 40_000 + "."
    rows = [(9, i, "user" if i % 2 == 0 else "assistant", f"{i}. {long_text if i == 7 else 'ok.'}") for i in range(9_001)]
    got = cr.summaries(cr.repair(frame(spark, rows))).first()
    assert (got["cost"], len(got["audit"]), got["audit"].count("D")) == (2, 9_001, 1)
    with pytest.raises(ValueError, match="inserting"):
        cr.Costs(insert=0)


# --- trie of beginnings -----------------------------------------------------------------


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The trie worked out from lists of members."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        found.add((min(inside), len(node), parent, len(inside), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("merged_ranges", [2, 64])
def test_trie_equals_one_made_from_lists(spark, monkeypatch, merged_ranges):
    monkeypatch.setattr(pt, "MERGED_RANGES", merged_ranges)
    rng = random.Random(merged_ranges)
    conversations = {i * 7919: [("user", rng.choice("aé")) for _ in range(rng.randint(0, 6))] for i in range(120)}
    conversations |= {10**6 + i: [("user", "a"), ("user", "a"), ("assistant", "hot")] for i in range(70_000, 70_100)}
    conversations |= {3: [("us", "era")], 4: [("user", "a")], 5: []}
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in pt.prefix_trie(frame(spark, rows), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == trie(conversations)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (2, -1, "", ""), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, 0, "user", "x")]
    got = {tuple(r) for r in pt.prefix_trie(frame(spark, rows)).collect()}
    assert got == trie({1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x"), ("user", "x")]})
    assert pt.prefix_trie(frame(spark, rows).limit(0)).count() == 0


def test_trie_of_a_conversation_saved_after_every_turn(spark):
    rows = [(c, i, "user", "long " * 9_000 if i == 5 else str(i)) for c in range(1, 150) for i in range(c)]
    got = {r["depth"]: r for r in pt.prefix_trie(frame(spark, rows)).collect()}
    assert len(got) == 150
    assert all((r["n_convs"], r["n_leaves"]) == (min(149, 150 - d), 1) for d, r in got.items())
