"""Deduplication, decontamination and quality scores on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import decontamination, line_dedup, quality, simhash_dedup
from encore.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_connected_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 140)} | {7: 7}
    assert {r["node"]: r["component"] for r in found} == want
    assert len(found) == len(want)


def test_near_codewords_meet_for_words_one_bit_apart():
    rng = np.random.default_rng(1)
    given = rng.integers(0, 1 << 23, 5000)
    near = simhash_dedup.near_codewords(given)
    other = simhash_dedup.near_codewords(given ^ (1 << rng.integers(0, 23, 5000)))
    assert (near[:, :1] == other).any(axis=1).all()


def test_links_find_every_pair_of_up_to_three_bits(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {int(x) for x in base}
    for k in range(1, 5):
        for x in base:
            for bit in rng.choice(64, k, replace=False):
                x ^= np.uint64(1) << np.uint64(bit)
            prints.add(int(x))
    prints = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = simhash_dedup.links(spark.createDataFrame([(x,) for x in prints], "print long")).distinct().collect()
    near = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(r["a"], r["b"]) for r in found} == near and near


def test_near_duplicates_with_odd_rows(spark):
    text = words(1, 400)
    rows = [(5, text), (3, text.upper()), (9, words(2, 400)), (4, None), (2, ""), (8, " \n"), (7, "two words"), (7, "two words")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("component_id", F.lit("clash"))
    found = simhash_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == {5: 3, 3: 3, 9: 9, 4: 2, 2: 2, 8: 2, 7: 7}
    assert {r["fingerprint"] for r in found if r["doc_id"] in (2, 4, 8)} == {"0" * 16}
    kept = simhash_dedup.keep_first(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 7, 9]
    assert kept.columns == docs.columns
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_rows_are_judged_one_by_one_whatever_their_ids(spark):
    text, other, item = words(1, 400), words(2, 400), words(3, 20)
    rows = [(None, text), (4, text), (4, text), (None, other), (None, other), (4, words(4, 400)), (None, words(5, 400))]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = [tuple(r) for r in simhash_dedup.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[1], rows[3], rows[5], rows[6]], key=str)
    leaks = [(None, f"a {item} b"), (4, f"c {item} d")]
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    clean = decontamination.drop_contaminated(spark.createDataFrame(rows + leaks, SCHEMA), bench)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows, key=str)
    junk = lambda i: " ".join(w + "$$$" for w in words(i, 60).split())
    marked = spark.createDataFrame([(i, words(i, 60) if i % 2 else junk(i)) for i in range(10, 400)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 400)], "doc_id long, quality int")
    odd = [(None, junk(1)), (None, words(6, 60)), (11, junk(2))]
    good = quality.keep_accepted(marked.union(spark.createDataFrame(odd, SCHEMA)), labels).collect()
    assert {tuple(r) for r in good} & {*odd} == {odd[1]} and 11 in {r["doc_id"] for r in good}


def test_line_runs_match_a_search_of_all_runs(spark):
    rng = random.Random(3)
    lines = [words(i, rng.choice([1, 3, 8, 20])) for i in range(12)]
    docs = {d: [rng.choice(lines) if rng.random() < 0.8 else words(1000 + d * 99 + i, 5) for i in range(rng.randint(0, 14))] for d in range(60)}
    frame = spark.createDataFrame([(d, "\n".join(x)) for d, x in docs.items()], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeats(frame, min_words=25).collect()}
    # Every run of enough words, whatever its length, at its first place.
    first: dict[tuple, tuple] = {}
    runs = [(d, i, j) for d, x in docs.items() for i in range(len(x)) for j in range(i + 1, len(x) + 1) if sum(len(y.split()) for y in x[i:j]) >= 25]
    for d, i, j in runs:
        first.setdefault(tuple(docs[d][i:j]), (d, i, j))
    for d, x in docs.items():
        cut = set()
        for e, i, j in runs:
            f = first[tuple(docs[e][i:j])]
            if e == d and (f[0] != d or f[2] <= i):
                cut.update(range(i, j))
        assert got[d] == "\n".join(y for i, y in enumerate(x) if i not in cut)


def test_line_dedup_with_odd_rows(spark):
    passage = words(5, 60)
    rows = [(1, f"{words(1, 9)}\n{passage}"), (2, f"{passage}\n\n{words(2, 9)}\n"), (3, passage), (4, None), (5, ""), (6, "same line"), (7, "same line"), (1, f"{words(1, 9)}\n{passage}"), (None, words(6, 70))]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"cuts": F.lit(1), "id": F.lit("x")})
    found = line_dedup.delete_repeats(docs)
    assert found.columns == [*docs.columns, "deleted_lines"]
    got = [(r["doc_id"], r["text"], r["deleted_lines"]) for r in found.collect()]
    want = [(1, rows[0][1], 0)] * 2 + [(2, f"\n{words(2, 9)}\n", 1), (3, "", 1), (4, None, 0), (5, "", 0), (6, "same line", 0), (7, "same line", 0), (None, words(6, 70), 0)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert line_dedup.delete_repeats(docs.limit(0)).count() == 0


def edit_distance(item: str, text: str, anchored: bool) -> int:
    before = [j if anchored else 0 for j in range(len(text) + 1)]
    for i, a in enumerate(item, 1):
        now = [i]
        for j, b in enumerate(text, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (a != b)))
        before = now
    return min(before)


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(500):
        item = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 20)))
        for anchored in (False, True):
            assert decontamination.closest_end(item, text, anchored)[0] == edit_distance(item, text, anchored)


@pytest.mark.parametrize("block_chars", [150, 10**6])
def test_benchmark_items_with_changes_are_found(spark, block_chars):
    item, other = words(10, 20), words(11, 20)
    changed = item[:30] + "XY" + item[31:70] + item[73:]  # 1 replaced, 1 added, 3 left out
    rows = [(1, f"{words(1, 50)} {item.upper()} {words(2, 5)}"), (2, f"a {changed}."), (3, words(3, 90)), (4, None), (5, ""), (6, f"{other}\n{item} {other}"), (7, item[:70])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("item_id", F.lit("clash"))
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (None, "short")], "item_id int, text string")
    found = decontamination.find_items(docs, bench, block_chars=block_chars).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (6, 1), (6, 2), (6, 2)]
    texts = dict(rows)
    assert all(texts[r["doc_id"]][r["start"] : r["end"]].lower() in (item, other) for r in found if not r["edits"])
    assert {r["edits"] for r in found if r["doc_id"] == 2} == {5}
    kept = decontamination.drop_contaminated(docs, bench)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 7]
    assert decontamination.find_items(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Q: Who was\nAda? A: x"), (2, "who was adam"), (3, "who wasn ada?"), (4, "天空为什么是蓝色的")], SCHEMA)
    bench = spark.createDataFrame([(1, " who was Ada"), (2, "为什么是蓝色"), (3, " \n")], "item_id int, text string")
    found = decontamination.find_items(docs, bench).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 14, 0), (4, 2, 2, 8, 0)]


@pytest.mark.parametrize("size", [12, 13, 23, 24, 25, 26])
def test_the_edit_budget_grows_evenly_with_an_items_length(spark, size):
    item = "who met ada at dawn in rome"[:size].strip().ljust(size, "x")
    edits = int(size * decontamination.EDIT_SHARE)
    change = lambda n: "".join("#" if i in range(1, 2 * n, 2) else c for i, c in enumerate(item))
    docs = spark.createDataFrame([(n, f"so, {change(n)}?") for n in range(4)], SCHEMA)
    found = decontamination.find_items(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert sorted((r["doc_id"], r["edits"]) for r in found) == [(n, n) for n in range(edits + 1)]


@pytest.mark.parametrize("size", [60, 64, 65, 70])
def test_compression_is_measured_at_every_length(size):
    plain = quality.text_statistics("ab " * (size // 3))
    mixed = quality.text_statistics(hashlib.sha512(b"1").hexdigest()[:size])
    packed = len(quality.BYTE_CLASSES) + 6
    assert plain[packed] < 0.5 < mixed[packed]


def test_quality_scores_on_held_out_documents(spark):
    rng = random.Random(6)
    good = lambda i: ". ".join(words(i * 50 + k, 9).capitalize() for k in range(rng.randint(2, 20))) + "."
    bad = lambda i: " ".join(w + "$$$" for w in words(i, rng.randint(20, 90)).split()) if i % 4 else "!! ".join(words(i, 8).upper().split()) * 9
    rows = [(i, good(i) if i % 2 else bad(i)) for i in range(600)] + [(1000, None), (1001, ""), (1002, " ")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(400)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_documents(docs, labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(400, 600)]) > 0.97
    assert scores[1000] == scores[1001] == scores[1002]
    kept = quality.keep_accepted(docs, labels)
    assert kept.columns == docs.columns
    assert {r["score"] for r in quality.score_documents(docs.limit(5), labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(docs.limit(0), labels).count() == 0


def test_isotonic_curve_pools_neighbours_that_fall():
    x, y = quality.isotonic_curve(np.array([0.0, 1, 2, 3]), np.array([0.0, 8, 4, 10]), np.array([10.0, 10, 10, 10]))
    assert x.tolist() == [-1, 0, 1.5, 3, 4]
    assert np.allclose(y, [0, 0.001, 0.6, 0.999, 1], atol=2e-3)


def test_fingerprints_equal_a_plain_count_of_bits():
    rng = random.Random(12)
    texts = ["", " \t\n", "One", "one two", "Ä é x Y", "a a a a a a", " ".join(rng.choices(["Red", "GREEN", "blue\n", "é"], k=70_000))]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 30))) for _ in range(50)]
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.fingerprint(text) == want
