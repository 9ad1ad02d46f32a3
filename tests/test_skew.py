"""Results stay exact when one listener holds most changes and one song a third of plays.

All rows are made up for the test. Tables are written to Parquet so that DuckDB runs
each job's SQL form over the same data.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from encore.plans import history as hist
from encore.sources.tables import read_sources, table_path
from tests.builders import D, T, make_sources


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    rnd = random.Random(3)
    root = str(tmp_path_factory.mktemp("skewed"))
    listeners = [(i, f"L{i}", f"l{i}@x", D(2024, 1, 1)) for i in range(1, 41)]
    songs = [(i, f"s{i}", 1 + i % 4, 1 + i % 5) for i in range(1, 61)]
    plays = []
    for n in range(6000):
        song = 7 if n % 3 == 0 else rnd.randint(1, 60)  # song 7: a third of all plays
        day = D(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 180))
        plays.append((rnd.randint(1, 40), song, day, T(2025, 7, 1)))
    updates = []
    base = T(2024, 2, 1)
    for n in range(900):  # listener 1 changes constantly, often within one minute
        name = f"L1-{rnd.randint(0, 6)}"
        updates.append((1, name, "l1@x", base + dt.timedelta(seconds=37 * n)))
    for n in range(60):
        lid = rnd.randint(2, 40)
        updates.append((lid, f"N{n % 3}", None if n % 7 == 0 else f"l{lid}@x", base + dt.timedelta(days=n)))
    updates += updates[:50]  # exact repeats
    src = make_sources(
        spark,
        genre=[(i, f"G{i}") for i in range(1, 6)],
        artist=[(i, f"A{i}") for i in range(1, 5)],
        song=songs,
        listener=listeners,
        play_history=plays,
        listener_update=updates,
    )
    for name, df in src.as_dict().items():
        df.write.parquet(table_path(root, name))
    return root


def test_hot_listener_versions_are_split_across_ranges(spark, skewed_root):
    src = read_sources(spark, skewed_root)
    versions = hist.build_listener_history(src.listener, src.listener_update)
    hot = versions.filter("source_listener_id = 1")
    assert hot.select("_range").distinct().count() > 1
