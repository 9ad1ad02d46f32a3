"""Loads that enforce the rules, reloads with new ids and merged duplicates. All rows are made up."""

from __future__ import annotations

import pytest
from encore.plans.catalog_merge import merge_duplicate_catalog
from tests.builders import D, T, make_sources


@pytest.fixture(scope="module")
def src(spark):
    return make_sources(
        spark,
        genre=[(4, "Rock"), (7, "ROCK "), (9, "Jazz")],
        artist=[(10, "Ann"), (20, None), (30, "ann  "), (40, "Bob")],
        song=[(5, "a", 10, 4), (6, "A ", 10, 9), (7, " ", 10, 4), (8, "b", 20, 4), (9, None, None, None), (11, "c", 40, 7), (12, "a", 30, 4)],
        listener=[(3, "Lee", "lee@x", D(2025, 1, 5)), (2, None, None, D(2025, 1, 9))],
        playlist=[(50, "mix", 3), (60, "x" * 101, 3), (70, "own", None)],
        playlist_song=[(50, 5), (50, 5), (50, 9), (60, 5), (70, 6)],
        play_history=[(3, 5, D(2025, 1, 7)), (3, 5, D(2025, 1, 7)), (3, 6, D(2025, 1, 7)), (2, 9, D(2025, 3, 1)), (3, None, D(2025, 1, 1)), (8, 5, D(2025, 1, 1))],
    )


def test_duplicates_merge_into_the_lowest_id(src, tmp_path):
    rows = {r.song_id: tuple(r)[1:] for r in merge_duplicate_catalog(src, str(tmp_path)).collect()}
    assert rows == {
        5: ("a", 10, 4, 3, 2, 3),
        7: (" ", 10, 4, 1, 0, 0),
        8: ("b", 20, 4, 1, 0, 0),
        9: (None, None, None, 1, 1, 1),
        11: ("c", 40, 4, 1, 0, 0),
    }
