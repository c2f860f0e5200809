"""Each dashboard filter on small invented model rows, NULL attributes included."""

from __future__ import annotations

import datetime as dt

from draftlens.plans.dashboard import SliceFilter, slice_picks

PICK_SCHEMA = ("gameid string, league string, split string, patch string, side string, teamname string, "
               "result int, pick_order int, champion string")


def _frames(spark):
    # Invented picks, games and champions for the test.
    picks = spark.createDataFrame([
        ("G1", "LCK", "Spring", "16.01", "Blue", "A", 1, 1, "Ahri"),
        ("G1", "LCK", "Spring", "16.01", "Red", "B", 0, 1, "Zed"),
        ("G2", "LEC", "Summer", "16.10", "Blue", "C", 0, 2, "Ahri"),
        ("G3", None, "Spring", "16.1", "Red", "D", 1, 3, "Lulu"),
        ("G4", "MSI 2026", None, None, "Blue", "E", 1, 1, "Zed"),
    ], PICK_SCHEMA)
    games = spark.createDataFrame([
        ("G1", dt.date(2026, 3, 2)), ("G2", dt.date(2026, 7, 1)), ("G3", None), ("G4", dt.date(2026, 5, 5)),
        ("G4", dt.date(2026, 9, 9)),
    ], "gameid string, date date")
    champions = spark.createDataFrame([("Ahri", "mid"), ("Zed", "mid"), ("Lulu", "sup")],
                                      "champion_name string, primary_role string")
    return picks, games, champions


def _games_of(spark, f):
    picks, games, champions = _frames(spark)
    return sorted((r["gameid"], r["champion"]) for r in slice_picks(picks, games, champions, f).collect())


def test_no_filter_keeps_every_pick(spark):
    assert len(_games_of(spark, SliceFilter())) == 5


def test_attribute_filters_and_nulls(spark):
    assert _games_of(spark, SliceFilter(leagues=("LCK",))) == [("G1", "Ahri"), ("G1", "Zed")]
    assert _games_of(spark, SliceFilter(splits=("Spring",))) == [("G1", "Ahri"), ("G1", "Zed"), ("G3", "Lulu")]
    assert _games_of(spark, SliceFilter(patches=("16.01",))) == [("G1", "Ahri"), ("G1", "Zed")]
    assert _games_of(spark, SliceFilter(regions=("International",))) == [("G4", "Zed")]
    assert _games_of(spark, SliceFilter(regions=("Other",))) == []


def test_date_range_uses_any_game_row_and_roles_narrow_champions(spark):
    in_may = SliceFilter(date_from=dt.date(2026, 5, 1), date_to=dt.date(2026, 5, 31))
    assert _games_of(spark, in_may) == [("G4", "Zed")]
    assert _games_of(spark, SliceFilter(roles=("sup",))) == [("G3", "Lulu")]
    both = SliceFilter(leagues=("LCK", "LEC"), roles=("mid",), date_from=dt.date(2026, 1, 1))
    assert _games_of(spark, both) == [("G1", "Ahri"), ("G1", "Zed"), ("G2", "Ahri")]
