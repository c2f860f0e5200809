"""Features before games count strictly earlier games only."""

from __future__ import annotations

from draftlens.plans.pregame import features_before_games
from draftlens.schema import PICK_SLOTS

SCHEMA = "gameid string, date string, side string, teamid string, result int, " + ", ".join(
    f"{p} string" for p in PICK_SLOTS)


def _game(gameid, date, blue, red, blue_win, blue_pick="Ahri", red_pick="Zed", red_date=None):
    """Two team rows of a made-up game; every team drafts one champion and leaves the other slots blank."""
    return [(gameid, date, "Blue", blue, blue_win, blue_pick, "", None, None, None),
            (gameid, red_date or date, "Red", red, 1 - blue_win, red_pick, None, None, None, "")]


def _features(spark, rows):
    return {(r["gameid"], r["teamid"]): tuple(r)[2:] for r in features_before_games(
        spark.createDataFrame(rows, SCHEMA)).collect()}


def test_features_of_a_made_up_season(spark):
    season = (_game("g1", "2026-03-01 10:00:00", "A", "B", 1)
              + _game("g2", "2026-03-01 10:00:00", "C", "D", 0)
              + _game("g3", "2026-03-01 13:00:00", "B", "A", 1, red_date="TBD")
              + _game("g4", "2026-03-03 10:00:00", "A", "C", 0, blue_pick="Zed")
              + _game("g5", "TBD", "A", "B", 1))
    got = _features(spark, season)
    assert set(g for g, _ in got) == {"g1", "g2", "g3", "g4"}
    # Games at the same time do not see each other.
    assert got["g1", "A"] == (0, None, None, 0, 0, None, 1) and got["g2", "D"] == (0, None, None, 0, 0, None, 1)
    assert got["g3", "A"] == (1, 1.0, 3.0, 1, 1, 0.5, 0)
    assert got["g4", "A"] == (2, 0.5, 45.0, 0, 0, 1 / 3, 0)
    later = _features(spark, season + _game("g6", "2026-03-04 10:00:00", "A", "C", 1))
    assert {k: v for k, v in later.items() if k[0] != "g6"} == got


def test_no_games_give_no_rows(spark):
    assert _features(spark, []) == {}
