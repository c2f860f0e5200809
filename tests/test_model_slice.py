"""The model under one filter, and the effect of first objectives, against plain calculations."""

from __future__ import annotations

import math

import numpy as np

from draftlens.plans import dashboard, learning
from draftlens.plans.model import MatchModel


def test_role_filter_leaves_game_counts_unchanged(spark, small_dir):
    model = MatchModel.from_dir(spark, small_dir)
    spring = dashboard.SliceFilter(splits=("Spring",))
    mid = dashboard.SliceFilter(splits=("Spring",), roles=("mid",))
    every = {r["champion"]: r for r in dashboard.sliced_champions(dashboard.slice_model(model, spring)).collect()}
    only = {r["champion"]: r for r in dashboard.sliced_champions(dashboard.slice_model(model, mid)).collect()}
    roles = {r["champion_name"]: r["primary_role"] for r in model.dim_champion.collect()}
    assert only == {c: r for c, r in every.items() if roles.get(c) == "mid"} and only
    picks = [r for r in model.fact_draft_pick.collect() if r["split"] == "Spring"]
    for champion, row in every.items():
        mine = [r["result"] for r in picks if r["champion"] == champion]
        assert (row["picks"], row["wins"]) == (len(mine), sum(mine))


def test_objective_effects_maximise_the_penalised_likelihood(spark):
    # Invented games: the team with the first dragon wins three of four, first blood is taken by turns.
    rows = []
    for g in range(40):
        blue = int(g % 4 != 0)
        rows += [(f"g{g}", "Blue", blue, g % 2, 1, 0, 0), (f"g{g}", "Red", 1 - blue, 1 - g % 2, 0, 0, 0)]
    rows += [("one side", "Blue", 1, 1, 1, 1, 1), ("unknown", "Blue", 1, None, 1, 1, 1), ("unknown", "Red", 0, 0, 0, 0, 0)]
    columns = "gameid string, side string, result int, firstblood int, firstdragon int, firstherald int, firstbaron int"
    got = {r["objective"]: r for r in learning.objective_effects(spark.createDataFrame(rows, columns)).collect()}
    assert {k: r["games"] for k, r in got.items()} == {
        "first_blood": 40, "first_dragon": 40, "first_herald": 0, "first_baron": 0}
    assert got["first_herald"]["odds_ratio"] == 1
    x = np.array([[1, 2 * (g % 2) - 1, 1] for g in range(40)], dtype=float)
    y = np.array([g % 4 != 0 for g in range(40)], dtype=float)
    b = np.zeros(3)
    for _ in range(20000):
        b -= 0.02 * (x.T @ (1 / (1 + np.exp(-x @ b)) - y) + b)
    assert math.isclose(got["first_blood"]["odds_ratio"], math.exp(b[1]), rel_tol=1e-6)
    assert math.isclose(got["first_dragon"]["odds_ratio"], math.exp(b[2]), rel_tol=1e-6)
    none = learning.objective_effects(spark.createDataFrame([], columns)).collect()
    assert [(r["games"], r["odds_ratio"]) for r in none] == [(0, 1.0)] * 4
