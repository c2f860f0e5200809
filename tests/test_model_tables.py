"""Model tables against the DuckDB reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from draftlens.plans import model
from draftlens.plans import reference_sql as ref
from tests.compare import assert_same_bag
from tests.conftest import duck_for

CASES = {
    "staging_complete_rows": ref.STAGING_COMPLETE_ROWS,
    "dim_game": ref.DIM_GAME,
    "dim_league": ref.DIM_LEAGUE,
    "dim_date": ref.DIM_DATE,
    "dim_champion": ref.DIM_CHAMPION,
    "fact_player_game": ref.FACT_PLAYER_GAME,
    "fact_team_game": ref.FACT_TEAM_GAME,
    "fact_draft_pick": ref.FACT_DRAFT_PICK,
    "fact_draft_ban": ref.FACT_DRAFT_BAN,
    "fact_champion_stats": ref.FACT_CHAMPION_STATS,
    "champion_stats_with_ban_only": ref.CHAMPION_STATS_WITH_BAN_ONLY,
    "champion_stats_null_safe": ref.CHAMPION_STATS_NULL_SAFE,
    "fact_synergies_duo": ref.FACT_SYNERGIES_DUO,
    "synergy_trios": ref.SYNERGY_TRIOS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_table_matches_reference(spark, sf_dir, name):
    assert_same_bag(getattr(model, name)(spark, sf_dir), duck_for(sf_dir), CASES[name])


@pytest.mark.parametrize("name", ["dim_date", "dim_champion", "fact_champion_stats", "champion_stats_with_ban_only",
                                  "champion_stats_null_safe", "fact_synergies_duo", "synergy_trios"])
def test_model_table_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_bag(getattr(model, name)(spark, odd_dir), duck_for(odd_dir), CASES[name])
