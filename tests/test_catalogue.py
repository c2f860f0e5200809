"""Catalogue tables bucketed by game: joins without an exchange, replacements that readers never see half done."""

from __future__ import annotations

import pytest

from draftlens.plans import reference_sql
from draftlens.plans.game_states import FACTS, player_form_by_game_state, player_states, store_facts_by_game
from draftlens.plans.model import MatchModel
from draftlens.session import work_dir
from draftlens.sources.catalogue import buckets_for, replace_bucketed
from tests.compare import assert_same_bag
from tests.conftest import duck_for


def test_bucket_numbers_follow_the_table():
    assert [buckets_for(n, 10) for n in (0, 1, 10, 11, 20, 21, 40, 41, 1000)] == [1, 1, 1, 2, 2, 4, 4, 8, 128]


def test_stored_facts_are_joined_where_they_lie(spark, small_dir):
    model = MatchModel.from_dir(spark, small_dir)
    folder = work_dir(spark, "catalogue")
    facts = store_facts_by_game(model, FACTS, "joined_", folder)
    again = store_facts_by_game(model, FACTS, "joined_", folder)
    for name in FACTS:
        built = getattr(model, name)
        assert again[name].schema.simpleString() == built.schema.simpleString()
        assert again[name].exceptAll(built).isEmpty() and built.exceptAll(again[name]).isEmpty()
        assert facts[name].exceptAll(again[name]).isEmpty()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        players, teams = again["fact_player_game"], again["fact_team_game"]
        for joined, exchanges in ((players.join(teams, "gameid"), 0), (player_states(players, teams), 1)):
            # The one exchange of the player states is that of their closing aggregate.
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and plan.count("Exchange ") == exchanges
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_failed_replacement_leaves_the_table_as_it_was(spark):
    folder = work_dir(spark, "catalogue")
    replace_bucketed(spark.range(100), "kept_numbers", "id", 4, folder)
    with pytest.raises(Exception, match="stopped half-way"):
        replace_bucketed(spark.range(50).selectExpr("IF(id = 49, raise_error('stopped half-way'), id) AS id"),
                         "kept_numbers", "id", 4, folder)
    assert spark.table("kept_numbers").count() == 100


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_player_form_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    # Ten digits: an average over 2, 4, 8... games can lie right between two shorter numbers.
    assert_same_bag(player_form_by_game_state(spark, data_dir), duck_for(data_dir),
                    reference_sql.PLAYER_FORM_BY_GAME_STATE, digits=10)
