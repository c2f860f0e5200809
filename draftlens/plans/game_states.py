"""How players do when their team is ahead, level or behind at fifteen minutes.

Player and team facts are stored bucketed by game, so joining them, here and
in any later analysis, moves no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions import pct
from draftlens.plans.model import MatchModel
from draftlens.plans.rows import distinct_complete
from draftlens.session import work_dir
from draftlens.sources.catalogue import buckets_for, replace_bucketed

FACTS = ["fact_player_game", "fact_team_game", "fact_draft_pick", "fact_draft_ban"]


def store_facts_by_game(model: MatchModel, names: list[str], prefix: str = "",
                        folder: str | None = None) -> dict[str, DataFrame]:
    """Replace the catalogue tables of the named facts, all with the same buckets of games."""
    buckets = buckets_for(model.staging.count())
    return {name: replace_bucketed(getattr(model, name), prefix + name, "gameid", buckets, folder) for name in names}


def player_states(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Per player and state of the team's gold at fifteen minutes: results, damage and share of the team's kills.

    Games without a known gold lead are left out.  Kills and assists count
    toward the share only where the team's kills are known.
    """
    lead = F.col("gold_diff15")
    state = F.when(lead > 0, "ahead").when(lead < 0, "behind").otherwise("level")
    leads = teams.where(lead.isNotNull()).select(
        F.col("gameid").alias("_game"), F.col("side").alias("_side"), "team_kills", state.alias("state"))
    # Spark moves rows for a second equality key; a range of one side lets them meet in the buckets of their game.
    per = players.select("gameid", "side", "playername", "result", "kp_raw", "dpm").join(
        leads, (F.col("gameid") == F.col("_game")) & F.col("side").between(F.col("_side"), F.col("_side")))
    known = F.col("kp_raw").isNotNull() & F.col("team_kills").isNotNull()
    return per.groupBy("playername", "state").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") == 1).alias("wins"),
        F.avg("dpm").alias("avg_dpm"),
        F.sum(F.when(known, F.col("kp_raw"))).alias("_part"), F.sum(F.when(known, F.col("team_kills"))).alias("_all"),
    ).select("playername", "state", "games", "wins", pct("wins", "games").alias("winrate_pct"), "avg_dpm",
             pct("_part", "_all").alias("kill_participation_pct"))


def player_form_by_game_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the player and team facts by game and compare players ahead, level and behind."""
    facts = store_facts_by_game(MatchModel(distinct_complete(spark, data_dir)), FACTS[:2], "match_",
                                work_dir(spark, "facts-by-game"))
    return player_states(facts["fact_player_game"], facts["fact_team_game"])
