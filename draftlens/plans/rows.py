"""Row selections shared by the per-entity analyses.

Most analyses count each delivered row once: ``distinct_complete`` keeps one
copy of every complete row, and the helpers below take team or player rows
from it and unpivot draft slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions import game_time
from draftlens.operators.reshape import draft_entries, filled
from draftlens.plans.model import complete_rows, player_rows, team_rows, unique_rows
from draftlens.schema import BAN_SLOTS, PICK_SLOTS
from draftlens.sources.tables import read_match_rows


def distinct_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete match rows, each distinct row once."""
    return unique_rows(complete_rows(read_match_rows(spark, data_dir)))


def distinct_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_rows(team_rows(complete_rows(read_match_rows(spark, data_dir))))


def distinct_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_rows(player_rows(complete_rows(read_match_rows(spark, data_dir))))


def team_draft(teams: DataFrame, keep: list[str], picks: bool = True, bans: bool = True) -> DataFrame:
    """Picks and/or bans of team rows: keep..., kind, slot, champion."""
    return draft_entries(teams, keep, PICK_SLOTS if picks else [], BAN_SLOTS if bans else [])


def has_champion(c: str = "champion"):
    return filled(F.col(c))


def qualifying_games(teams: DataFrame, partly_timed: bool = False) -> DataFrame:
    """Games with exactly one Blue and one Red team row, two different teams and one winner.

    One aggregate per game; output: gameid, time (parsed date text, may be
    NULL), blue_team, red_team, blue_win (1 or 0).  With ``partly_timed``, a
    game of which only one row has a valid time takes that one.
    """
    is_blue, is_red = F.col("side") == "Blue", F.col("side") == "Red"
    per = teams.groupBy("gameid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_blue).alias("blues"),
        F.count_if(is_red).alias("reds"),
        F.max(F.when(is_blue, F.col("teamid"))).alias("blue_team"),
        F.max(F.when(is_red, F.col("teamid"))).alias("red_team"),
        F.max(F.when(is_blue, F.col("result"))).alias("blue_result"),
        F.max(F.when(is_red, F.col("result"))).alias("red_result"),
        F.min(game_time("date")).alias("time"),
        F.max(game_time("date")).alias("_time_hi"),
        F.count_if(game_time("date").isNull()).alias("_untimed"),
    )
    ok = ((F.col("n") == 2) & (F.col("blues") == 1) & (F.col("reds") == 1)
          & F.col("blue_team").isNotNull() & F.col("red_team").isNotNull()
          & (F.col("blue_team") != F.col("red_team"))
          & ((F.col("blue_result") + F.col("red_result")) == 1))
    return per.where(ok).select(
        "gameid",
        F.when(F.lit(partly_timed) | (F.col("_untimed") == 0), F.col("time")).alias("time"),
        "blue_team", "red_team", F.col("blue_result").alias("blue_win"))
