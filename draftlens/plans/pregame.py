"""What was known about each team before each of its games: a training table for match prediction.

Every feature counts strictly earlier games only, so rows written once stay
right when later games are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.plans.rows import distinct_team_rows, qualifying_games, team_draft
from draftlens.schema import PICK_SLOTS
from draftlens.session import work_dir
from draftlens.sources.tables import stored


def earlier_results(played: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and ``time``: ``games`` and ``wins`` at strictly earlier times, and the ``latest`` of them.

    ``played`` holds the keys, ``time`` and ``result`` (1 or 0).  Totals are
    carried from day to day and then within a day, so no task has to order
    the whole history of a champion that is in every other draft.
    """
    moments = played.groupBy(*keys, "time").agg(
        F.count(F.lit(1)).alias("games"), F.sum("result").alias("wins")).withColumn("day", F.to_date("time"))
    days = moments.groupBy(*keys, "day").agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins"), F.max("time").alias("latest"))
    past_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past_hours = Window.partitionBy(*keys, "day").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "day", F.sum("games").over(past_days).alias("_games"),
                          F.sum("wins").over(past_days).alias("_wins"), F.max("latest").over(past_days).alias("_latest"))
    today = moments.select(*keys, "day", "time", F.sum("games").over(past_hours).alias("games"),
                           F.sum("wins").over(past_hours).alias("wins"), F.max("time").over(past_hours).alias("latest"))
    none = F.lit(0).cast("long")
    return today.join(carried, [*keys, "day"]).select(
        *keys, "time",
        (F.coalesce("games", none) + F.coalesce("_games", none)).alias("games"),
        (F.coalesce("wins", none) + F.coalesce("_wins", none)).alias("wins"),
        F.coalesce("latest", "_latest").alias("latest"))


def features_before_games(teams: DataFrame) -> DataFrame:
    """One row per game and team: its record, rest, meetings with the opponent and the form of its picks.

    Games without any valid time are left out.  With nothing to count, counts
    are 0 and the other features NULL.
    """
    games = qualifying_games(teams, partly_timed=True).where(F.col("time").isNotNull())
    opponent = F.when(F.col("side") == "Blue", F.col("red_team")).otherwise(F.col("blue_team"))
    # Wall-clock times: differences do not depend on the session's time zone.
    sides = stored(
        teams.join(games, "gameid").select("gameid", F.col("time").cast("timestamp_ntz").alias("time"), "teamid",
                                           opponent.alias("opponent"), "result", *PICK_SLOTS),
        work_dir(teams.sparkSession, "played-sides"))
    record = earlier_results(sides, ["teamid"]).select(
        "teamid", "time", F.col("games").alias("games_before"),
        F.try_divide("wins", "games").alias("winrate_before"),
        (F.timestamp_diff("SECOND", F.col("latest"), F.col("time")) / 3600).alias("rest_hours"))
    meetings = earlier_results(sides, ["teamid", "opponent"]).select(
        "teamid", "opponent", "time", F.col("games").alias("met_before"), F.col("wins").alias("met_wins_before"))
    picks = team_draft(sides, ["gameid", "teamid", "time", "result"], bans=False)
    form = earlier_results(picks, ["champion"]).where("games > 0").select(
        "champion", "time", (F.col("wins") / F.col("games")).alias("share"))
    drafts = picks.join(form, ["champion", "time"]).groupBy("gameid", "teamid").agg(
        F.avg("share").alias("picks_winrate_before"))
    return sides.join(record, ["teamid", "time"]).join(meetings, ["teamid", "opponent", "time"]).join(
        drafts, ["gameid", "teamid"], "left").select(
        "gameid", "teamid", "games_before", "winrate_before", "rest_hours", "met_before", "met_wins_before",
        "picks_winrate_before", F.col("result").cast("int").alias("result"))


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every team before each of its games."""
    return features_before_games(distinct_team_rows(spark, data_dir))
