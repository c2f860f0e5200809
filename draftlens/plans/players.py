"""Player analyses: season totals, champion pools, early leads, rolling form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions import game_time, pct
from draftlens.operators.reshape import filled
from draftlens.plans.model import complete_rows, player_rows
from draftlens.plans.rows import distinct_player_rows
from draftlens.sources.tables import read_match_rows, read_table

FORM_WINDOW = 10


def career_totals(players: DataFrame) -> DataFrame:
    """Season totals per player id."""
    rows = players.where(F.col("playerid").isNotNull())
    per = rows.groupBy("playerid").agg(
        F.min("playername").alias("playername"),
        F.count_distinct("gameid").alias("games"),
        F.sum("result").cast("long").alias("wins"),
        F.sum("kills").cast("long").alias("kills"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.sum("assists").cast("long").alias("assists"),
        F.count_distinct(F.when(F.col("champion") != "", F.col("champion"))).alias("champions"),
        F.count_distinct("teamid").alias("teams"),
    )
    kda = F.round(F.try_divide((F.col("kills") + F.col("assists")).cast("double"), F.greatest("deaths", F.lit(1))), 2)
    return per.select("playerid", "playername", "games", "wins", "kills", "deaths", "assists", kda.alias("kda"),
                      "champions", "teams")


def champion_pools(players: DataFrame) -> DataFrame:
    """Each player's champions with games, wins, win rate and rank by games."""
    rows = players.where(F.col("playerid").isNotNull() & filled(F.col("champion")))
    per = rows.groupBy("playerid", "champion").agg(
        F.count(F.lit(1)).alias("games"), F.sum("result").cast("long").alias("wins"))
    w = Window.partitionBy("playerid").orderBy(F.col("games").desc(), F.col("champion").asc())
    return per.select("playerid", "champion", "games", "wins", pct("wins", "games").alias("winrate_pct"),
                      F.row_number().over(w).cast("int").alias("rank"))


def early_leads(players: DataFrame) -> DataFrame:
    """Gold and creep-score leads at 15 per player and position, and win rate when ahead."""
    rows = players.where(F.col("playerid").isNotNull() & F.col("golddiffat15").isNotNull())
    ahead = F.col("golddiffat15") > 0
    per = rows.groupBy("playerid", "position").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("golddiffat15").alias("avg_gold_diff15"),
        F.avg("csdiffat15").alias("avg_cs_diff15"),
        F.count_if(ahead).cast("long").alias("ahead"),
        F.count_if(ahead & (F.col("result") == 1)).alias("_ahead_wins"),
    )
    return per.select("playerid", "position", "games", "avg_gold_diff15", "avg_cs_diff15", "ahead",
                      pct("_ahead_wins", "ahead").alias("ahead_winrate_pct"))


def rolling_form(players: DataFrame, window_games: int = FORM_WINDOW, within: Sequence[str] = ()) -> DataFrame:
    """Rolling KDA over each player's last ``window_games`` games, game by game.

    With ``within``, games are followed separately per value of those columns.

    A player with several rows in one game keeps the lowest participant id
    (one min_by aggregate).  The rolling mean then runs in two bounded
    levels: each (player, day) collects its few games in order, and each
    day receives the player's last ``window_games - 1`` earlier games from
    the preceding days (a frame over the player's days, not over all rows).
    The window of each game is cut from that carry-over plus the day's games.
    """
    rows = players.where(F.col("playerid").isNotNull() & F.col("kills").isNotNull() & F.col("deaths").isNotNull()
                         & F.col("assists").isNotNull()).withColumn("time", game_time("date")).where(
        F.col("time").isNotNull())
    one = rows.groupBy("playerid", "gameid").agg(
        F.min_by(F.struct("time", "kills", "deaths", "assists", *within), F.col("participantid")).alias("r"))
    series = ["playerid", *within]
    games = one.select("playerid", "gameid", "r.time", *[f"r.{c}" for c in within],
                       F.try_divide((F.col("r.kills") + F.col("r.assists")).cast("double"),
                                    F.greatest(F.col("r.deaths"), F.lit(1))).alias("kda"))
    carry = window_games - 1
    per_day = games.groupBy(*series, F.to_date("time").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("time", "gameid", "kda"))).alias("g"))
    per_day = per_day.withColumn("tail", F.expr(f"slice(g, greatest(size(g) - {carry - 1}, 1), {carry})"))
    earlier = Window.partitionBy(*series).orderBy("day").rowsBetween(-carry, -1)
    with_halo = per_day.withColumn("prev", F.flatten(F.collect_list("tail").over(earlier))).selectExpr(
        *series, "g", f"slice(prev, greatest(size(prev) - {carry - 1}, 1), {carry}) AS halo")
    seq = with_halo.selectExpr(*series, "halo", "g", "posexplode(g) AS (i, game)")
    return seq.selectExpr(
        "playerid", "game.gameid AS gameid", *within,
        f"CAST(least(size(halo) + i + 1, {window_games}) AS INT) AS window_games",
        "game.kda AS kda",
        f"aggregate(slice(concat(transform(halo, x -> x.kda), transform(g, x -> x.kda)), "
        f"size(halo) + i + 2 - least(size(halo) + i + 1, {window_games}), least(size(halo) + i + 1, {window_games})), "
        f"CAST(0.0 AS DOUBLE), (acc, x) -> acc + x) / least(size(halo) + i + 1, {window_games}) AS rolling_kda",
    )


# --- (spark, data_dir) entry points ---------------------------------------------

def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per player."""
    return career_totals(distinct_player_rows(spark, data_dir))


def player_champion_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion pools per player."""
    return champion_pools(distinct_player_rows(spark, data_dir))


def player_early_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early leads per player and position."""
    return early_leads(distinct_player_rows(spark, data_dir))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling ten-game KDA per player."""
    return rolling_form(distinct_player_rows(spark, data_dir))


def player_rolling_form_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling ten-game KDA per player and position, over league and cup games."""
    columns = ["playerid", "gameid", "participantid", "position", "kills", "deaths", "assists", "date"]
    league = complete_rows(read_match_rows(spark, data_dir)).select(*columns)
    cup = read_table(spark, data_dir, "cup_player_games").select(*columns)
    return rolling_form(player_rows(league.unionByName(cup)), within=["position"])
