"""Summary reports over the model: reconciliation and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions import pct
from draftlens.operators.ranking import top_k, top_n_within
from draftlens.plans.model import MatchModel


def reconcile_games(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Summed per-row total_games of the statistics beside the true distinct game count.

    The sum overcounts by design (each scope total repeats on every champion
    row); both sides are one-row aggregates, so the cross join is 1 x 1.
    """
    summed = stats.agg(F.sum("total_games").cast("long").alias("summed_total_games"))
    distinct = teams.agg(F.count_distinct("gameid").cast("long").alias("distinct_games"))
    return summed.crossJoin(distinct)


def champions_by_average_presence(stats: DataFrame, k: int = 5) -> DataFrame:
    """Champions ranked by the unweighted mean presence over their scopes.

    The mean is taken over integer tenths (presence is stored to one decimal),
    so it does not depend on the order in which partial sums are combined.
    """
    tenths = F.round(F.col("presence_pct") * 10).cast("long")
    per = stats.groupBy("champion").agg(
        F.sum("picks").cast("long").alias("picks"),
        F.sum("bans").cast("long").alias("bans"),
        F.sum(tenths).alias("_tenths"),
        F.count("presence_pct").alias("_scopes"),
        F.sum("wins").alias("_wins"),
    )
    per = per.select(
        "champion", "picks", "bans",
        F.round(F.try_divide(F.col("_tenths").cast("double"), F.col("_scopes")) / 10.0, 1).alias("avg_presence"),
        pct("_wins", "picks").alias("winrate"),
    )
    ranked = top_k(per, [F.col("avg_presence").desc_nulls_last(), F.col("champion").asc_nulls_last()], k)
    return ranked.select("rank", "champion", "picks", "bans", "avg_presence", "winrate")


def leagues_by_games(games: DataFrame, k: int = 8) -> DataFrame:
    """Leagues with the most game catalogue rows."""
    per = games.groupBy("league").agg(F.count(F.lit(1)).alias("games"))
    ranked = top_k(per, [F.col("games").desc(), F.col("league").asc_nulls_last()], k)
    return ranked.select("rank", "league", "games")


def best_duos(duos: DataFrame, k: int = 10) -> DataFrame:
    """Pairs with the best pooled win rate over all leagues and splits."""
    per = duos.groupBy("champ1", "champ2").agg(
        F.sum("games").cast("long").alias("games"), F.sum("wins").cast("long").alias("wins"))
    rate = F.try_divide(F.col("wins").cast("double"), F.col("games"))
    ranked = top_k(per, [rate.desc_nulls_last(), F.col("games").desc(), F.col("champ1").asc_nulls_last(),
                         F.col("champ2").asc_nulls_last()], k)
    return ranked.select("rank", "champ1", "champ2", "games", "wins", pct("wins", "games").alias("winrate_pct"))


def best_duo_per_filter(duos: DataFrame) -> DataFrame:
    """The pair with the best pooled win rate for each league, split, both and neither.

    ``all_leagues`` and ``all_splits`` tell an open filter from a missing name.
    """
    league, split, pair = F.col("league"), F.col("split"), [F.col("champ1"), F.col("champ2")]
    filters = [[league, split, *pair], [league, *pair], [split, *pair], pair]
    per = duos.groupingSets(filters, league, split, *pair).agg(
        (F.grouping("league") == 1).alias("all_leagues"), (F.grouping("split") == 1).alias("all_splits"),
        F.sum("games").cast("long").alias("games"), F.sum("wins").cast("long").alias("wins"))
    found = F.struct("champ1", "champ2", "games", "wins")
    order = F.struct(-F.col("wins") / F.col("games"), -F.col("games"), *pair)
    return per.groupBy("all_leagues", "league", "all_splits", "split").agg(F.min_by(found, order).alias("best")).select(
        "all_leagues", "league", "all_splits", "split", "best.*").withColumn("winrate_pct", pct("wins", "games"))


def most_present_per_scope(stats: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most present champions of each league, split and patch."""
    present = stats.where(F.col("presence_pct").isNotNull())
    ranked = top_n_within(present, ["league", "split", "patch"],
                          [F.col("presence_pct").desc(), F.col("picks").desc(), F.col("champion").asc()], n)
    return ranked.select("league", "split", "patch", "rank", "champion", "presence_pct", "picks", "bans")


def games_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed statistics game totals versus distinct games."""
    m = MatchModel.from_dir(spark, data_dir)
    return reconcile_games(m.fact_champion_stats, m.fact_team_game)


def top_champions_by_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five champions with the highest average presence."""
    return champions_by_average_presence(MatchModel.from_dir(spark, data_dir).fact_champion_stats)


def top_leagues_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight leagues with the most games."""
    return leagues_by_games(MatchModel.from_dir(spark, data_dir).dim_game)


def top_duos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best champion pairs by pooled win rate."""
    return best_duos(MatchModel.from_dir(spark, data_dir).fact_synergies_duo)


def dominant_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most present champions per league, split and patch."""
    return most_present_per_scope(MatchModel.from_dir(spark, data_dir).fact_champion_stats)


def best_duo_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best champion pair for every league and split filter."""
    return best_duo_per_filter(MatchModel.from_dir(spark, data_dir).fact_synergies_duo)
