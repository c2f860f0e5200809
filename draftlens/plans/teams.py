"""Team analyses: records, head-to-head, objectives, comebacks, streaks, game length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions import game_time, patch_major, patch_minor, pct, version_label
from draftlens.plans.rows import distinct_team_rows, qualifying_games
from draftlens.sources.tables import read_table

COMEBACK_DEFICIT = -2000.0


def blue_side_by_version(teams: DataFrame) -> DataFrame:
    """Blue side win rate per league and patch version."""
    rows = teams.where((F.col("side") == "Blue") & F.col("result").isNotNull()).select(
        "league", "result", patch_major("patch").alias("major"), patch_minor("patch").alias("minor")).where(
        F.col("major").isNotNull())
    per = rows.groupBy("league", "major", "minor").agg(
        F.count(F.lit(1)).alias("games"), F.sum("result").cast("long").alias("blue_wins"))
    return per.select("league", version_label("major", "minor").alias("patch"), "games", "blue_wins",
                      pct("blue_wins", "games").alias("blue_winrate_pct"))


def split_records(teams: DataFrame) -> DataFrame:
    """Win-loss record per league, split and team."""
    rows = teams.where(F.col("result").isNotNull())
    per = rows.groupBy("league", "split", "teamid").agg(
        F.min("teamname").alias("teamname"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == 1).cast("long").alias("wins"),
        F.count_if(F.col("result") == 0).cast("long").alias("losses"),
    )
    return per.withColumn("winrate_pct", pct("wins", "games"))


def head_to_head(games: DataFrame) -> DataFrame:
    """Results between every pair of teams that met, the pair ordered by team id."""
    a = F.least("blue_team", "red_team")
    a_won = F.when(F.col("blue_team") == a, F.col("blue_win")).otherwise(1 - F.col("blue_win"))
    per = games.groupBy(a.alias("team_a"), F.greatest("blue_team", "red_team").alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"), F.sum(a_won).cast("long").alias("team_a_wins"))
    return per.withColumn("team_b_wins", (F.col("games") - F.col("team_a_wins")).cast("long"))


def objective_profile(teams: DataFrame) -> DataFrame:
    """Per team: mean objectives and vision per game, first dragon and baron rates."""
    rows = teams.where(F.col("teamid").isNotNull())
    return rows.groupBy("teamid").agg(
        F.count_distinct("gameid").alias("games"),
        F.avg("dragons").alias("avg_dragons"),
        F.avg("barons").alias("avg_barons"),
        F.avg("heralds").alias("avg_heralds"),
        F.avg("void_grubs").alias("avg_void_grubs"),
        F.avg("towers").alias("avg_towers"),
        F.avg("visionscore").alias("avg_visionscore"),
        pct(F.count_if(F.col("firstdragon") == 1), F.count("firstdragon")).alias("first_dragon_pct"),
        pct(F.count_if(F.col("firstbaron") == 1), F.count("firstbaron")).alias("first_baron_pct"),
    )


def comebacks(teams: DataFrame, deficit: float = COMEBACK_DEFICIT) -> DataFrame:
    """How often teams trailing by ``-deficit`` gold or more at 15 minutes still win."""
    rows = teams.where(F.col("golddiffat15").isNotNull() & F.col("result").isNotNull())
    behind = F.col("golddiffat15") <= deficit
    per = rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("team_games"),
        F.count_if(behind).cast("long").alias("behind"),
        F.count_if(behind & (F.col("result") == 1)).cast("long").alias("comebacks"),
    )
    return per.withColumn("comeback_pct", pct("comebacks", "behind"))


# Run summary of a sequence of 0/1 results: length n, first f, last l, length
# of the leading run p and trailing run s, longest run of wins w and losses o.
_RUN_OF = ("named_struct('n', 1, 'f', {x}, 'l', {x}, 'p', 1, 's', 1, "
           "'w', CAST({x} = 1 AS INT), 'o', CAST({x} = 0 AS INT))")
_RUN_MERGE = """named_struct(
    'n', a.n + b.n, 'f', a.f, 'l', b.l,
    'p', CASE WHEN a.p = a.n AND a.l = b.f THEN a.n + b.p ELSE a.p END,
    's', CASE WHEN b.s = b.n AND b.f = a.l THEN b.n + a.s ELSE b.s END,
    'w', greatest(a.w, b.w, CASE WHEN a.l = 1 AND b.f = 1 THEN a.s + b.p ELSE 0 END),
    'o', greatest(a.o, b.o, CASE WHEN a.l = 0 AND b.f = 0 THEN a.s + b.p ELSE 0 END))"""


def _fold_runs(summaries: str) -> str:
    """SQL folding an ordered array of run summaries into one."""
    return f"aggregate(slice({summaries}, 2, size({summaries}) - 1), {summaries}[0], (a, b) -> {_RUN_MERGE})"


def win_streaks(teams: DataFrame) -> DataFrame:
    """Longest runs of consecutive wins and losses per team, in game time order.

    One result per (team, game) first (games whose rows disagree are left
    out).  Runs are then found in two bounded levels: each (team, day) folds
    its few games into a run summary, and each team folds its day summaries
    in day order.  No step holds a team's whole history in one group of
    games, so a team with an outsized share of rows is still spread over
    its days.
    """
    rows = teams.where(F.col("teamid").isNotNull() & F.col("result").isNotNull()).withColumn(
        "time", game_time("date")).where(F.col("time").isNotNull())
    per_game = rows.groupBy("teamid", "gameid").agg(
        F.min("result").alias("lo"), F.max("result").alias("hi"), F.min("time").alias("time")).where(
        F.col("lo") == F.col("hi")).select("teamid", "gameid", "time", F.col("lo").cast("int").alias("result"))
    per_day = per_game.groupBy("teamid", F.to_date("time").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("time", "gameid", "result"))).alias("g"))
    day_runs = per_day.selectExpr(
        "teamid", "day",
        _fold_runs("transform(g, x -> " + _RUN_OF.format(x="x.result") + ")") + " AS r")
    per_team = day_runs.groupBy("teamid").agg(F.sort_array(F.collect_list(F.struct("day", "r"))).alias("d"))
    folded = per_team.selectExpr("teamid", _fold_runs("transform(d, x -> x.r)") + " AS r")
    return folded.select("teamid", F.col("r.n").cast("long").alias("games"),
                         F.col("r.w").cast("int").alias("longest_win_streak"),
                         F.col("r.o").cast("int").alias("longest_loss_streak"))


def game_lengths(teams: DataFrame) -> DataFrame:
    """Length of each game per league it is listed under: the smallest team-row length."""
    return teams.where(F.col("gamelength").isNotNull()).groupBy("gameid", "league").agg(
        F.min("gamelength").alias("length"))


def length_percentiles(teams: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and longest game, per league.

    Lengths are first counted per (league, length); the running count then
    runs over distinct lengths only, whose number is bounded by the range of
    game lengths rather than by the number of games.
    """
    per_len = game_lengths(teams).groupBy("league", "length").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("league").orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_len.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("league")))
    return cum.groupBy("league").agg(
        F.max("n").cast("long").alias("games"),
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * 50, F.col("length"))).cast("int").alias("p50_sec"),
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * 90, F.col("length"))).cast("int").alias("p90_sec"),
        F.max("length").cast("int").alias("max_sec"),
    )


def series_scores(player_games: DataFrame) -> DataFrame:
    """Score, winner and comeback of every series between two teams.

    A game counts when exactly two teams played it and one of them won.  The
    winner has more than half of ``best_of`` wins; an unfinished or drawn
    series has none.
    """
    sides = player_games.groupBy("series_id", "gameid", "teamid").agg(
        F.min("result").alias("low"), F.max("result").alias("high"),
        F.min("game").alias("game"), F.max("best_of").alias("best_of"))
    games = sides.groupBy("series_id", "gameid").agg(
        F.count(F.lit(1)).alias("teams"), F.min("teamid").alias("team_a"), F.max("teamid").alias("team_b"),
        F.min_by("low", "teamid").alias("a_won"), F.sum("low").alias("lows"), F.sum("high").alias("highs"),
        F.min("game").alias("game"), F.max("best_of").alias("best_of")).where(
        "teams = 2 AND lows = 1 AND highs = 1 AND a_won IN (0, 1)")
    per = games.groupBy("series_id", "team_a", "team_b").agg(
        F.max("best_of").cast("int").alias("best_of"), F.count(F.lit(1)).alias("games"),
        F.sum("a_won").cast("long").alias("team_a_wins"),
        F.min_by("a_won", F.struct("game", "gameid")).alias("a_won_first"))
    a, b, needed = F.col("team_a_wins"), F.col("games") - F.col("team_a_wins"), F.col("best_of") / 2
    a_wins, b_wins = (a > b) & (a > needed), (b > a) & (b > needed)
    comeback = (a_wins & (F.col("a_won_first") == 0)) | (b_wins & (F.col("a_won_first") == 1))
    return per.select(
        "series_id", "team_a", "team_b", "best_of", "games", "team_a_wins", b.alias("team_b_wins"),
        F.when(a_wins, F.col("team_a")).when(b_wins, F.col("team_b")).alias("winner"),
        F.coalesce(comeback, F.lit(False)).alias("comeback"))


# --- (spark, data_dir) entry points ---------------------------------------------

def side_winrate_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blue side win rate per league and patch version."""
    return blue_side_by_version(distinct_team_rows(spark, data_dir))


def team_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team records per league and split."""
    return split_records(distinct_team_rows(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head results of every pair of teams that met."""
    return head_to_head(qualifying_games(distinct_team_rows(spark, data_dir)))


def team_objective_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective and vision profile per team."""
    return objective_profile(distinct_team_rows(spark, data_dir))


def comeback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comeback rate from 2,000 gold behind at fifteen minutes, per league."""
    return comebacks(distinct_team_rows(spark, data_dir))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest win and loss streaks per team."""
    return win_streaks(distinct_team_rows(spark, data_dir))


def game_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th percentile and longest game length per league."""
    return length_percentiles(distinct_team_rows(spark, data_dir))


def series_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of all cup series."""
    return series_scores(read_table(spark, data_dir, "cup_player_games"))
