"""The star schema: staging, four dimensions and six facts.

Builders take DataFrames and return lazy DataFrames.  ``MatchModel`` wires
them together over one staging frame; each ``(spark, data_dir)`` function at
the bottom answers one model table straight from the match export.

Shape of the work at scale:

* staging, the player/team facts and the draft unpivots are narrow
  (filter + project + explode, no shuffle); the completeness filter and the
  projections reach the Parquet scan;
* each dimension is one hash aggregate with map-side partial aggregation, so
  a hot key (one league, one repeated game) is combined before the shuffle;
* champion statistics aggregate picks, bans and games separately before any
  join, so joins see one row per scope and champion;
* duo and trio synergies pair one pre-counted row per distinct draft entry of
  a team side, never the raw (possibly repeated) rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions import game_date, minutes_one_decimal, pct, region_of, role_order_of, version_sort_key
from draftlens.operators.pairs import weighted_combinations
from draftlens.operators.rates import null_safe_join
from draftlens.operators.reshape import unpivot_slots
from draftlens.schema import BAN_SLOTS, COMPLETE, PICK_SLOTS, TEAM_POSITION
from draftlens.sources.tables import read_match_rows

SCOPE = ["league", "split", "patch"]


# --- row selections -------------------------------------------------------

def complete_rows(match_rows: DataFrame) -> DataFrame:
    """Rows whose data is marked exactly 'complete'; repeated rows stay repeated."""
    return match_rows.where(F.col("datacompleteness") == F.lit(COMPLETE))


def unique_rows(rows: DataFrame) -> DataFrame:
    """One copy of each delivered row.

    Rows that agree on (gameid, participantid) are copies of one another in
    every column, so deduplicating on that key equals a distinct over all
    columns, while letting the optimizer drop columns nobody reads before the
    shuffle.  Map-side partial aggregation collapses repeated rows early.
    """
    return rows.dropDuplicates(["gameid", "participantid"])


def team_rows(rows: DataFrame) -> DataFrame:
    """Team summary rows (position 'team')."""
    return rows.where(F.col("position") == F.lit(TEAM_POSITION))


def player_rows(rows: DataFrame) -> DataFrame:
    """Player rows: a non-NULL position other than 'team'."""
    return rows.where(F.col("position").isNotNull() & (F.col("position") != F.lit(TEAM_POSITION)))


# --- dimensions -------------------------------------------------------------

def game_dimension(staging: DataFrame) -> DataFrame:
    """Distinct game attributes of team rows; disagreeing team rows give two rows."""
    return team_rows(staging).select(
        "gameid", "league", "year", "split", "playoffs",
        game_date("date").alias("date"),
        F.col("game").alias("game_num"),
        "patch",
        F.col("gamelength").alias("gamelength_sec"),
        minutes_one_decimal("gamelength").alias("gamelength_min"),
    ).distinct()


def league_dimension(staging: DataFrame) -> DataFrame:
    """Every league code seen (NULL included) with its region."""
    return staging.select("league").distinct().select("league", region_of("league").alias("region"))


def date_dimension(staging: DataFrame) -> DataFrame:
    """One row per played date, with calendar parts and the lowest patch seen.

    Unparseable date texts collapse into one all-NULL row; NULL texts are not
    dates at all.
    """
    dated = staging.where(F.col("date").isNotNull()).select(game_date("date").alias("date"), "patch")
    per_day = dated.groupBy("date").agg(F.min_by("patch", version_sort_key("patch")).alias("patch"))
    d = F.col("date")
    return per_day.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("long").alias("week_num"),
        (F.dayofweek(d) - 1).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(d.isNotNull(), F.col("patch")).alias("patch"),
    )


def champion_dimension(staging: DataFrame) -> DataFrame:
    """Each played champion with its most frequent position.

    Ties go to the lower role order, then the lower position text.  Two
    aggregates (champion x position counts, then a min_by per champion)
    replace a ranking window, so both combine map-side.
    """
    counts = (
        player_rows(staging)
        .where(F.col("champion").isNotNull())
        .groupBy("champion", "position")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("champion").agg(
        F.min_by("position", F.struct((-F.col("n")).alias("n"), role_order_of("position").alias("o"),
                                      F.col("position").alias("p"))).alias("primary_role")
    )
    return best.select(
        F.col("champion").alias("champion_name"),
        "primary_role",
        role_order_of("primary_role").alias("role_order"),
    )


# --- facts ------------------------------------------------------------------

def player_game_facts(staging: DataFrame) -> DataFrame:
    """Typed performance row per named player row."""
    return player_rows(staging).where(F.col("playername").isNotNull()).select(
        "gameid", "league", "split", "patch", "playoffs", "side", "position", "playername",
        "teamname", "champion", "result", "kills", "deaths", "assists",
        (F.col("kills") + F.col("assists")).cast("long").alias("kp_raw"),
        "dpm",
        F.col("damageshare").alias("damage_share"),
        "vspm", "cspm",
        F.col("damagetochampions").alias("damage_total"),
        F.col("goldat15").alias("gold_at15"),
        F.col("xpat15").alias("xp_at15"),
        F.col("csat15").alias("cs_at15"),
        F.col("golddiffat15").alias("gold_diff15"),
        F.col("csdiffat15").alias("cs_diff15"),
        F.col("goldat10").alias("gold_at10"),
        F.col("golddiffat10").alias("gold_diff10"),
    )


def team_game_facts(staging: DataFrame) -> DataFrame:
    """Typed objectives, kills, vision, early gold and length per team row."""
    return team_rows(staging).select(
        "gameid", "league", "split", "patch", "playoffs", "side", "teamname", "result",
        F.col("teamkills").alias("team_kills"),
        F.col("teamdeaths").alias("team_deaths"),
        F.col("firstdragon").alias("first_dragon"),
        "dragons",
        F.col("firstbaron").alias("first_baron"),
        "barons",
        F.col("firstherald").alias("first_herald"),
        "heralds", "void_grubs", "towers",
        F.col("firstblood").alias("first_blood"),
        F.col("visionscore").alias("vision_score"),
        F.col("goldat15").alias("gold_at15"),
        F.col("golddiffat15").alias("gold_diff15"),
        F.col("gamelength").alias("gamelength_sec"),
        minutes_one_decimal("gamelength").alias("gamelength_min"),
    )


def draft_pick_facts(staging: DataFrame) -> DataFrame:
    """One row per filled pick slot of a team row, carrying the team's result."""
    return unpivot_slots(
        team_rows(staging),
        ["gameid", "league", "split", "patch", "side", "teamname", "result"],
        PICK_SLOTS, "pick_order", "champion",
    )


def draft_ban_facts(staging: DataFrame) -> DataFrame:
    """One row per filled ban slot of a team row."""
    return unpivot_slots(
        team_rows(staging),
        ["gameid", "league", "split", "patch", "side", "teamname"],
        BAN_SLOTS, "ban_order", "champion",
    )


# --- derived facts ----------------------------------------------------------

_STAT_COLUMNS = [
    "league", "split", "patch", "champion", "primary_role", "picks", "wins", "bans",
    "pick_rate_pct", "ban_rate_pct", "presence_pct", "winrate_pct", "total_games",
]


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool) -> DataFrame:
    if null_safe:
        return null_safe_join(left, right, keys, how)
    if how in ("left", "inner"):
        return left.join(right, on=keys, how=how)
    # Full outer join where NULL keys never match: both sides keep their rows.
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    joined = left.join(r, on=[left[k] == r[f"_r_{k}"] for k in keys], how=how)
    merged = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*merged, *rest)


def champion_statistics(
    picks: DataFrame,
    bans: DataFrame,
    teams: DataFrame,
    champions: DataFrame,
    include_ban_only: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Picks, wins, bans and rates per (league, split, patch) and champion.

    Picks, bans and game counts are aggregated separately first, so every join
    sees at most one row per scope and champion.  By default a champion only
    banned in a scope has no row and NULL scope values never match; the two
    flags add ban-only rows and make NULL match NULL.
    """
    pick_counts = picks.groupBy(*SCOPE, "champion").agg(
        F.count(F.lit(1)).alias("picks"), F.sum("result").cast("long").alias("wins"))
    ban_counts = bans.groupBy(*SCOPE, "champion").agg(F.count(F.lit(1)).alias("bans"))
    games = teams.groupBy(*SCOPE).agg(F.count_distinct("gameid").alias("total_games"))

    how = "full" if include_ban_only else "left"
    stats = _join_on(pick_counts, ban_counts, SCOPE + ["champion"], how, null_safe)
    stats = stats.select(
        *SCOPE, "champion",
        F.coalesce(F.col("picks"), F.lit(0)).cast("long").alias("picks"),
        F.when(F.col("picks").isNull(), F.lit(0)).otherwise(F.col("wins")).cast("long").alias("wins"),
        F.coalesce(F.col("bans"), F.lit(0)).cast("long").alias("bans"),
    )
    stats = _join_on(stats, games, SCOPE, "left", null_safe)
    stats = stats.join(
        champions.select(F.col("champion_name").alias("champion"), "primary_role"), on="champion", how="left")
    g = F.col("total_games")
    return stats.select(
        *SCOPE, "champion", "primary_role", "picks", "wins", "bans",
        pct("picks", g).alias("pick_rate_pct"),
        pct("bans", g).alias("ban_rate_pct"),
        pct(F.col("picks") + F.col("bans"), g).alias("presence_pct"),
        pct("wins", "picks").alias("winrate_pct"),
        g.cast("long").alias("total_games"),
    )


def duo_synergies(picks: DataFrame, min_games: int = 3) -> DataFrame:
    """Same-team champion pairs per league and split, seen at least ``min_games`` times.

    League, split and result come from the row of the lower champion.  The
    share of each kept pair is taken over the kept pairs of its league and
    split, and is left unrounded.
    """
    pairs = weighted_combinations(
        picks, ["gameid", "side"], "champion", ["league", "split", "result"], 2, ["champ1", "champ2"])
    grouped = pairs.groupBy("league", "split", "champ1", "champ2").agg(
        F.sum("weight").cast("long").alias("games"),
        F.sum(F.col("weight") * F.col("result")).cast("long").alias("wins"),
    ).where(F.col("games") >= min_games)
    # A league and split has one row per pair of champions at most, so its window stays small.
    totals = F.sum("games").over(Window.partitionBy("league", "split"))
    return grouped.withColumn("_total", totals).select(
        "league", "split", "champ1", "champ2", "games", "wins",
        pct("wins", "games").alias("winrate_pct"),
        pct("games", "_total", None).alias("pick_rate_pct"),
    )


def trio_synergies(picks: DataFrame, min_games: int = 3) -> DataFrame:
    """Same-team champion trios per league and split, seen at least ``min_games`` times."""
    trios = weighted_combinations(
        picks, ["gameid", "side"], "champion", ["league", "split", "result"], 3,
        ["champ1", "champ2", "champ3"])
    grouped = trios.groupBy("league", "split", "champ1", "champ2", "champ3").agg(
        F.sum("weight").cast("long").alias("games"),
        F.sum(F.col("weight") * F.col("result")).cast("long").alias("wins"),
    ).where(F.col("games") >= min_games)
    return grouped.select(
        "league", "split", "champ1", "champ2", "champ3", "games", "wins",
        pct("wins", "games").alias("winrate_pct"),
    )


class MatchModel:
    """The model tables over one staging frame, built lazily on first use."""

    def __init__(self, staging: DataFrame):
        self.staging = staging

    @classmethod
    def from_match_rows(cls, match_rows: DataFrame) -> "MatchModel":
        return cls(complete_rows(match_rows))

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "MatchModel":
        return cls.from_match_rows(read_match_rows(spark, data_dir))

    @cached_property
    def dim_game(self) -> DataFrame:
        return game_dimension(self.staging)

    @cached_property
    def dim_league(self) -> DataFrame:
        return league_dimension(self.staging)

    @cached_property
    def dim_date(self) -> DataFrame:
        return date_dimension(self.staging)

    @cached_property
    def dim_champion(self) -> DataFrame:
        return champion_dimension(self.staging)

    @cached_property
    def fact_player_game(self) -> DataFrame:
        return player_game_facts(self.staging)

    @cached_property
    def fact_team_game(self) -> DataFrame:
        return team_game_facts(self.staging)

    @cached_property
    def fact_draft_pick(self) -> DataFrame:
        return draft_pick_facts(self.staging)

    @cached_property
    def fact_draft_ban(self) -> DataFrame:
        return draft_ban_facts(self.staging)

    @cached_property
    def fact_champion_stats(self) -> DataFrame:
        return champion_statistics(self.fact_draft_pick, self.fact_draft_ban, self.fact_team_game, self.dim_champion)

    @cached_property
    def fact_synergies_duo(self) -> DataFrame:
        return duo_synergies(self.fact_draft_pick)

    def tables(self) -> dict[str, DataFrame]:
        """The ten model tables by stored name."""
        from draftlens.schema import MODEL_TABLES

        return {name: getattr(self, name) for name in MODEL_TABLES}


# --- one function per model table, straight from the match export -----------

def staging_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows marked exactly 'complete', all columns unchanged."""
    return complete_rows(read_match_rows(spark, data_dir))


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game catalogue from team rows of complete games."""
    return MatchModel.from_dir(spark, data_dir).dim_game


def dim_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """League codes with their regions."""
    return MatchModel.from_dir(spark, data_dir).dim_league


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of played dates."""
    return MatchModel.from_dir(spark, data_dir).dim_date


def dim_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played champions with their primary role."""
    return MatchModel.from_dir(spark, data_dir).dim_champion


def fact_player_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player performance rows."""
    return MatchModel.from_dir(spark, data_dir).fact_player_game


def fact_team_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-team-side objective rows."""
    return MatchModel.from_dir(spark, data_dir).fact_team_game


def fact_draft_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivoted picks."""
    return MatchModel.from_dir(spark, data_dir).fact_draft_pick


def fact_draft_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivoted bans."""
    return MatchModel.from_dir(spark, data_dir).fact_draft_ban


def fact_champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion statistics per league, split and patch."""
    return MatchModel.from_dir(spark, data_dir).fact_champion_stats


def champion_stats_with_ban_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion statistics that also list champions only banned in a scope."""
    m = MatchModel.from_dir(spark, data_dir)
    return champion_statistics(m.fact_draft_pick, m.fact_draft_ban, m.fact_team_game, m.dim_champion,
                               include_ban_only=True)


def champion_stats_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion statistics where a NULL league, split or patch matches its own group."""
    m = MatchModel.from_dir(spark, data_dir)
    return champion_statistics(m.fact_draft_pick, m.fact_draft_ban, m.fact_team_game, m.dim_champion,
                               null_safe=True)


def fact_synergies_duo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion pairs per league and split."""
    return MatchModel.from_dir(spark, data_dir).fact_synergies_duo


def synergy_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion trios per league and split."""
    return trio_synergies(MatchModel.from_dir(spark, data_dir).fact_draft_pick)
