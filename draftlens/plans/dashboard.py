"""Dashboard analyses over the model: meta, roles, patch trends, early game.

Each analysis takes model tables and returns a lazy DataFrame.  Draft picks
and bans are combined by tagging and one aggregate (never by joining picks to
bans), and per-game denominators come from their own aggregate joined on the
grouping key.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions import patch_major, patch_minor, pct, ratio, region_of, version_label
from draftlens.operators.ranking import top_k
from draftlens.plans.model import MatchModel
from draftlens.session import work_dir
from draftlens.sources.tables import stored, table_path


def _with_version(df: DataFrame) -> DataFrame:
    return df.withColumn("major", patch_major("patch")).withColumn("minor", patch_minor("patch")).where(
        F.col("major").isNotNull())


def tagged_draft(picks: DataFrame, bans: DataFrame, keys: list[str]) -> DataFrame:
    """Picks and bans in one frame: keys, champion, is_pick, result (NULL for bans)."""
    p = picks.select(*keys, "champion", F.lit(True).alias("is_pick"), F.col("result"))
    b = bans.select(*keys, "champion", F.lit(False).alias("is_pick"), F.lit(None).cast("int").alias("result"))
    return p.unionByName(b)


def draft_counts(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """picks, wins and bans per keys and champion from a tagged draft frame."""
    return tagged.groupBy(*keys, "champion").agg(
        F.count_if(F.col("is_pick")).cast("long").alias("picks"),
        F.coalesce(F.sum(F.when(F.col("is_pick"), F.col("result"))),
                   F.when(F.count_if(F.col("is_pick")) == 0, F.lit(0))).cast("long").alias("wins"),
        F.count_if(~F.col("is_pick")).cast("long").alias("bans"),
    )


def meta_by_version(picks: DataFrame, bans: DataFrame, teams: DataFrame) -> DataFrame:
    """Picks, bans, presence and win rate per patch version and champion, ban-only included."""
    keys = ["major", "minor"]
    counts = draft_counts(tagged_draft(_with_version(picks), _with_version(bans), keys), keys)
    games = _with_version(teams).groupBy(*keys).agg(F.count_distinct("gameid").alias("games"))
    joined = counts.join(games, on=keys, how="left")
    g = F.col("games")
    return joined.select(
        version_label("major", "minor").alias("patch"), "champion", "picks", "wins", "bans",
        g.cast("long").alias("games"),
        pct("picks", g).alias("pick_rate_pct"),
        pct("bans", g).alias("ban_rate_pct"),
        pct(F.col("picks") + F.col("bans"), g).alias("presence_pct"),
        pct("wins", "picks").alias("winrate_pct"),
    )


def champion_pick_totals(picks: DataFrame) -> DataFrame:
    return picks.groupBy("champion").agg(
        F.count(F.lit(1)).alias("picks"), F.sum("result").cast("long").alias("wins"))


def champions_by_winrate(picks: DataFrame, k: int = 10, min_picks: int = 50) -> DataFrame:
    """Pooled win-rate leaderboard among champions with at least ``min_picks`` picks."""
    per = champion_pick_totals(picks).where(F.col("picks") >= min_picks)
    rate = ratio("wins", "picks")
    ranked = top_k(per, [rate.desc_nulls_last(), F.col("picks").desc(), F.col("champion").asc()], k)
    return ranked.select("rank", "champion", "picks", "wins", pct("wins", "picks").alias("winrate_pct"))


def champions_by_picks(picks: DataFrame, k: int = 10) -> DataFrame:
    """Most-picked champions."""
    ranked = top_k(champion_pick_totals(picks), [F.col("picks").desc(), F.col("champion").asc()], k)
    return ranked.select("rank", "champion", "picks", "wins")


def distinct_champions_per_patch(picks: DataFrame) -> DataFrame:
    """Distinct champions, picks and games per patch text."""
    return picks.groupBy("patch").agg(
        F.count_distinct("champion").alias("champions"),
        F.count(F.lit(1)).alias("picks"),
        F.count_distinct("gameid").alias("games"),
    )


def pick_vs_win_by_role(picks: DataFrame, teams: DataFrame, champions: DataFrame,
                        roles: Iterable[str] | None = None) -> DataFrame:
    """Primary role, pick rate per game and win rate per champion.

    A role filter narrows the champions listed; the game denominator always
    counts every game.
    """
    games = teams.agg(F.count_distinct("gameid").alias("games"))
    per = champion_pick_totals(picks).join(
        champions.select(F.col("champion_name").alias("champion"), "primary_role"), on="champion", how="left")
    if roles is not None:
        per = per.where(F.col("primary_role").isin(list(roles)))
    return per.crossJoin(games).select(
        "champion", "primary_role", "picks", "wins",
        pct("picks", "games").alias("pick_rate_pct"),
        pct("wins", "picks").alias("winrate_pct"),
    )


def presence_trend(picks: DataFrame, bans: DataFrame, teams: DataFrame) -> DataFrame:
    """Presence and win rate per champion and version, with the change from the previous version.

    The output is the full champion x version grid (absence counts as zero
    presence), so its size is that of the two small distinct sets multiplied;
    the cross join builds exactly the requested output and nothing more.
    """
    keys = ["major", "minor"]
    versions = _with_version(teams).groupBy(*keys).agg(F.count_distinct("gameid").alias("games"))
    counts = draft_counts(tagged_draft(_with_version(picks), _with_version(bans), keys), keys)
    champions = counts.select("champion").distinct()
    grid = champions.crossJoin(versions)
    filled = grid.join(counts, on=["champion", *keys], how="left").select(
        "champion", *keys, "games",
        F.coalesce("picks", F.lit(0)).cast("long").alias("picks"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("bans", F.lit(0)).cast("long").alias("bans"),
    ).withColumn("presence_pct", pct(F.col("picks") + F.col("bans"), "games"))
    w = Window.partitionBy("champion").orderBy(*keys)
    return filled.select(
        "champion", version_label("major", "minor").alias("patch"), F.col("games").cast("long"),
        "picks", "wins", "bans", "presence_pct",
        pct("wins", "picks").alias("winrate_pct"),
        F.round(F.col("presence_pct") - F.lag("presence_pct").over(w), 1).alias("presence_change"),
    )


def gold_lead_by_position(players: DataFrame) -> DataFrame:
    """Mean gold lead at 15 in wins and losses, and win rate when ahead, per position."""
    rows = players.where(F.col("gold_diff15").isNotNull() & F.col("result").isNotNull()
                         & F.col("position").isNotNull())
    gd, res = F.col("gold_diff15"), F.col("result")
    ahead = gd > 0
    return rows.groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(res == 1, gd)).alias("avg_gold_diff15_win"),
        F.avg(F.when(res == 0, gd)).alias("avg_gold_diff15_loss"),
        pct(F.count_if(ahead & (res == 1)), F.count_if(ahead)).alias("winrate_ahead_pct"),
    )


OBJECTIVES = ["first_blood", "first_dragon", "first_herald", "first_baron"]


def first_objective_impact(teams: DataFrame) -> DataFrame:
    """Win rate with and without each first objective, ranked by the gap."""
    flags = F.array(*[F.struct(F.lit(o).alias("objective"), F.col(o).alias("flag")) for o in OBJECTIVES])
    long = teams.select(F.col("result"), F.inline(flags)).where(
        F.col("flag").isNotNull() & F.col("result").isNotNull())
    with_, without = F.col("flag") == 1, F.col("flag") == 0
    per = long.groupBy("objective").agg(
        F.count_if(with_).alias("games_with"),
        F.count_if(with_ & (F.col("result") == 1)).alias("wins_with"),
        F.count_if(without).alias("games_without"),
        F.count_if(without & (F.col("result") == 1)).alias("wins_without"),
    )
    per = per.select(
        "objective", "games_with",
        pct("wins_with", "games_with").alias("winrate_with_pct"),
        "games_without",
        pct("wins_without", "games_without").alias("winrate_without_pct"),
        F.round(pct("wins_with", "games_with", None) - pct("wins_without", "games_without", None), 1).alias("gap_pct"),
    )
    ranked = top_k(per, [F.col("gap_pct").desc_nulls_last(), F.col("objective").asc()], len(OBJECTIVES))
    return ranked.select("objective", "rank", "games_with", "winrate_with_pct", "games_without",
                         "winrate_without_pct", "gap_pct")


def early_gold_by_league(teams: DataFrame) -> DataFrame:
    """Size of gold leads at 15 and how often the side ahead wins, per league."""
    rows = teams.where(F.col("gold_diff15").isNotNull() & F.col("result").isNotNull())
    ahead = F.col("gold_diff15") > 0
    return rows.groupBy("league").agg(
        F.count_distinct("gameid").alias("games"),
        F.avg(F.abs("gold_diff15")).alias("avg_abs_gold_diff15"),
        F.count_if(ahead).alias("ahead_rows"),
        pct(F.count_if(ahead & (F.col("result") == 1)), F.count_if(ahead)).alias("ahead_winrate_pct"),
    )


def kill_share_by_player(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Share of their teams' kills each player took part in.

    Every player row pairs with every team row of its game side.  Both sides
    are first reduced to one row per (game, side[, player]) with row counts
    and sums, and the pair totals are rebuilt from products, so repeated rows
    never multiply the join.
    """
    p = players.groupBy("gameid", "side", "playername").agg(
        F.count(F.lit(1)).alias("np"), F.sum("kp_raw").alias("kp"))
    t = teams.groupBy("gameid", "side").agg(F.count(F.lit(1)).alias("nt"), F.sum("team_kills").alias("tk"))
    joined = p.join(t, on=["gameid", "side"], how="inner")
    per = joined.groupBy("playername").agg(
        F.sum(F.col("np") * F.col("nt")).cast("long").alias("games"),
        F.sum(F.col("kp") * F.col("nt")).cast("long").alias("kills_assists"),
        F.sum(F.col("tk") * F.col("np")).cast("long").alias("team_kills"),
    )
    return per.withColumn("kp_pct", pct("kills_assists", "team_kills"))


@dataclass(frozen=True)
class SliceFilter:
    """A dashboard filter; a field left as None restricts nothing."""

    leagues: tuple[str, ...] | None = None
    splits: tuple[str, ...] | None = None
    patches: tuple[str, ...] | None = None
    regions: tuple[str, ...] | None = None
    roles: tuple[str, ...] | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None


def slice_picks(picks: DataFrame, games: DataFrame, champions: DataFrame, f: SliceFilter) -> DataFrame:
    """Draft picks whose game and champion pass the filter.

    Attribute filters are plain predicates on the pick rows (pushed down to
    the scan); the date range and the role use semi joins, so the pick rows
    are never multiplied.  A NULL attribute fails any given filter.
    """
    out = picks
    if f.leagues is not None:
        out = out.where(F.col("league").isin(list(f.leagues)))
    if f.splits is not None:
        out = out.where(F.col("split").isin(list(f.splits)))
    if f.patches is not None:
        out = out.where(F.col("patch").isin(list(f.patches)))
    if f.regions is not None:
        out = out.where(region_of("league").isin(list(f.regions)) & F.col("league").isNotNull())
    if f.date_from is not None or f.date_to is not None:
        in_range = F.col("date").isNotNull()
        if f.date_from is not None:
            in_range = in_range & (F.col("date") >= F.lit(f.date_from))
        if f.date_to is not None:
            in_range = in_range & (F.col("date") <= F.lit(f.date_to))
        out = out.join(games.where(in_range).select("gameid"), on="gameid", how="left_semi")
    if f.roles is not None:
        chosen = champions.where(F.col("primary_role").isin(list(f.roles))).select(
            F.col("champion_name").alias("champion"))
        out = out.join(chosen, on="champion", how="left_semi")
    return out.select(*picks.columns)


def slice_model(m: MatchModel, f: SliceFilter) -> dict[str, DataFrame]:
    """Picks, bans, player and team facts under one filter, by table name.

    A role keeps the champions with that primary role; it never restricts team
    facts, so game counts stay those of the other filters.
    """
    whole_team = replace(f, roles=None)
    facts = {"fact_draft_pick": f, "fact_draft_ban": f, "fact_player_game": f, "fact_team_game": whole_team}
    return {name: slice_picks(getattr(m, name), m.dim_game, m.dim_champion, chosen) for name, chosen in facts.items()}


def stored_slice(m: MatchModel, f: SliceFilter, slice_dir: str) -> dict[str, DataFrame]:
    """The tables of ``slice_model`` written to ``slice_dir`` and read back; ``read_model`` opens them elsewhere."""
    return {name: stored(df, table_path(slice_dir, name)) for name, df in slice_model(m, f).items()}


def sliced_champions(tables: dict[str, DataFrame]) -> DataFrame:
    """The champion table of a sliced model: draft counts, rates and mean gold lead at fifteen minutes."""
    counts = draft_counts(tagged_draft(tables["fact_draft_pick"], tables["fact_draft_ban"], []), [])
    gold = tables["fact_player_game"].groupBy("champion").agg(F.avg("gold_diff15").alias("avg_gold_diff15"))
    games = tables["fact_team_game"].agg(F.count_distinct("gameid").alias("games"))
    return counts.join(gold, "champion", "left").crossJoin(games).select(
        "champion", "picks", "wins", "bans", "games", pct(F.col("picks") + F.col("bans"), "games").alias("presence_pct"),
        pct("wins", "picks").alias("winrate_pct"), "avg_gold_diff15")


# --- (spark, data_dir) entry points ---------------------------------------------

def meta_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta per champion and patch version across all leagues."""
    m = MatchModel.from_dir(spark, data_dir)
    return meta_by_version(m.fact_draft_pick, m.fact_draft_ban, m.fact_team_game)


def top_champions_by_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best pooled win rates among champions picked at least fifty times."""
    return champions_by_winrate(MatchModel.from_dir(spark, data_dir).fact_draft_pick)


def top_champions_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-picked champions."""
    return champions_by_picks(MatchModel.from_dir(spark, data_dir).fact_draft_pick)


def champions_per_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct champions picked per patch text."""
    return distinct_champions_per_patch(MatchModel.from_dir(spark, data_dir).fact_draft_pick)


def role_pick_vs_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick rate and win rate per champion with its primary role."""
    m = MatchModel.from_dir(spark, data_dir)
    return pick_vs_win_by_role(m.fact_draft_pick, m.fact_team_game, m.dim_champion)


def patch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence per champion and version with its change from the previous version."""
    m = MatchModel.from_dir(spark, data_dir)
    return presence_trend(m.fact_draft_pick, m.fact_draft_ban, m.fact_team_game)


def gold_diff_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold lead at fifteen minutes per position."""
    return gold_lead_by_position(MatchModel.from_dir(spark, data_dir).fact_player_game)


def objective_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate with and without each first objective."""
    return first_objective_impact(MatchModel.from_dir(spark, data_dir).fact_team_game)


def early_game_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early gold leads and their conversion per league."""
    return early_gold_by_league(MatchModel.from_dir(spark, data_dir).fact_team_game)


def kill_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kill participation per player."""
    m = MatchModel.from_dir(spark, data_dir)
    return kill_share_by_player(m.fact_player_game, m.fact_team_game)


# A typical dashboard view: three major leagues' spring and summer mid and bot
# laners, between March and August.
EXAMPLE_SLICE = SliceFilter(
    leagues=("LCK", "LPL", "LEC", "LDL"),
    splits=("Spring", "Summer"),
    regions=("Korea", "China", "Europe"),
    roles=("mid", "bot"),
    date_from=dt.date(2026, 3, 1),
    date_to=dt.date(2026, 8, 31),
)


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft picks restricted by the example dashboard filter."""
    m = MatchModel.from_dir(spark, data_dir)
    return slice_picks(m.fact_draft_pick, m.dim_game, m.dim_champion, EXAMPLE_SLICE)


# The mid lane of the spring split in three regions.
SPRING_MID_LANE = SliceFilter(splits=("Spring",), regions=("Korea", "China", "Europe"), roles=("mid",))


def dashboard_model_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion table of the whole model under the spring mid-lane filter.

    The four sliced tables are stored for the other pages, and the champion
    table is computed from them.
    """
    return sliced_champions(stored_slice(MatchModel.from_dir(spark, data_dir), SPRING_MID_LANE, work_dir(spark, "slice")))
