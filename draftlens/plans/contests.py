"""How contested champions are, under any filter, from a stored summary of games.

Distinct games cannot be added up over leagues, splits or patches, since a
game counts once however many scopes its rows name.  The summary therefore
keeps, for every scope and champion, the exact set of games as bitmaps.  Games
are numbered scope by scope, so that a scope's games lie in few bitmaps.  Any
wider filter merges bitmaps and counts bits, without the match rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions import pct
from draftlens.operators.ranking import numbered
from draftlens.operators.rates import null_safe_join
from draftlens.plans.model import SCOPE, MatchModel
from draftlens.session import work_dir
from draftlens.sources.tables import stored

OPEN = {"league": "all_leagues", "split": "all_splits", "patch": "all_patches"}


def game_sets(picks: DataFrame, bans: DataFrame, teams: DataFrame, path: str) -> DataFrame:
    """The stored summary: league, split, patch, champion (NULL: any), bucket and the bitmap ``games``."""
    entries = teams.select(*SCOPE, F.lit(None).cast("string").alias("champion"), "gameid")
    for draft in (picks, bans):
        entries = entries.unionByName(draft.select(*SCOPE, "champion", "gameid"))
    first_scope = entries.groupBy("gameid").agg(F.min(F.struct(*SCOPE)).alias("scope"))
    numbers = numbered(first_scope, [F.col("scope"), F.col("gameid")], "game", f"{path}/numbers").select("gameid", "game")
    return stored(entries.join(numbers, "gameid").groupBy(
        *SCOPE, "champion", F.bitmap_bucket_number("game").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("game")).alias("games")), f"{path}/game-sets")


def games_by_filter(sets: DataFrame) -> DataFrame:
    """Distinct games per champion under every combination of one league, split and patch, or all of them.

    ``all_leagues``, ``all_splits`` and ``all_patches`` tell an open filter
    from a missing value; both are NULL in the column itself.
    """
    filters = [[*kept, "champion", "bucket"] for n in range(len(SCOPE) + 1) for kept in combinations(SCOPE, n)]
    merged = sets.groupingSets(filters, *SCOPE, "champion", "bucket").agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in OPEN.items()],
        F.bitmap_count(F.bitmap_or_agg("games")).alias("games"))
    return merged.groupBy(*OPEN.values(), *SCOPE, "champion").agg(F.sum("games").alias("games"))


def contest_rates(sets: DataFrame) -> DataFrame:
    """Share of the games under each filter in which a champion was picked or banned by either team."""
    counts, keys = games_by_filter(sets), [*OPEN.values(), *SCOPE]
    games = counts.where(F.col("champion").isNull()).drop("champion")
    contested = counts.where(F.col("champion").isNotNull()).withColumnRenamed("games", "contested_games")
    return null_safe_join(contested, games, keys).select(
        *[c for column, flag in OPEN.items() for c in (flag, column)], "champion", "games", "contested_games",
        pct("contested_games", "games").alias("contest_pct"))


def champion_contest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contest rate of every champion under every league, split and patch filter."""
    model = MatchModel.from_dir(spark, data_dir)
    return contest_rates(game_sets(model.fact_draft_pick, model.fact_draft_ban, model.fact_team_game,
                                   work_dir(spark, "game-sets")))
