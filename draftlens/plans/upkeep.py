"""Keeping the stored model up to date without rebuilding it.

Delivered rows replace the older rows of their game participants.  The games
that really changed tell which scopes of each table are touched: the games
themselves for the facts, dates, leagues and champions for the dimensions, and
(league, split, patch) or (league, split) for the aggregated tables.  Only
those scopes are computed again, only their buckets are rewritten, and all ten
tables switch to the new state together, which always equals a full rebuild.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions import game_date, row_digest
from draftlens.plans.model import SCOPE, MatchModel, complete_rows, player_rows, team_rows
from draftlens.schema import MODEL_TABLES
from draftlens.session import work_dir
from draftlens.sources.buckets import BUCKETS, BucketedTables, matching
from draftlens.sources.tables import stored

ROWS = "match_rows"
PARTICIPANT = ["gameid", "participantid"]
# The columns that a table's rows are found by; all other tables go by game.
SCOPES = {
    "dim_league": ["league"],
    "dim_date": ["date"],
    "dim_champion": ["champion_name"],
    "fact_champion_stats": SCOPE,
    "fact_synergies_duo": ["league", "split"],
}
WRITERS = 6


def scope_columns(name: str) -> dict[str, Column]:
    """A table's scope columns as they are computed from a match row."""
    computed = {"date": game_date("date"), "champion_name": F.col("champion")}
    return {c: computed.get(c, F.col(c)) for c in SCOPES.get(name, ["gameid"])}


def scoped_rows(name: str, rows: DataFrame) -> DataFrame:
    """The match rows that a table's scopes are made of."""
    if name == "dim_date":
        return rows.where(F.col("date").isNotNull())
    if name == "dim_champion":
        return player_rows(rows).where(F.col("champion").isNotNull())
    return team_rows(rows) if name in ("fact_champion_stats", "fact_synergies_duo") else rows


class StoredModel:
    """The match rows and the ten model tables in one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.tables = BucketedTables(spark, root, buckets)

    def current(self) -> dict[str, DataFrame]:
        """The ten tables as last committed."""
        return {name: self.tables.current(name) for name in MODEL_TABLES}

    def build(self, match_rows: DataFrame) -> None:
        """Compute and store everything from ``match_rows``."""
        with self.tables.open_buckets():
            written = self.tables.write(ROWS, ["gameid"], match_rows)
            rows = self.tables.current(ROWS, written=written)
            self._write(MatchModel(complete_rows(rows)).tables(), dict.fromkeys(MODEL_TABLES), written)

    def _write(self, rows: dict[str, DataFrame], touched: dict[str, DataFrame | None], written: list[tuple]) -> None:
        """Write the model tables, and make them current together with the match rows ``written`` before."""
        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            found = [pool.submit(self.tables.write, name, SCOPES.get(name, ["gameid"]), rows[name], touched[name])
                     for name in rows]
            self.tables.commit(written + [entry for f in found for entry in f.result()])

    def changed_games(self, delivered: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
        """Games whose rows ``delivered`` changes, and their rows before (``_new`` false) and after."""
        rows = self.tables.current(ROWS)
        delivered = stored(delivered.select(*rows.columns), f"{work}/delivered")
        older = matching(rows, {"gameid": F.col("gameid")}, delivered.select("gameid").distinct())
        kept = matching(older, {k: F.col(k) for k in PARTICIPANT}, delivered, "left_anti")
        sides = stored(older.withColumn("_new", F.lit(False)).unionByName(
            kept.unionByName(delivered).withColumn("_new", F.lit(True))), f"{work}/sides")
        balance = F.sum(F.when(F.col("_new"), 1).otherwise(-1))
        digests = sides.select("gameid", "_new", row_digest(rows.columns).alias("_row"))
        games = stored(digests.groupBy("gameid", "_row.a", "_row.b").agg(balance.alias("n")).where("n <> 0").select(
            "gameid").distinct(), f"{work}/games")
        return games, matching(sides, {"gameid": F.col("gameid")}, games)

    def refresh(self, delivered: DataFrame) -> dict[str, int]:
        """Apply delivered match rows, one per participant; returns how many scopes of each table were computed again.

        Rows that repeat what is stored change nothing.
        """
        work = work_dir(self.spark, "model-refresh")
        games, sides = self.changed_games(delivered, work)
        if games.isEmpty():
            return dict.fromkeys(MODEL_TABLES, 0)
        by_game = {"gameid": F.col("gameid")}
        after = sides.where("_new").drop("_new")
        with self.tables.open_buckets():
            written = self.tables.write(ROWS, ["gameid"], after, games)
        rows = complete_rows(self.tables.current(ROWS, written=written))
        touched = {name: stored(scoped_rows(name, complete_rows(sides)).select(
            *[c.alias(k) for k, c in scope_columns(name).items()]).distinct(), f"{work}/touched-{name}")
            for name in SCOPES}
        fresh = MatchModel(complete_rows(after))
        made = {name: getattr(fresh, name) for name in MODEL_TABLES if name not in SCOPES}
        for name in ("dim_league", "dim_date", "dim_champion"):
            own = matching(scoped_rows(name, rows), scope_columns(name), touched[name])
            made[name] = stored(getattr(MatchModel(own), name), f"{work}/{name}")

        # A champion's main role stands in its statistics, so a changed role touches every scope it was picked in.
        roles, role = self.tables.current("dim_champion"), ["champion_name", "primary_role"]
        moved = matching(made["dim_champion"].select(*role), {c: F.col(c) for c in role}, roles, "left_anti")
        statistics = self.tables.current("fact_champion_stats")
        touched["fact_champion_stats"] = stored(touched["fact_champion_stats"].unionByName(statistics.join(
            moved, F.col("champion") == F.col("champion_name"), "left_semi").select(*SCOPE)).distinct(),
            f"{work}/touched-statistics")
        in_scope = matching(team_rows(rows), scope_columns("fact_champion_stats"), touched["fact_champion_stats"])
        model = MatchModel(in_scope)
        model.dim_champion = matching(roles, {"champion_name": F.col("champion_name")}, touched["dim_champion"],
                                      "left_anti").unionByName(made["dim_champion"])
        made["fact_champion_stats"] = model.fact_champion_stats
        # The two rows of a game may name different leagues, so pairs are formed from whole games.
        pair_scope = scope_columns("fact_synergies_duo"), touched["fact_synergies_duo"]
        paired, others = matching(team_rows(rows), *pair_scope), matching(team_rows(rows), *pair_scope, "left_anti")
        whole = paired.unionByName(matching(others, by_game, paired))
        made["fact_synergies_duo"] = matching(
            MatchModel(whole).fact_synergies_duo, scope_columns("fact_synergies_duo"), touched["fact_synergies_duo"])
        scopes = {name: touched.get(name, games) for name in MODEL_TABLES}
        with self.tables.open_buckets():
            self._write(made, scopes, written)
        return {name: scope.count() for name, scope in scopes.items()}
