"""The model published as one package per league.

Every table is stored with one folder per league, so that a reader of some
leagues opens no files of the others.  Within a league the rows are sorted,
and a large league is cut into files of neighbouring rows: a filter on split
or patch skips most of them.  Each publication is a new folder that readers
see only once it is complete, so no league of an earlier one is left over.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions import region_of, row_digest
from draftlens.plans.model import MatchModel, complete_rows
from draftlens.session import work_dir
from draftlens.sources.tables import read_if_written, read_match_rows, stored

# The packaged tables with their order within a league; the others have no league.
ORDER = {
    "dim_game": ["split", "patch", "date", "gameid"],
    "dim_league": ["region"],
    "fact_player_game": ["split", "patch", "gameid"],
    "fact_team_game": ["split", "patch", "gameid"],
    "fact_draft_pick": ["split", "patch", "gameid"],
    "fact_draft_ban": ["split", "patch", "gameid"],
    "fact_champion_stats": ["split", "patch", "-presence_pct", "champion"],
    "fact_synergies_duo": ["split", "-games", "champ1", "champ2"],
}

WRITERS = 8


def package_of(league: Column) -> Column:
    """The folder of a league; a missing league and an empty text have their own."""
    return F.coalesce(F.concat(F.lit("league "), league), F.lit("no league"))


def sort_columns(table: str) -> list[Column]:
    return [F.col(c[1:]).desc() if c[0] == "-" else F.col(c) for c in ORDER[table]]


class LeaguePackages:
    """Publications of the packaged tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Store all packaged ``tables``, then show them to readers in place of the last publication."""
        name = uuid.uuid4().hex

        def store(table: str) -> None:
            order = [F.col("package"), *sort_columns(table)]
            tables[table].withColumn("package", package_of(F.col("league"))).repartitionByRange(
                *order).sortWithinPartitions(*order).write.partitionBy("package").parquet(f"{self.root}/{name}/{table}")

        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            list(pool.map(store, ORDER))
        log = read_if_written(self.spark, f"{self.root}/publications")
        number = 1 if log is None else log.agg(F.max("number")).first()[0] + 1
        self.spark.createDataFrame([(number, name)], "number long, name string").write.mode("append").parquet(
            f"{self.root}/publications")

    def read(self, table: str, leagues: list[str | None] | None = None) -> DataFrame:
        """A table's rows with their ``package``; only the folders of ``leagues`` are opened, or all without them."""
        log = self.spark.read.parquet(f"{self.root}/publications")
        rows = self.spark.read.parquet(f"{self.root}/{log.agg(F.max_by('name', 'number')).first()[0]}/{table}")
        if leagues is None:
            return rows
        return rows.where(F.col("package").isin(
            ["no league" if league is None else f"league {league}" for league in leagues]))

    def read_regions(self, table: str, regions: list[str]) -> DataFrame:
        """A table's rows of some regions; the short league table names the folders to open."""
        chosen = self.read("dim_league").where(region_of("league").isin(regions) & F.col("league").isNotNull())
        return self.read(table, [r["league"] for r in chosen.select("league").distinct().collect()])


def package_contents(packages: LeaguePackages, tables: dict[str, DataFrame]) -> DataFrame:
    """Per league and table the rows of its package, and whether they are the table's rows of that league."""
    found = []
    for table in ORDER:
        kept, own = packages.read(table), tables[table]
        types = {f.name: f.dataType for f in own.schema}
        same_columns = list(types.items()) == [(f.name, f.dataType) for f in kept.schema if f.name != "package"]
        sides = kept.withColumn("_side", F.lit(1)).unionByName(
            own.withColumn("package", package_of(F.col("league"))).withColumn("_side", F.lit(-1)))
        rows = sides.select("package", "_side", row_digest(own.columns).alias("_row")).groupBy(
            "package", "_row.a", "_row.b").agg(
            F.count_if(F.col("_side") == 1).alias("n"), F.sum("_side").alias("balance"))
        league = F.when(F.col("package") != "no league", F.substring("package", len("league ") + 1, 1 << 30))
        found.append(rows.groupBy("package").agg(
            F.sum("n").alias("row_count"), (F.max(F.abs("balance")) == 0).alias("same")).select(
            league.alias("league"), F.lit(table).alias("table_name"), "row_count",
            (F.col("same") & F.lit(same_columns)).alias("same")))
    return reduce(lambda a, b: a.unionByName(b), found)


def export_league_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model league by league, and compare every package with the model."""
    out = work_dir(spark, "league-packages")
    model = MatchModel(stored(complete_rows(read_match_rows(spark, data_dir)), f"{out}/staging"))
    # Aggregated tables are computed once; publishing and comparing read them several times.
    for name in ("fact_champion_stats", "fact_synergies_duo"):
        setattr(model, name, stored(getattr(model, name), f"{out}/{name}"))
    tables = {name: getattr(model, name) for name in ORDER}
    packages = LeaguePackages(spark, f"{out}/packages")
    packages.publish(tables)
    return package_contents(packages, tables)
