"""League packages, stored slices and row counts from file footers."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from draftlens.plans import dashboard, packages, release
from draftlens.plans.model import MatchModel
from draftlens.session import work_dir
from draftlens.sources.tables import read_match_rows, read_model


def test_packages_hold_each_league_whole(spark, odd_dir):
    got = {(r["league"], r["table_name"]): r for r in packages.export_league_packages(spark, odd_dir).collect()}
    model = MatchModel.from_dir(spark, odd_dir)
    for table in packages.ORDER:
        want = {r["league"]: r["count"] for r in getattr(model, table).groupBy("league").count().collect()}
        assert {league: r["row_count"] for (league, t), r in got.items() if t == table} == want
    assert all(r["same"] for r in got.values())


def test_readers_open_only_their_leagues_and_the_last_publication(spark, small_dir):
    model = MatchModel.from_dir(spark, small_dir)
    tables = {name: getattr(model, name) for name in packages.ORDER}
    # Leagues that differ only in case, spaces or by being absent.
    for name in ("fact_champion_stats", "dim_league"):
        extra = tables[name].where("league = 'LCK'").drop("league")
        for league in ("lck", "LCK ", "", None):
            tables[name] = tables[name].unionByName(extra.withColumn("league", F.lit(league).cast("string")))
    published = packages.LeaguePackages(spark, work_dir(spark, "test-packages"))
    published.publish(tables)
    for league in ("LCK", "lck", "LCK ", "", None):
        own = published.read("fact_champion_stats", [league])
        assert {r["league"] for r in own.collect()} == {league}
        assert re.search(r"PartitionFilters: \[[^]]*package#", own._jdf.queryExecution().toString())
    rows = [tuple(r) for r in published.read("fact_champion_stats", ["LCK"]).where("split IS NOT NULL").select(
        "split", "patch", -F.col("presence_pct")).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1], r[2] if r[2] is not None else 0)) and len(rows) > 10
    korea = published.read_regions("fact_team_game", ["Korea"])
    assert {r["league"] for r in korea.select("league").distinct().collect()} == {"LCK", "LCK CL"}
    published.publish({name: df.where("league = 'LPL'") for name, df in tables.items()})
    assert {r["league"] for r in published.read("dim_league").collect()} == {"LPL"}


def test_sliced_tables_are_stored(spark, small_dir):
    model, out = MatchModel.from_dir(spark, small_dir), work_dir(spark, "test-slice")
    spring = dashboard.SliceFilter(splits=("Spring",), regions=("Korea", "China"), roles=("mid",))
    dashboard.stored_slice(model, spring, out)
    again = read_model(spark, out, ["fact_draft_pick", "fact_draft_ban", "fact_player_game", "fact_team_game"])
    sliced = dashboard.slice_model(model, spring)
    assert release.table_changes(sliced, again).where("rows_added + rows_removed > 0 OR rows_after = 0").isEmpty()


def test_row_counts_come_from_footers(spark, small_dir):
    out = work_dir(spark, "test-counts")
    tables = release.build_model(read_match_rows(spark, small_dir), f"{out}/model", f"{out}/staging")
    counts = release.stored_row_counts(spark, f"{out}/model")
    plan = counts._jdf.queryExecution().toString()
    assert plan.count("PushedAggregation: [COUNT(*)]") >= 10 or plan.count("PushedAggregates: [COUNT(*)]") >= 10
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {n: df.count() for n, df in tables.items()}


def test_packages_are_compared_without_moving_their_rows(spark, small_dir):
    plan = packages.export_league_packages(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert moved and not any("playername" in keys or "teamname" in keys for keys in moved)
