"""Builds, refreshes, reloads and releases of the stored model."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from draftlens.plans.ingest import SnapshotStore
from draftlens.plans.model import MatchModel, complete_rows
from draftlens.plans.release import (
    build_model,
    compare_round_trip,
    current_release,
    publish_release,
    refresh_model,
    refreshed_match_rows,
    table_changes,
)
from draftlens.plans.upkeep import StoredModel
from draftlens.session import work_dir
from draftlens.sources.buckets import BucketedTables
from draftlens.sources.tables import read_export_lines, read_match_rows


def test_changes_pair_equal_rows_one_to_one(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "b")], "n int, t string")
    new = spark.createDataFrame([(1, None), (3, "c"), (3, "c")], "n int, t string")
    changes = table_changes({"x": old, "empty": old.limit(0)}, {"x": new, "empty": old.limit(0)})
    assert {tuple(r) for r in changes.collect()} == {("x", 3, 2, 2, 3), ("empty", 0, 0, 0, 0)}
    compared = compare_round_trip({"x": old, "y": old}, {"x": old, "y": old.withColumn("more", F.lit(1))})
    assert {tuple(r) for r in compared.collect()} == {("x", 3, 2, True), ("y", 3, 3, False)}


def test_changes_are_found_by_digests_that_tell_nulls_apart(spark):
    old = spark.createDataFrame([("x", None), ("y", "y")], "first string, second string")
    new = spark.createDataFrame([(None, "x"), ("y", "y")], old.schema)
    changes = table_changes({"x": old}, {"x": new})
    assert [tuple(r) for r in changes.collect()] == [("x", 2, 1, 1, 2)]
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", changes._jdf.queryExecution().executedPlan().toString())
    assert moved and not any("first" in keys or "second" in keys for keys in moved)


def _same_tables(one, other) -> bool:
    return table_changes(one, other).where("rows_added + rows_removed > 0").isEmpty()


def test_refreshes_in_parts_equal_a_full_rebuild(spark, small_dir):
    out = work_dir(spark, "test-refresh")
    rows, lines = read_match_rows(spark, small_dir), read_export_lines(spark, small_dir)
    model, store = StoredModel(spark, f"{out}/model", buckets=4), SnapshotStore(spark, f"{out}/exports")
    model.build(rows)
    before = model.current()
    assert _same_tables(before, build_model(rows, f"{out}/before/model", f"{out}/before/staging"))
    # The later half of the files comes first.
    refresh_model(model, store, lines.where(F.col("snapshot_at") > "2026-06-01"))
    refresh_model(model, store, lines)
    after = model.current()
    assert _same_tables(after, build_model(
        refreshed_match_rows(rows, store.current()), f"{out}/after/model", f"{out}/after/staging"))
    found = {r["table_name"]: r for r in table_changes(before, after).collect()}
    assert len(found) == 10 and found["fact_player_game"]["rows_added"] > 0
    assert all(r["rows_after"] == r["rows_before"] + r["rows_added"] - r["rows_removed"] for r in found.values())
    version = model.tables.version()
    assert not any(refresh_model(model, store, lines).values()) and model.tables.version() == version


def test_one_changed_game_touches_only_its_scopes(spark, small_dir):
    out = work_dir(spark, "test-upkeep")
    rows = read_match_rows(spark, small_dir)
    model = StoredModel(spark, f"{out}/model", buckets=64)
    model.build(rows)
    before = {(e["table_name"], e["bucket"]): e["path"] for e in model.tables._entries()}
    complete = rows.where("datacompleteness = 'complete' AND league IS NOT NULL AND split IS NOT NULL")
    game = complete.where("position = 'team'").orderBy("gameid").first()["gameid"]
    own = rows.where(F.col("gameid") == game).dropDuplicates(["participantid"])
    # The whole game is withdrawn as incomplete, then comes back with the sides' results exchanged.
    for state in (own.withColumn("datacompleteness", F.lit("partial")), own.withColumn("result", 1 - F.col("result"))):
        touched = model.refresh(state)
        assert touched["fact_player_game"] == touched["dim_league"] == touched["fact_synergies_duo"] == 1
        assert touched["dim_champion"] == 10
        assert _same_tables(model.current(), MatchModel(complete_rows(refreshed_match_rows(rows, state))).tables())
    after = {(e["table_name"], e["bucket"]): e["path"] for e in model.tables._entries()}
    assert sum(before[k] != after[k] for k in before if k[0] == "fact_player_game") == 1


def test_a_failed_release_is_not_listed(spark, small_dir):
    root = work_dir(spark, "test-release")
    checks = publish_release(read_match_rows(spark, small_dir).limit(500), root)
    assert not checks.first()["published"]
    assert current_release(spark, root) is None


def test_buckets_are_filled_by_the_tasks_that_hold_the_rows(spark):
    tables = BucketedTables(spark, f"{work_dir(spark, 'test-buckets')}/tables", buckets=1)
    tables.commit(tables.write("numbers", ["n"], spark.range(0, 100, 1, 3).withColumnRenamed("id", "n")))
    assert len(tables.current("numbers").inputFiles()) == 3 and tables.current("numbers").count() == 100
