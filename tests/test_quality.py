"""Data-quality checks: all pass on a clean invented model and each fails when its rule is broken."""

from __future__ import annotations

from pyspark.sql import functions as F

from draftlens.plans.model import MatchModel
from draftlens.plans.quality import MIN_ROWS, check_null_rates, validate_model
from draftlens.plans.release import build_observed_model
from draftlens.session import work_dir
from draftlens.sources.tables import read_match_rows


def _clean_tables(spark, sf_dir):
    return MatchModel.from_dir(spark, sf_dir).tables()


def test_eighteen_checks_report_and_never_raise(spark, sf_dir):
    checks = validate_model(_clean_tables(spark, sf_dir)).collect()
    assert len(checks) == 18
    assert len({c["check"] for c in checks}) == 18
    assert {c["severity"] for c in checks} == {"error", "warning"}
    by = {c["check"]: c for c in checks}
    assert by["min_rows_dim_game"]["passed"] and by["max_presence"]["passed"]


def test_empty_model_still_yields_eighteen_rows(spark, sf_dir):
    tables = {name: df.limit(0) for name, df in _clean_tables(spark, sf_dir).items()}
    checks = {c["check"]: c for c in validate_model(tables).collect()}
    assert len(checks) == 18
    assert checks["null_dpm_player"]["observed"] == 0.0 and checks["null_dpm_player"]["passed"]
    assert checks["player_win_rate"]["observed"] is None and not checks["player_win_rate"]["passed"]
    assert not checks["pick_ratio"]["passed"]


def test_each_rule_fails_when_broken(spark, sf_dir):
    tables = _clean_tables(spark, sf_dir)
    broken = dict(tables)
    broken["fact_player_game"] = tables["fact_player_game"].withColumn("result", F.lit(1)).withColumn(
        "dpm", F.lit(None).cast("double")).withColumn("gameid", F.concat(F.col("gameid"), F.lit("-missing")))
    broken["fact_draft_pick"] = tables["fact_draft_pick"].withColumn("champion", F.lit("Nobody"))
    broken["fact_champion_stats"] = tables["fact_champion_stats"].withColumn("presence_pct", F.lit(250.0))
    broken["fact_team_game"] = tables["fact_team_game"].withColumn("result", F.lit(0))
    for _, table, _ in MIN_ROWS:
        broken[table] = broken[table].limit(1)
    checks = {c["check"]: c["passed"] for c in validate_model(broken).collect()}
    failed = {name for name, ok in checks.items() if not ok}
    assert failed >= {name for name, _, _ in MIN_ROWS}
    assert {"null_dpm_player", "orphan_pick_champion", "orphan_player_game", "player_win_rate",
            "blue_side_win_rate", "max_presence", "player_rows_per_game", "team_rows_per_game"} <= failed
    # The other rules fail on missing values.
    empty = {name: df.select(*[F.lit(None).cast(t).alias(c) for c, t in df.dtypes]) for name, df in tables.items()}
    checks = {c["check"]: c["passed"] for c in validate_model(empty).collect()}
    failed |= {name for name, ok in checks.items() if not ok}
    assert failed == set(checks)


def test_metrics_observed_while_writing_give_the_same_checks(spark, small_dir):
    out = work_dir(spark, "test-observed")
    tables, metrics = build_observed_model(read_match_rows(spark, small_dir), f"{out}/model", f"{out}/staging")
    assert sorted(map(tuple, validate_model(tables, metrics).collect())) == sorted(
        map(tuple, validate_model(tables).collect()))
    plan = check_null_rates(metrics)._jdf.queryExecution().toString()
    assert "parquet" not in plan.lower()
