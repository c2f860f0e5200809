"""Data-quality checks on the model.

Every check is a small lazy DataFrame of rows
``(check, severity, observed, lower, upper, passed)``; ``validate_model``
unions all eighteen.  A check never raises: a failed or NULL metric only
turns ``passed`` false, so all checks always run.

All checks but those for orphans judge a few metrics of each table.
``observed`` gathers them while a table is written, so that a new model is
validated without reading it again; ``measured`` computes them for tables
that are already stored, in one pass over each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.operators.rates import count_where

ERROR = "error"
WARNING = "warning"

MIN_ROWS = [
    ("min_rows_dim_game", "dim_game", 1000),
    ("min_rows_dim_league", "dim_league", 10),
    ("min_rows_dim_champion", "dim_champion", 50),
    ("min_rows_fact_player_game", "fact_player_game", 10000),
    ("min_rows_fact_champion_stats", "fact_champion_stats", 1000),
    ("min_rows_fact_synergies_duo", "fact_synergies_duo", 500),
]



def _null_share(missing: Column) -> Column:
    # Percentage of rows where ``missing`` holds; 0 for an empty table.
    return F.coalesce(F.try_divide(count_where(missing).cast("double") * 100.0, F.count(F.lit(1))), F.lit(0.0))


def table_metrics(table: str) -> list[Column]:
    """The aggregates that the checks judge a table by, named ``table_metric``."""
    own = {
        "fact_player_game": {
            "no_gameid": _null_share(F.col("gameid").isNull()),
            "no_result": _null_share(F.col("result").isNull()),
            "no_dpm": _null_share(F.col("dpm").isNull()),
            "win_rate": F.round(F.avg("result") * 100, 1),
        },
        "fact_team_game": {"blue_win_rate": F.round(F.avg(F.when(F.col("side") == "Blue", F.col("result"))) * 100, 1)},
        "fact_draft_pick": {"no_champion": _null_share(F.col("champion").isNull() | (F.col("champion") == ""))},
        "fact_champion_stats": {"top_presence": F.max("presence_pct")},
    }
    metrics = {"rows": F.count(F.lit(1)), **own.get(table, {})}
    return [value.cast("double").alias(f"{table}_{name}") for name, value in metrics.items()]


def measured(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the metrics of all ``tables``."""
    return reduce(lambda a, b: a.crossJoin(b), [df.agg(*table_metrics(name)) for name, df in tables.items()])


def observed(df: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """``df`` and an observation that holds its metrics once ``df`` has been written."""
    observation = Observation(table)
    return df.observe(observation, *table_metrics(table)), observation


def metrics_row(spark: SparkSession, observations: list[Observation]) -> DataFrame:
    """The metrics of written tables as one row, like ``measured``."""
    found = {name: value for o in observations for name, value in o.get.items()}
    return spark.createDataFrame([tuple(found.values())], T.StructType([T.StructField(n, T.DoubleType()) for n in found]))


def _bound(value: float | None) -> Column:
    return F.lit(value).cast("double") if value is not None else F.lit(None).cast("double")


def check_row(one_row: DataFrame, name: str, severity: str, observed: Column,
              lower: Column | float | None, upper: Column | float | None) -> DataFrame:
    """Turn a one-row frame into a check row; bounds are inclusive, NULL bounds do not limit."""
    lo = lower if isinstance(lower, Column) else _bound(lower)
    hi = upper if isinstance(upper, Column) else _bound(upper)
    row = one_row.select(observed.cast("double").alias("observed"), lo.cast("double").alias("lower"),
                         hi.cast("double").alias("upper"))
    passed = (F.col("observed").isNotNull()
              & (F.col("lower").isNull() | (F.col("observed") >= F.col("lower")))
              & (F.col("upper").isNull() | (F.col("observed") <= F.col("upper"))))
    return row.select(F.lit(name).alias("check"), F.lit(severity).alias("severity"), "observed", "lower", "upper",
                      F.coalesce(passed, F.lit(False)).alias("passed"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_min_rows(metrics: DataFrame) -> DataFrame:
    """Six error checks on minimum table sizes."""
    return _union([check_row(metrics, name, ERROR, F.col(f"{table}_rows"), lo, None) for name, table, lo in MIN_ROWS])


def check_row_cardinality(metrics: DataFrame) -> DataFrame:
    """Player rows = 10 x game rows and team rows = 2 x game rows, as totals."""
    games = F.col("dim_game_rows")
    return _union([
        check_row(metrics, "player_rows_per_game", ERROR, F.col("fact_player_game_rows"), games * 10, games * 10),
        check_row(metrics, "team_rows_per_game", ERROR, F.col("fact_team_game_rows"), games * 2, games * 2),
    ])


def check_pick_ratio(metrics: DataFrame) -> DataFrame:
    """Draft picks within 95-105 % of ten per game row."""
    ratio = F.try_divide(F.col("fact_draft_pick_rows") * 100.0, F.col("dim_game_rows") * 10)
    return check_row(metrics, "pick_ratio", WARNING, ratio, 95.0, 105.0)


def check_null_rates(metrics: DataFrame) -> DataFrame:
    """Four warnings on the share of missing values in key fact columns."""
    return _union([
        check_row(metrics, "null_gameid_player", WARNING, F.col("fact_player_game_no_gameid"), 0.0, 0.0),
        check_row(metrics, "null_champion_pick", WARNING, F.col("fact_draft_pick_no_champion"), 0.0, 1.0),
        check_row(metrics, "null_result_player", WARNING, F.col("fact_player_game_no_result"), 0.0, 1.0),
        check_row(metrics, "null_dpm_player", WARNING, F.col("fact_player_game_no_dpm"), 0.0, 5.0),
    ])


def check_orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Picks without a champion row and player rows without a game row."""
    champions = tables["dim_champion"].select(F.col("champion_name").alias("champion"))
    games = tables["dim_game"].select("gameid").distinct()
    picks = tables["fact_draft_pick"].join(champions, on="champion", how="left_anti")
    players = tables["fact_player_game"].join(games, on="gameid", how="left_anti")
    return _union([
        check_row(orphans.agg(F.count(F.lit(1)).alias("n")), name, WARNING, F.col("n"), 0.0, 0.0)
        for name, orphans in (("orphan_pick_champion", picks), ("orphan_player_game", players))])


def check_win_rate_ranges(metrics: DataFrame) -> DataFrame:
    """Overall player win rate within 40-60, Blue side win rate within 45-65."""
    return _union([
        check_row(metrics, "player_win_rate", ERROR, F.col("fact_player_game_win_rate"), 40.0, 60.0),
        check_row(metrics, "blue_side_win_rate", WARNING, F.col("fact_team_game_blue_win_rate"), 45.0, 65.0),
    ])


def check_max_presence(metrics: DataFrame) -> DataFrame:
    """No presence above 200 %."""
    return check_row(metrics, "max_presence", ERROR, F.col("fact_champion_stats_top_presence"), None, 200.0)


def validate_model(tables: dict[str, DataFrame], metrics: DataFrame | None = None) -> DataFrame:
    """All eighteen checks as one frame; with ``metrics`` observed earlier, only the orphan checks read the tables."""
    metrics = measured(tables) if metrics is None else metrics
    return _union([
        check_min_rows(metrics), check_row_cardinality(metrics), check_pick_ratio(metrics),
        check_null_rates(metrics), check_orphan_keys(tables), check_win_rate_ranges(metrics),
        check_max_presence(metrics),
    ])


def failed_errors(checks: DataFrame) -> DataFrame:
    """Error checks that did not pass."""
    return checks.where((F.col("severity") == ERROR) & ~F.col("passed"))


def failed_warnings(checks: DataFrame) -> DataFrame:
    """Warning checks that did not pass."""
    return checks.where((F.col("severity") == WARNING) & ~F.col("passed"))
