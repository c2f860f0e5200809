"""Team strength and champion families against single-process versions."""

from __future__ import annotations

from pyspark.sql import functions as F
from draftlens.plans.rows import distinct_team_rows, qualifying_games


def _games(spark, data_dir):
    return [tuple(r) for r in qualifying_games(distinct_team_rows(spark, data_dir)).select(
        "time", "gameid", "blue_team", "red_team", "blue_win").collect()]


def _results(games):
    return [(b, r) if w == 1 else (r, b) for _, _, b, r, w in games]


def test_components_join_long_chains(spark):
    # An invented path graph: labels must travel the whole chain.
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)], "src string, dst string")
    from draftlens.operators.graph import connected_components

    comps = connected_components(edges).agg(F.countDistinct("component").alias("c"), F.min("component").alias("m"))
    row = comps.collect()[0]
    assert row["c"] == 1 and row["m"] == "v000"
