"""Approximate answers within their stated bounds; model quality at the largest scale."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from draftlens.plans import learning
from draftlens.plans.rows import distinct_complete


@pytest.fixture(scope="module")
def large_dir():
    root = os.environ.get("TEST_DATA_DIR")
    path = os.path.join(root, "sf0.1") if root else None
    if not path or not os.path.isdir(path):
        pytest.skip("no sf0.1 tables")
    return path


def _blue_labels(spark, data_dir):
    rows = distinct_complete(spark, data_dir)
    return rows.where((F.col("position") == "team") & (F.col("side") == "Blue")).groupBy("gameid").agg(
        F.first("result").cast("double").alias("label"))


@pytest.mark.parametrize("name, floor", [("draft_win_model", 0.60)])
def test_win_models_reach_their_auc(spark, large_dir, name, floor):
    scored = getattr(learning, name)(spark, large_dir).join(_blue_labels(spark, large_dir), "gameid").where(
        F.col("label").isNotNull())
    assert scored.count() >= 2000
    assert scored.where((F.col("blue_win_probability") < 0) | (F.col("blue_win_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="blue_win_probability", labelCol="label").evaluate(scored)
    assert auc >= floor


def test_role_clusters_recover_positions(spark, large_dir):
    rows = distinct_complete(spark, large_dir)
    clusters = learning.player_role_clusters(spark, large_dir)
    per = rows.where(F.col("position").isNotNull() & (F.col("position") != "team")
                     & F.col("playerid").isNotNull()).groupBy("playerid", "position").count()
    main = per.withColumn("r", F.row_number().over(Window.partitionBy("playerid").orderBy(
        F.desc("count"), "position"))).where("r = 1").select("playerid", "position")
    joined = clusters.join(main, "playerid")
    label = joined.groupBy("cluster", "position").count().withColumn("r", F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.desc("count"), "position"))).where("r = 1").select(
        "cluster", F.col("position").alias("label"))
    result = joined.join(label, "cluster").agg(
        F.avg((F.col("position") == F.col("label")).cast("double")).alias("purity"),
        F.count_distinct("label").alias("labels")).collect()[0]
    assert result["labels"] == 5 and result["purity"] >= 0.9
