"""Similar champions, stat-line anomalies and pick suggestions: exact distances and invariants."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from draftlens.plans import scouting
from draftlens.plans.rows import distinct_complete


def test_similarity_distances_are_exact_and_mostly_nearest(spark, sf_dir):
    rows = distinct_complete(spark, sf_dir)
    prof = scouting.champion_profiles(rows).toPandas()
    feats = prof.drop(columns=["champion"]).to_numpy(dtype=float)
    std = feats.std(axis=0, ddof=1)
    scaled = (feats - feats.mean(axis=0)) / np.where(std > 0, std, 1.0)
    index = {c: i for i, c in enumerate(prof["champion"])}
    got = scouting.similar_champions(rows).collect()
    for r in got:
        exact = np.linalg.norm(scaled[index[r["champion"]]] - scaled[index[r["similar_champion"]]])
        assert abs(exact - r["distance"]) < 1e-6
    firsts = {r["champion"]: r["similar_champion"] for r in got if r["rank"] == 1}
    hits = 0
    for c, s in firsts.items():
        d = np.linalg.norm(scaled - scaled[index[c]], axis=1)
        d[index[c]] = np.inf
        hits += prof["champion"][int(np.argmin(d))] == s or np.isclose(d.min(), d[index[s]])
    assert hits >= 0.9 * len(firsts)


def test_planted_outlier_is_flagged(spark, sf_dir):
    rows = distinct_complete(spark, sf_dir)
    # Invented stat line: a support with 40 kills in an ordinary game.
    victim = rows.where((F.col("position") == "sup") & F.col("gamelength").isNotNull()).limit(1)
    planted = victim.withColumn("kills", F.lit(40)).withColumn("participantid", F.lit(999))
    flagged = scouting.stat_anomalies(rows.unionByName(planted)).where(
        (F.col("participantid") == 999) & (F.col("stat") == "kills")).collect()
    assert len(flagged) == 1 and flagged[0]["reason"] == "outlier"
    typical = scouting.stat_anomalies(rows).count()
    assert typical < 0.01 * rows.count()


def test_every_champion_has_its_neighbours(spark, sf_dir):
    rows = distinct_complete(spark, sf_dir)
    counts = scouting.similar_champions(rows).groupBy("champion").count().collect()
    assert len(counts) == scouting.champion_profiles(rows).count()
    assert {r["count"] for r in counts} == {scouting.SIMILAR_PER_CHAMPION}


def test_suggestions_leave_the_real_fifth_pick_possible(spark, sf_dir):
    rows = distinct_complete(spark, sf_dir)
    got = scouting.pick_recommendations(rows).toPandas()
    assert got.win_probability.between(0, 1).all()
    assert (got.groupby(["gameid", "side"])["rank"].max() == got.groupby(["gameid", "side"]).size()).all()
    drafts = rows.where(F.col("position") == "team").toPandas()
    assert set(drafts.gameid) == set(got.gameid)
    taken = {(r.gameid, r.side): r for r in drafts.itertuples()}
    hits = full = 0
    for (game, side), suggested in got.groupby(["gameid", "side"]).champion:
        own, other = taken.get((game, side)), taken.get((game, "Red" if side == "Blue" else "Blue"))
        if own is None or other is None:
            continue
        barred = {getattr(t, f"ban{i}") for t in (own, other) for i in range(1, 6)}
        barred |= {getattr(own, f"pick{i}") for i in range(1, 5)} | {getattr(other, f"pick{i}") for i in range(1, 6)}
        assert not barred & set(suggested)
        full += 1
        hits += own.pick5 in set(suggested)
    champions = scouting.champion_profiles(rows).count()
    assert hits / full > scouting.RECOMMENDATIONS / champions


def test_drafts_are_scored_without_rows_per_candidate(spark, small_dir):
    advised = scouting.pick_recommendations(distinct_complete(spark, small_dir))
    plan = advised._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert advised.groupBy("gameid", "side").count().agg(F.max("count")).first()[0] == scouting.RECOMMENDATIONS


def test_stat_lines_stay_where_they_are_for_their_baselines(spark, small_dir):
    plan = scouting.stat_anomalies(distinct_complete(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert moved and not any("gameid" in keys or "stat#" in keys for keys in moved)
