"""Day-bucketed rolling form and streaks equal the plain whole-history computations."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from draftlens.functions import game_time
from draftlens.plans import players, teams
from draftlens.plans.rows import distinct_player_rows, distinct_team_rows


def test_rolling_form_equals_whole_history_window(spark, sf_dir):
    rows = distinct_player_rows(spark, sf_dir)
    timed = rows.where(F.col("playerid").isNotNull() & F.col("kills").isNotNull() & F.col("deaths").isNotNull()
                       & F.col("assists").isNotNull()).withColumn("time", game_time("date")).where(
        F.col("time").isNotNull())
    one = timed.groupBy("playerid", "gameid").agg(
        F.min_by(F.struct("time", "kills", "deaths", "assists"), F.col("participantid")).alias("r"))
    games = one.select("playerid", "gameid", "r.time", F.try_divide(
        (F.col("r.kills") + F.col("r.assists")).cast("double"), F.greatest(F.col("r.deaths"), F.lit(1))).alias("kda"))
    w = Window.partitionBy("playerid").orderBy("time", "gameid").rowsBetween(-9, 0)
    want = {(r[0], r[1]): (r[2], r[3], r[4]) for r in games.select(
        "playerid", "gameid", F.count("*").over(w), "kda", F.avg("kda").over(w)).collect()}
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in players.rolling_form(rows).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] and abs(got[k][2] - want[k][2]) < 1e-9 for k in want)


def _longest(seq, value):
    best = cur = 0
    for x in seq:
        cur = cur + 1 if x == value else 0
        best = max(best, cur)
    return best


def test_streaks_equal_a_scan_of_each_history(spark, sf_dir):
    rows = distinct_team_rows(spark, sf_dir)
    timed = rows.where(F.col("teamid").isNotNull() & F.col("result").isNotNull()).withColumn(
        "time", game_time("date")).where(F.col("time").isNotNull())
    per_game = timed.groupBy("teamid", "gameid").agg(
        F.min("result").alias("lo"), F.max("result").alias("hi"), F.min("time").alias("time")).where("lo = hi")
    seqs = {}
    for r in sorted(per_game.collect(), key=lambda r: (r["time"], r["gameid"])):
        seqs.setdefault(r["teamid"], []).append(r["lo"])
    want = {t: (len(s), _longest(s, 1), _longest(s, 0)) for t, s in seqs.items()}
    got = {r[0]: (r[1], r[2], r[3]) for r in teams.win_streaks(rows).collect()}
    assert got == want


def test_streaks_of_an_invented_sequence(spark):
    # Invented results for one team over three days: W W | L L L W | W W W L
    days = [("2026-03-01", [1, 1]), ("2026-03-02", [0, 0, 0, 1]), ("2026-03-03", [1, 1, 1, 0])]
    data = []
    for day, results in days:
        for i, res in enumerate(results):
            data.append(("T1", f"G{day}-{i}", f"{day} 1{i}:00:00", res, "team"))
    df = spark.createDataFrame(data, "teamid string, gameid string, date string, result int, position string")
    row = teams.win_streaks(df).collect()[0]
    assert (row["games"], row["longest_win_streak"], row["longest_loss_streak"]) == (10, 4, 3)
