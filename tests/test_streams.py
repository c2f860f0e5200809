"""Streams over made-up deliveries, stopped and started again between two of them."""

from __future__ import annotations

import datetime as dt

from draftlens.session import work_dir
from draftlens.streaming import export_jobs as jobs
from draftlens.streaming import landing

HEADER = "gameid,participantid,league,date,position,pick1"
SCHEMA = "file_name string, snapshot_at timestamp, line_no int, line string"


def _deliver(spark, start, *deliveries, header=HEADER):
    """State folder after landing each (file, time, lines) and running the stream once for it."""
    root = work_dir(spark, "test-stream")
    for n, (name, at, lines) in enumerate(deliveries):
        rows = [(name, at, i, line) for i, line in enumerate([header, *lines], 1)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/landing/{n}")
        start(jobs.export_line_stream(spark, f"{root}/landing"), f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return f"{root}/state"


GAMES = [
    ("b.csv", dt.datetime(2026, 3, 12), ["G1,100,L,2026-03-10 12:00:00,team,Ahri", "G2,100,L,2026-03-01 12:00:00,team,Zed"]),
    # An older file that arrives later: it has the first delivery of G2, and so G2 was on time.
    ("a.csv", dt.datetime(2026, 3, 2), ["G2,100,L,2026-03-01 12:00:00,team,Zed"]),
    ("c.csv", dt.datetime(2026, 3, 18), ["G3,100,L,2026-03-10 12:00:00,team,Ahri", "G1,100,L,2026-03-10 12:00:00,team,Ahri"]),
]


def test_late_games_are_counted_apart(spark):
    state = _deliver(spark, jobs.start_daily_games, *GAMES)
    got = {(str(r["game_date"]), r["on_time_games"], r["late_games"]) for r in jobs.daily_games(spark, state).collect()}
    assert got == {("2026-03-01", 1, 0), ("2026-03-10", 1, 1)}


def test_distinct_lines_and_first_picks_add_up_over_batches(spark):
    lines = jobs.distinct_lines(spark, _deliver(spark, jobs.start_dedup_lines, *GAMES))
    assert {(r["line"][:2], r["first_file"], r["copies"]) for r in lines.collect()} == {
        ("G1", "b.csv", 2), ("G2", "a.csv", 2), ("G3", "c.csv", 1)}
    state = _deliver(spark, jobs.start_new_champions, *GAMES)
    picks = jobs.first_champion_picks(spark, state)
    assert picks.columns == ["champion", "first_seen_at", "first_file", "first_gameid"]
    assert {(r["champion"], r["first_file"]) for r in picks.collect()} == {("Ahri", "b.csv"), ("Zed", "a.csv")}
    alerts = spark.read.parquet(f"{state}/alerts")
    assert sorted((r["champion"], r["batch"]) for r in alerts.collect()) == [("Ahri", 0), ("Zed", 0)]


def test_presence_counts_a_revised_game_once_and_keeps_the_drafts_alone(spark):
    # Made-up deliveries: the second one completes G1 with another pick.
    header = "gameid,participantid,datacompleteness,league,split,patch,position,result,pick1,ban1,dpm"
    state = _deliver(spark, jobs.start_champion_presence,
                     ("a.csv", dt.datetime(2026, 3, 2), ["G1,100,complete,L,S,16.1,team,0,Zed,Ahri,1.5",
                                                         "G2,100,complete,L,S,16.1,team,1,Zed,Zed,2.5"]),
                     ("b.csv", dt.datetime(2026, 3, 3), ["G1,100,complete,L,S,16.1,team,1,Ahri,Zed,1.5"]), header=header)
    got = {tuple(r) for r in jobs.champion_presence(spark, state).select(
        "champion", "picks", "wins", "bans", "total_games").collect()}
    assert got == {("Zed", 1, 1, 2, 2), ("Ahri", 1, 1, 0, 2)}
    assert jobs.current_table(spark, state).latest().columns == [*jobs.DRAFT_COLUMNS, *jobs.DELIVERY_ORDER]


def test_a_delivery_is_one_batch_however_many_files_it_fills(spark, small_dir):
    state = landing.run_with_restart(spark, small_dir, jobs.start_dedup_lines, "test-batches")
    batches = spark.read.parquet(f"{state}/lines").select("batch").distinct().count()
    assert batches == landing.DELIVERIES
