"""The load audit and the champion table's history against replays of the delivered files."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from draftlens.plans import deliveries
from draftlens.plans.ingest import latest_versions, mergeable_rows
from draftlens.plans.model import MatchModel, complete_rows
from draftlens.schema import MATCH_COLUMN_NAMES
from draftlens.session import work_dir
from draftlens.sources.export_csv import parse_export_lines
from draftlens.sources.tables import read_export_lines, stored
from tests import brute

KEY = ["league", "split", "patch", "champion"]


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_history_gives_back_the_table_after_any_file(spark, folder):
    lines = read_export_lines(spark, folder)
    history = deliveries.champion_stats_history(spark, folder)
    rows = sorted(history.collect(), key=lambda r: (r["snapshot_at"], r["file_name"]))
    assert len({(r["file_name"], *[r[c] for c in KEY]) for r in rows}) == len(rows)
    seen = defaultdict(lambda: (0, 0, 0, 0))
    for r in rows:
        state = tuple(r[c] for c in deliveries.STATE)
        assert state != seen[tuple(r[c] for c in KEY)]
        seen[tuple(r[c] for c in KEY)] = state
    files = sorted({(r["snapshot_at"], r["file_name"]) for r in lines.select("snapshot_at", "file_name").distinct().collect()})
    for file in (files[len(files) // 3], files[-1]):
        until = [name for at, name in files if (at, name) <= file]
        merged = stored(latest_versions(mergeable_rows(lines.where(lines["file_name"].isin(until)))),
                        work_dir(spark, "test-merged"))
        table = MatchModel(complete_rows(merged)).fact_champion_stats.select(*KEY, *deliveries.STATE)
        assert Counter(map(tuple, table.collect())) == Counter(
            map(tuple, deliveries.champions_after(history, file).collect()))


def test_audit_accounts_for_every_line(spark, folder):
    raw = [tuple(r) for r in read_export_lines(spark, folder).distinct().orderBy("file_name", "line_no").collect()]
    typed, rejected = brute.parse_lines(raw)
    want = {f: Counter() for f, *_ in raw}
    for f, _, n, _ in raw:
        want[f]["data_lines"] += n > 1
    for f, *_ in rejected:
        want[f]["malformed"] += 1
    last, complete = {}, set()
    for f, _, _, values in sorted(typed, key=lambda r: (r[1], r[0], r[2])):
        key, row = (values["gameid"], values["participantid"]), tuple(values[c] for c in MATCH_COLUMN_NAMES)
        if values["gameid"] and values["datacompleteness"] == "complete" and values["gameid"] not in complete:
            complete.add(values["gameid"])
            want[f]["completed_games"] += 1
        if None in key:
            want[f]["keyless"] += 1
            continue
        want[f]["inserted" if key not in last else "unchanged" if last[key] == row else "updated"] += 1
        last[key] = row
    got = {r["file_name"]: r for r in deliveries.export_load_audit(spark, folder).collect()}
    assert set(got) == set(want)
    for f, counts in want.items():
        assert {c: got[f][c] for c in got[f].asDict() if c not in ("file_name", "snapshot_at")} == {
            c: counts[c] for c in got[f].asDict() if c not in ("file_name", "snapshot_at")}


def test_changes_are_found_without_gathering_whole_rows(spark):
    # Made-up lines: G1 comes twice in the first file, and is withdrawn as incomplete in the second.
    header = "gameid,participantid,datacompleteness,position,league,pick1"
    files = {("a", "2026-01-01"): ["G1,100,complete,team,L,Zed", "G1,100,complete,team,L,Ahri", "G1,1,complete,top,L,"],
             ("b", "2026-01-02"): ["G1,100,partial,team,L,Ahri"]}
    rows = [(*file, n, line) for file, lines in files.items() for n, line in enumerate([header, *lines], 1)]
    lines = spark.createDataFrame(rows, "file_name string, at string, line_no int, line string").selectExpr(
        "file_name", "timestamp(at) AS snapshot_at", "line_no", "line")
    changes = deliveries.changes_of_rows(parse_export_lines(lines))
    # An aggregate over whole rows would sort all that a task reads.
    assert "Aggregate" not in changes._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["file_name"], r["pick1"], r["sign"]) for r in changes.collect()) == [("a", "Ahri", 1), ("b", "Ahri", -1)]
