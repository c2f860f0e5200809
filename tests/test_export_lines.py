"""CSV export ingestion, quarantine and upsert against a plain Python parse."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from draftlens.plans.ingest import SnapshotStore, ingest_export
from draftlens.schema import MATCH_COLUMN_NAMES
from draftlens.session import work_dir
from draftlens.sources.tables import read_export_lines
from tests import brute


def _rows(spark, data_dir):
    lines = read_export_lines(spark, data_dir)
    return lines, [tuple(r) for r in lines.orderBy("file_name", "line_no").collect()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


def test_ingest_and_quarantine_match_python_csv(spark, small_dir):
    lines, rows = _rows(spark, small_dir)
    typed, rejected = brute.parse_lines(rows)
    staged, quarantined = ingest_export(lines, work_dir(spark, "test-ingest"))
    got_q = sorted(tuple(r) for r in quarantined.collect())
    assert got_q == sorted(rejected)
    want = {(f, n): v for f, _, n, v in typed if v["datacompleteness"] == "complete"}
    got = {(r["file_name"], r["line_no"]): r for r in staged.collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        for name in MATCH_COLUMN_NAMES:
            assert _same(got[key][name], values[name]), (key, name, got[key][name], values[name])


def test_quarantine_covers_every_kind_of_bad_line(spark):
    # Invented lines for the test: a short line, extra cells, a text count, a
    # fractional count, and a whole number written with a decimal point.
    header = "gameid,participantid,kills,dpm,teamname,monsterkills"
    lines = [
        ("f1.csv", 1, header),
        ("f1.csv", 2, 'G1,1,3.0,450.5,"Team ""Q"", Ltd",9'),
        ("f1.csv", 3, "G1,2,x,1.0,T,1"),
        ("f1.csv", 4, "G1,3,2.7,1.0,T,1"),
        ("f1.csv", 5, "G1,4,1"),
        ("f1.csv", 6, "G1,5,1,1.0,T,1,extra,extra"),
        ("f1.csv", 7, "G1,6,1,abc,T,1"),
    ]
    df = spark.createDataFrame([(f, n, t) for f, n, t in lines], "file_name string, line_no int, line string") \
        .withColumn("snapshot_at", F.lit("2026-01-01 00:00:00").cast("timestamp"))
    staged, quarantined = ingest_export(df.select("file_name", "snapshot_at", "line_no", "line"),
                                        work_dir(spark, "test-bad-lines"))
    got = {r["line_no"]: (r["reason"], r["bad_column"]) for r in quarantined.collect()}
    assert got == {3: ("bad_value", "kills"), 4: ("bad_value", "kills"), 5: ("cell_count", None),
                   6: ("cell_count", None), 7: ("bad_value", "dpm")}
    assert staged.count() == 0  # no datacompleteness column, so nothing is complete
    parsed = df.select("file_name", "snapshot_at", "line_no", "line")
    from draftlens.sources.export_csv import parse_export_lines, well_formed

    good = well_formed(parse_export_lines(parsed)).collect()
    assert len(good) == 1 and good[0]["kills"] == 3 and good[0]["teamname"] == 'Team "Q", Ltd'


def test_merge_matches_ordered_replay_and_is_idempotent(spark, small_dir):
    lines, rows = _rows(spark, small_dir)
    typed, _ = brute.parse_lines(rows)
    want = brute.latest_per_participant(typed)
    store = SnapshotStore(spark, work_dir(spark, "test-merge"))
    store.apply_lines(lines, batches=3)
    first = {(r["gameid"], r["participantid"]): r for r in store.current().collect()}
    assert set(first) == set(want)
    for key, (_, f, snap, values) in want.items():
        assert first[key]["file_name"] == f
        for name in MATCH_COLUMN_NAMES:
            assert _same(first[key][name], values[name])
    # Applying every file again changes nothing.
    from draftlens.plans.ingest import mergeable_rows

    store.apply(mergeable_rows(lines))
    again = sorted(tuple(r) for r in store.current().collect())
    assert again == sorted(tuple(r) for r in first.values())


def test_csv_files_on_storage_parse_like_export_lines(spark, small_dir, tmp_path):
    # Write the delivered files back out as real CSV files, one per file name.
    lines, rows = _rows(spark, small_dir)
    by_file = {}
    for f, _, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    for f, numbered in by_file.items():
        target = tmp_path / f.replace("/", "__")
        target.write_text("\n".join(line for _, line in sorted(numbered)) + "\n", encoding="utf-8")
    from draftlens.sources.export_csv import parse_export_lines, read_export_files, well_formed

    parsed = parse_export_lines(read_export_files(spark, str(tmp_path)))
    got = sorted((repr((r["gameid"], r["participantid"], r["kills"], r["teamname"], r["dpm"]))
                  for r in well_formed(parsed).collect()))
    typed, rejected = brute.parse_lines(rows)
    want = sorted(repr((v["gameid"], v["participantid"], v["kills"], v["teamname"], v["dpm"]))
                  for _, _, _, v in typed)
    assert got == want
    assert parsed.where("reason IS NOT NULL").count() == len(rejected)


def test_late_and_same_time_files_are_merged_and_bad_lines_kept(spark):
    import datetime as dt

    # Made-up deliveries: the second call brings an older file and one with an already applied time.
    def delivery(name, day, game, kills="3"):
        at = dt.datetime(2026, 3, day)
        return [(name, at, 1, "gameid,participantid,kills,dpm"), (name, at, 2, f"{game},1,{kills},4.5")]

    schema = "file_name string, snapshot_at timestamp, line_no int, line string"
    store = SnapshotStore(spark, work_dir(spark, "test-late"))
    first = delivery("b.csv", 5, "G1") + delivery("bad.csv", 5, "G9", "0x1p3")
    store.apply_lines(spark.createDataFrame(first, schema))
    later = first + delivery("a.csv", 1, "G2") + delivery("c.csv", 5, "G3") + delivery("old.csv", 1, "G1", "8")
    store.apply_lines(spark.createDataFrame(later, schema), batches=2)
    assert {(r["gameid"], r["kills"]) for r in store.current().collect()} == {("G1", 3), ("G2", 3), ("G3", 3)}
    assert [(r["file_name"], r["bad_column"]) for r in store.quarantine().collect()] == [("bad.csv", "kills")]
    assert store.applied_files().count() == 5


def test_number_formats(spark):
    # Made-up cells: only plain decimal numbers are numbers.
    from draftlens.sources.export_csv import parse_export_lines

    cells = {"3": None, "3.0": None, "2.7": "kills", " 6 ": "kills", "3d": "kills", "NaN": "kills"}
    doubles = {"4.5": None, "1e3": None, "3d": "dpm", "4f": "dpm", "NaN": "dpm", " 5 ": "dpm", "0x1p3": "dpm"}
    lines = ["kills,dpm", *[f"{c},1" for c in cells], *[f"1,{c}" for c in doubles]]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no int, line string")
    parsed = parse_export_lines(df.withColumn("snapshot_at", F.current_timestamp())).orderBy("line_no").collect()
    assert [r["bad_column"] for r in parsed] == [*cells.values(), *doubles.values()]


def test_changes_between_deliveries(spark):
    import datetime as dt

    from draftlens.plans.ingest import export_revision_log

    # Made-up deliveries of one player: a changed count and name, a number written otherwise, then the count restored.
    cells = ["G1,1,3,4.5,Ahri", "G1,1,5,4.50,", "G1,1,3.0,4.5,", "G2,1,1,1,Zed", "G1,1,x,9,Zed"]
    lines = [(f"{i}.csv", dt.datetime(2026, 3, 1 + i), n, line) for i, row in enumerate(cells)
             for n, line in ((1, "gameid,participantid,kills,dpm,champion"), (2, row))]
    df = spark.createDataFrame(lines, "file_name string, snapshot_at timestamp, line_no int, line string")
    folder = work_dir(spark, "test-revisions")
    df.write.parquet(f"{folder}/export_lines.parquet")
    got = export_revision_log(spark, folder).drop("snapshot_at", "line_no").collect()
    assert {tuple(r) for r in got} == {
        ("1.csv", "G1", 1, "kills", "3", "5"), ("1.csv", "G1", 1, "champion", "Ahri", None),
        ("2.csv", "G1", 1, "kills", "5", "3.0")}


def test_data_lines_stay_where_they_were_read(spark):
    from draftlens.sources.export_csv import parse_export_lines

    # One made-up file, too long to be sent around whole.
    lines = spark.range(1, 1_000_001).selectExpr(
        "'a.csv' AS file_name", "timestamp'2026-01-01' AS snapshot_at", "int(id) AS line_no",
        "if(id = 1, 'participantid,gameid', concat(id, ',G')) AS line")
    parsed = parse_export_lines(lines)
    assert "hashpartitioning" not in parsed._jdf.queryExecution().executedPlan().toString()
    assert [(r["gameid"], r["participantid"]) for r in parsed.where("line_no = 7").collect()] == [("G", 7)]
