"""Records that span lines, against a parser that reads one character after another."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from draftlens.plans import match_reports
from draftlens.sources import csv_records
from draftlens.sources.tables import read_table

WHOLE = r"[+-]?[0-9]+(\.0*)?"


def plain_records(text: str) -> list[tuple[int, str, bool]]:
    """(first line, text, closed) of each record."""
    found, quoted, start, line, own = [], False, 1, 1, ""
    for c in text + "\n":
        if c == "\n" and not quoted:
            if own:
                found.append((start, own, True))
            own, start = "", line + 1
        else:
            own += c
            quoted ^= c == '"'
        line += c == "\n"
    return found + ([(start, own[:-1], False)] if quoted else [])


def plain_cells(record: str) -> list[str | None]:
    cells, quoted, own = [], False, ""
    for c in record + ",":
        if c == "," and not quoted:
            whole = own[1:-1].replace('""', '"') if len(own) > 1 and own[0] == own[-1] == '"' else own
            cells.append(whole or None)
            own = ""
        else:
            own += c
            quoted ^= c == '"'
    return cells


def plain_value(cell: str | None, kind: str):
    """The typed value; a ValueError when the cell does not fit."""
    if cell is None or kind == "string":
        return cell
    if kind in ("int", "long") and re.fullmatch(WHOLE, cell):
        return int(cell.split(".")[0])
    if kind == "double" and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell):
        return float(cell)
    if kind == "boolean" and cell in ("true", "false"):
        return cell == "true"
    if kind == "timestamp" and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", cell):
        return dt.datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
    raise ValueError(cell)


def plain_reports(lines: list[tuple[str, int, str]]) -> dict:
    files = defaultdict(list)
    for file_name, line_no, line in sorted(lines):
        assert line_no == len(files[file_name]) + 1
        files[file_name].append(line)
    found = {}
    for name, own in files.items():
        (_, header, _), *records = plain_records("\n".join(own))
        names = plain_cells(header)
        for line_no, record, closed in records:
            cells = plain_cells(record)
            try:
                if not closed or len(cells) != len(names):
                    raise ValueError(record)
                bound = dict(zip(names, cells, strict=True))
                values = [plain_value(bound.get(c), kind) for c, kind in match_reports.REPORT_COLUMNS]
                found[name, line_no] = (*values, None)
            except ValueError:
                found[name, line_no] = (*[None] * len(match_reports.REPORT_COLUMNS), record)
    return found


def _as_dict(df):
    return {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("block_lines", [csv_records.BLOCK_LINES, 3])
def test_stored_reports_match_a_plain_parser(spark, sf_dir, odd_dir, monkeypatch, block_lines):
    # Small blocks make most notes run over several of them.
    monkeypatch.setattr(csv_records.joined_records, "__defaults__", (block_lines,))
    for folder in (sf_dir, odd_dir):
        lines = [(r["file_name"], r["line_no"], r["line"]) for r in read_table(spark, folder, "report_lines").collect()]
        want = plain_reports(lines)
        assert any(v[-1] for v in want.values()) and any("\n" in (v[-2] or "") for v in want.values())
        assert _as_dict(match_reports.ingest_match_reports(spark, folder)) == want


def _lines(spark, *files: str):
    rows = [(f"f{n}.csv", i + 1, line) for n, text in enumerate(files) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(3)


def test_quoted_line_breaks_headers_and_corrupt_records(spark):
    # Made-up files: a quoted break, empty lines, another column order, a missing column, and a quote left open.
    first = 'id,note,at\n\n1,"a\n\n""b"", c",2026-01-02 03:04:05\n2,x\n"3\n",y,\n4,z,2026-02-30 00:00:00'
    second = '\nnote,id\n" kept ",5\n,6.0\n"open,7\n8,9'
    got = _as_dict(csv_records.typed_records(_lines(spark, first, second, "id"), [("id", "long"), ("note", "string"), ("at", "timestamp")]))
    assert got == {
        ("f0.csv", 3): (1, 'a\n\n"b", c', dt.datetime(2026, 1, 2, 3, 4, 5), None),
        ("f0.csv", 6): (None, None, None, "2,x"), ("f0.csv", 7): (None, None, None, '"3\n",y,'),
        ("f0.csv", 9): (None, None, None, "4,z,2026-02-30 00:00:00"),
        ("f1.csv", 3): (5, " kept ", None, None), ("f1.csv", 4): (6, None, None, None),
        ("f1.csv", 5): (None, None, None, '"open,7\n8,9')}


def test_types_are_inferred_and_used(spark, sf_dir):
    got = {r["column_name"]: tuple(r)[1:] for r in match_reports.infer_report_types(spark, sf_dir).collect()}
    assert {c: t for c, (t, _, _) in got.items()} == {
        c: {"int": "long"}.get(kind, kind) for c, kind in match_reports.REPORT_COLUMNS}
    assert got["patch"][2] == 0 and got["pauses"][2] > 0
    lines = _lines(spark, "n,version,flag,big,never\n" + "\n".join(f"{i},16.{i}0,true,{2**63 + i}," for i in range(10)) + "\nx,1,no,1,")
    types = {r["column_name"]: tuple(r)[1:] for r in csv_records.inferred_types(lines, ("version",)).collect()}
    assert types == {"n": ("long", 11, 1), "version": ("string", 11, 0), "flag": ("boolean", 11, 1),
                     "big": ("double", 11, 0), "never": ("string", 0, 0)}
    loaded = csv_records.with_inferred_types(lines, ("version",))
    assert dict(loaded.dtypes)["n"] == "bigint" and loaded.where("version = '16.10'").count() == 1
    assert loaded.where("corrupt_record IS NOT NULL").count() == 1


def test_lines_of_files_are_numbered_across_splits(spark, tmp_path):
    texts = {"a.csv": "\n".join(f"row {i}" for i in range(3000)), "b.csv": "one\n\nthree"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = csv_records.numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, text in texts.items():
        own = sorted((r["line_no"], r["line"]) for r in got if r["file_name"].endswith(name))
        assert own == list(enumerate(text.split("\n"), 1))
