"""Parsing the provider's CSV export lines with Spark expressions.

Input rows are single lines of delivered CSV files (file_name, snapshot_at,
line_no, line); line 1 of each file is its header.  Parsing is entirely
JVM-side:

* cells are counted with one linear regular expression (a quoted cell with
  doubled quotes inside, or a run of non-comma characters) and read with
  Spark's CSV tokenizer (``from_csv``), which unquotes them; an empty cell
  becomes NULL;
* each file's header is parsed once into the position of every declared
  column, and data lines pick their cells by position, so files with shuffled
  or extra columns bind by name;
* each typed cell is validated: integers must be whole numbers ("3" or
  "3.0") within the type's range, doubles must parse.

``read_export_files`` reads the same lines straight from CSV files on storage.

Headers are joined to data lines on file_name.  They are stored first, one row
per file, so Spark knows their size when it plans the join: it broadcasts them
while they are small, and the data lines then stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.schema import MATCH_COLUMNS
from draftlens.session import work_dir
from draftlens.sources.csv_records import numbered_lines
from draftlens.sources.tables import stored

# One cell after a separating comma: "quoted ""text""" or unquoted text.
_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'

CELL_COUNT = "cell_count"
BAD_VALUE = "bad_value"


# Fewest cells the value parser reads per line.
MIN_WIDTH = len(MATCH_COLUMNS)


def raw_cells(line: Column) -> Column:
    """The cells of a CSV line, still quoted as written (used to count cells)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)


def cell_values(line: Column, width: int) -> Column:
    """Unquoted cell values of a CSV line as an array; empty cells are NULL.

    Spark's own CSV tokenizer (``from_csv``) does the unquoting, with a
    doubled quote as the escape of a quote inside a quoted cell.
    """
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed.getField(f"_c{i}") for i in range(width)])


def _pos(name: str) -> str:
    return f"_pos_{name}"


def is_header() -> Column:
    """Line 1 of each file."""
    return F.col("line_no") == 1


def stored_headers(lines: DataFrame) -> DataFrame:
    """The header line of each file, in a table of its own."""
    return stored(lines.where(is_header()).select("file_name", "line"),
                  f"{work_dir(lines.sparkSession, 'export-headers')}/headers")


def header_width(headers: DataFrame) -> int:
    """Cells of the widest header; data lines with more cells are malformed anyway."""
    row = headers.agg(F.max(F.size(raw_cells(F.col("line")))).alias("w")).collect()[0]
    return max(MIN_WIDTH, row["w"] or 0)


def header_positions(headers: DataFrame, width: int) -> DataFrame:
    """One row per file: cell count of its header and the 1-based position of each column (0 if absent)."""
    cells = headers.select(
        "file_name", F.size(raw_cells(F.col("line"))).alias("_header_cells"),
        cell_values(F.col("line"), width).alias("_header"))
    return cells.selectExpr(
        "file_name", "_header_cells",
        *[f"CAST(array_position(_header, '{name}') AS INT) AS {_pos(name)}" for name, _ in MATCH_COLUMNS],
    )


# Whole numbers: digits, optionally followed by a decimal point and zeros ("3", "3.0").
_WHOLE_TEXT = r"^[+-]?[0-9]+(\\.0*)?$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SQL_TYPES = {"int": "INT", "long": "BIGINT", "double": "DOUBLE"}


def _typed_sql(name: str, kind: str) -> str:
    """SQL for the typed value of one cell; NULL when the text does not fit the type."""
    raw = f"_raw_{name}"
    if kind == "string":
        return f"{raw} AS {name}"
    sql_type = _SQL_TYPES[kind]
    # The pattern comes first: a cast alone also accepts "3d", "NaN" and padded numbers.
    if kind == "double":
        return f"CASE WHEN {raw} RLIKE '{_NUMBER_TEXT}' THEN try_cast({raw} AS {sql_type}) END AS {name}"
    return (f"CASE WHEN {raw} RLIKE '{_WHOLE_TEXT}' THEN try_cast(substring_index({raw}, '.', 1) AS {sql_type}) END "
            f"AS {name}")


def parse_export_lines(lines: DataFrame, with_cells: bool = False) -> DataFrame:
    """Every data line, typed, with its malformation verdict.

    Output: file_name, snapshot_at, line_no, line, reason (NULL when well
    formed, else 'cell_count' or 'bad_value'), bad_column (first offending
    column in header order), then the declared match columns.  ``with_cells``
    adds ``cells``, the unquoted texts of those columns in the same order.

    The work is split into projections (cells by position, typed values,
    verdict) written as SQL expressions, so each generated expression stays
    small and the plan is built with a handful of calls.
    """
    headers = stored_headers(lines)
    width = header_width(headers)
    data = lines.where(~is_header()).select(
        "*", F.size(raw_cells(F.col("line"))).alias("_n_cells"), cell_values(F.col("line"), width).alias("_cells"))
    joined = data.join(header_positions(headers, width), on="file_name", how="left")
    keep = ["file_name", "snapshot_at", "line_no", "line"]
    positions = [_pos(name) for name, _ in MATCH_COLUMNS]
    cells = joined.selectExpr(
        *keep,
        "_header_cells IS NOT NULL AND _n_cells = _header_cells AS _count_ok",
        *positions,
        *[f"CASE WHEN {_pos(name)} > 0 THEN try_element_at(_cells, {_pos(name)}) END AS _raw_{name}"
          for name, _ in MATCH_COLUMNS],
    )
    typed = cells.selectExpr(
        *keep, "_count_ok", *positions,
        *[f"_raw_{name}" for name, _ in MATCH_COLUMNS],
        *[_typed_sql(name, kind) for name, kind in MATCH_COLUMNS],
    )
    bad_entries = ", ".join(
        f"CASE WHEN _raw_{name} IS NOT NULL AND {name} IS NULL "
        f"THEN named_struct('pos', {_pos(name)}, 'name', '{name}') END"
        for name, kind in MATCH_COLUMNS if kind != "string")
    first_bad = f"array_min(array({bad_entries})).name"
    return typed.selectExpr(
        *keep,
        f"CASE WHEN NOT _count_ok THEN '{CELL_COUNT}' WHEN {first_bad} IS NOT NULL THEN '{BAD_VALUE}' END AS reason",
        f"CASE WHEN _count_ok THEN {first_bad} END AS bad_column",
        *[name for name, _ in MATCH_COLUMNS],
        *([f"array({', '.join(f'_raw_{name}' for name, _ in MATCH_COLUMNS)}) AS cells"] if with_cells else []),
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    """Lines that parsed cleanly."""
    return parsed.where(F.col("reason").isNull())


def malformed(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason and raw text."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "bad_column", "line")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delivered CSV files read from storage, in the export-line shape.

    The file's path stands for file_name and its modification time for
    snapshot_at.  Feed the result to ``parse_export_lines``.
    """
    return numbered_lines(spark, path).where(F.length("line") > 0)
