"""CSV records that may span lines, read in parallel from within one file.

Whether a line begins a record depends on all quotes before it in its file.
Files are therefore cut into blocks of lines: each block notes what it would
mean to begin inside or outside quotes, one small row per block carries the
true state on, and no task ever holds a whole file.

The first record of a file is its header, and cells bind to columns by its
names.  A record is corrupt when the file ends inside its quotes, when it has
more or fewer cells than the header, or when a cell does not fit its column's
type; its text is kept as it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_LINES = 50_000

# What a cell must look like in full to be read as a type; "3.0" is a whole number.
TYPE_PATTERNS = {
    "boolean": r"\A(true|false)\z",
    "int": r"\A[+-]?[0-9]+(\.0*)?\z",
    "long": r"\A[+-]?[0-9]+(\.0*)?\z",
    "double": r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
# Types to infer, the narrowest first; these accept only how such values are usually written.
INFERRED_PATTERNS = {
    "boolean": TYPE_PATTERNS["boolean"],
    "long": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "timestamp": TYPE_PATTERNS["timestamp"],
}
_NUL = "\0"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files under ``path``: ``file_name``, ``snapshot_at`` (last change), ``line_no``, ``line``.

    Lines are counted within each split that Spark reads, and the splits of a
    file are then added up in order.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("snapshot_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    sizes = rows.groupBy("file_name", "split").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_name", "split", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return rows.join(starts, ["file_name", "split"]).select(
        "file_name", "snapshot_at", (F.col("start") + F.col("row") - F.col("first") + 1).cast("int").alias("line_no"),
        "line")


def joined_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The records of every file: ``file_name``, ``line_no`` (of the first line), ``record`` and ``closed``.

    ``lines`` needs ``file_name``, ``line_no`` and ``line``.  Empty lines
    between records are skipped.  ``closed`` is false where a file ends inside
    quotes.
    """
    so_far = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    marked = lines.select("file_name", "line_no", "line", odd.alias("odd"),
                          F.floor(F.col("line_no") / block_lines).alias("block")).withColumn(
        "turned", (F.sum("odd").over(so_far) - F.col("odd")) % 2)
    # The latest record start if the block begins outside (0) or inside (1) quotes.
    for state in (0, 1):
        starts = F.when((F.col("turned") == state) & (F.col("line") != ""), F.col("line_no"))
        marked = marked.withColumn(f"start{state}", F.max(starts).over(so_far))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    own_start = F.when(F.col("opened") == 0, F.col("start0")).otherwise(F.col("start1"))
    blocks = marked.groupBy("file_name", "block").agg(
        F.sum("odd").alias("odd"), F.max("start0").alias("start0"), F.max("start1").alias("start1")).withColumn(
        "opened", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2).select(
        "file_name", "block", "opened", F.max(own_start).over(earlier).alias("carried"))
    return marked.join(blocks, ["file_name", "block"]).where(
        (F.col("line") != "") | (F.col("turned") != F.col("opened"))).groupBy(
        "file_name", F.coalesce(own_start, "carried").cast("int").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"),
        (F.sum("odd") % 2 == 0).alias("closed")).select(
        "file_name", "line_no", F.array_join(F.col("lines.line"), "\n").alias("record"), "closed")


def record_cells(record: Column) -> Column:
    """The cells of a record: quotes taken off, doubled quotes made one, empty cells NULL."""
    # Between quotes lie the pieces with odd numbers; commas in the others separate cells.
    pieces = F.transform(F.split(record, '"'), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_NUL))).otherwise(piece))
    cells = F.when(F.contains(record, F.lit('"')), F.split(F.array_join(pieces, '"'), r"\x00")).otherwise(
        F.split(record, ","))

    def unquoted(cell: Column) -> Column:
        quoted = (F.length(cell) > 1) & F.startswith(cell, F.lit('"')) & F.endswith(cell, F.lit('"'))
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(cell), F.lit(""))

    return F.transform(cells, unquoted)


def bound_records(lines: DataFrame) -> DataFrame:
    """Every record after its file's header: ``file_name``, ``line_no``, ``record``, ``names``, ``cells``, ``whole``.

    ``whole`` says that the quotes are closed and that there is one cell for
    each name.  NUL characters do not occur in text, so a record with one is
    not whole.
    """
    records = joined_records(lines).withColumn("cells", record_cells(F.col("record")))
    headers = file_headers(records)
    whole = F.col("closed") & (F.size("cells") == F.size("names")) & ~F.contains("record", F.lit(_NUL))
    return records.join(headers, "file_name").where(F.col("line_no") > F.col("header_line")).select(
        "file_name", "line_no", "record", "names", "cells", whole.alias("whole"))


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``header_line`` and ``names``."""
    return records.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"), F.min_by("cells", "line_no").alias("names"))


def typed_cell(cell: Column, kind: str) -> Column:
    """A cell's text as ``kind``; NULL when it does not fit.  Timestamps are in UTC, whatever the session's zone."""
    if kind == "string":
        return cell
    text = {"int": F.substring_index(cell, ".", 1), "long": F.substring_index(cell, ".", 1),
            "timestamp": F.concat(cell, F.lit("+00:00"))}.get(kind, cell)
    return F.when(cell.rlike(TYPE_PATTERNS[kind]), text.try_cast(kind))


def typed_records(lines: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per record: ``file_name``, ``line_no``, the named ``columns`` and ``corrupt_record``.

    ``columns`` lists names and types (string, boolean, int, long, double or
    timestamp).  Names that a header lacks are NULL, and cells under other
    names are not read.  A corrupt record has its text in ``corrupt_record``
    and NULL in all columns.
    """
    named = bound_records(lines).select("file_name", "line_no", "record", "whole", *[
        F.try_element_at("cells", F.nullif(F.array_position("names", name), F.lit(0)).cast("int")).alias(f"raw_{name}")
        for name, _ in columns])
    typed = named.select("*", *[typed_cell(F.col(f"raw_{name}"), kind).alias(name) for name, kind in columns])
    fits = F.col("whole")
    for name, kind in columns:
        if kind != "string":
            fits = fits & (F.col(name).isNotNull() | F.col(f"raw_{name}").isNull())
    judged = typed.withColumn("fits", fits)
    return judged.select("file_name", "line_no", *[F.when(F.col("fits"), F.col(name)).alias(name) for name, _ in columns],
                         F.when(~F.col("fits"), F.col("record")).alias("corrupt_record"))


def inferred_types(lines: DataFrame, text_columns: tuple[str, ...] = (), least_share: float = 0.9) -> DataFrame:
    """One row per header name: ``column_name``, ``inferred_type``, ``filled`` and ``misfits``.

    The type is the first of boolean, long, double and timestamp that at least
    ``least_share`` of the filled cells fit, and string otherwise.  Names in
    ``text_columns`` stay text, such as versions, where 16.10 is not 16.1.
    """
    records = bound_records(lines)
    cells = records.where("whole").select(F.explode(F.arrays_zip("names", "cells")).alias("c")).select(
        F.col("c.names").alias("column_name"), F.col("c.cells").alias("cell")).where("cell IS NOT NULL")
    fitting = [F.count_if(F.col("cell").rlike(pattern) & typed_cell(F.col("cell"), kind).isNotNull()).alias(kind)
               for kind, pattern in INFERRED_PATTERNS.items()]
    counts = cells.groupBy("column_name").agg(F.count("*").alias("filled"), *fitting)
    names = file_headers(joined_records(lines).withColumn("cells", record_cells(F.col("record")))).select(
        F.explode("names").alias("column_name")).where("column_name IS NOT NULL").distinct()
    filled = F.coalesce("filled", F.lit(0))
    chosen, fit = F.lit("string"), filled
    for kind in reversed(INFERRED_PATTERNS):
        enough = (filled > 0) & (F.col(kind) >= filled * least_share) & ~F.col("column_name").isin(*text_columns)
        chosen, fit = F.when(enough, F.lit(kind)).otherwise(chosen), F.when(enough, F.col(kind)).otherwise(fit)
    return names.join(counts, "column_name", "left").select(
        "column_name", chosen.alias("inferred_type"), filled.alias("filled"), (filled - fit).alias("misfits"))


def with_inferred_types(lines: DataFrame, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """``typed_records`` with the columns and types that ``lines`` themselves suggest."""
    found = inferred_types(lines, text_columns).orderBy("column_name").collect()
    return typed_records(lines, [(r["column_name"], r["inferred_type"]) for r in found])
