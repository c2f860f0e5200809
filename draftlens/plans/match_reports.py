"""The referees' match reports: loading their files, and finding the types to load them by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.csv_records import inferred_types, typed_records
from draftlens.sources.tables import read_table

REPORT_COLUMNS = [
    ("report_id", "long"), ("gameid", "string"), ("filed_at", "timestamp"), ("patch", "string"),
    ("official", "string"), ("pauses", "int"), ("pause_minutes", "double"), ("remake", "boolean"), ("notes", "string"),
]
# Patch labels look like numbers, but 16.10 is not 16.1.
LABELS = ("patch",)


def ingest_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per report, whose notes may span lines; corrupt records are kept as text."""
    return typed_records(read_table(spark, data_dir, "report_lines"), REPORT_COLUMNS)


def infer_report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every report column as its cells suggest it, with the cells that do not fit."""
    return inferred_types(read_table(spark, data_dir, "report_lines"), LABELS)
