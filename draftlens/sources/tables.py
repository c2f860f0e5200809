"""Parquet tables: the match export, the catalogues, and the stored model.

Readers select and cast by column name, so a file whose columns come in a
different order, or carry extra columns, still binds to the declared schema,
and every projection and filter applied later reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.schema import MATCH_COLUMNS, MODEL_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None when nothing was written there yet; any other read error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide match export with its declared column types."""
    raw = read_table(spark, data_dir, "match_rows")
    return raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in MATCH_COLUMNS])


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the delivered CSV files: file_name, snapshot_at, line_no, line."""
    raw = read_table(spark, data_dir, "export_lines")
    return raw.select(
        F.col("file_name").cast("string"),
        F.col("snapshot_at").cast("timestamp"),
        F.col("line_no").cast("int"),
        F.col("line").cast("string"),
    )


def read_patch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "patch_calendar")
    return raw.select(
        F.col("patch").cast("string"),
        F.col("major").cast("int"),
        F.col("minor").cast("int"),
        F.col("released_on").cast("date"),
        F.col("title").cast("string"),
    )


def read_champion_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "champion_pool")
    return raw.select(
        F.col("champion").cast("string"),
        F.col("released_on").cast("date"),
        F.col("resource").cast("string"),
        F.col("classes").cast("array<string>"),
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Write (or replace) one Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def write_model(tables: dict[str, DataFrame], model_dir: str) -> None:
    """Write each model table to its own Parquet folder under ``model_dir``."""
    for name in MODEL_TABLES:
        if name in tables:
            write_parquet(tables[name], table_path(model_dir, name))


def read_model(spark: SparkSession, model_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Reopen a stored model read-only, one DataFrame per table."""
    return {name: read_table(spark, model_dir, name) for name in (names or MODEL_TABLES)}


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new Parquet folder and read back, so that later steps start from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
