"""Intermediate tables in the session's shared folder, and row selection by decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.session import work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps start from the written table, so a lost executor costs a
    re-read and never a recomputation with different row or partition numbers.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_decided(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (``id_col``, ``kept``) keeps.

    Documents are matched by identifier; one without an identifier cannot be
    named by a decision and stays.  Where an identifier repeats and only some
    of its rows are kept, one row of that identifier stays.
    """
    by_id = staged(
        decisions.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(
            F.bool_or("kept").alias("kept"), F.bool_and("kept").alias("all_kept")).where(~F.col("all_kept")),
        "decisions")
    gone = by_id.where(~F.col("kept")).select("__id")
    left = docs.join(gone, docs[id_col] == gone["__id"], "left_anti")
    partly = by_id.where("kept").select("__id")
    if partly.isEmpty():
        return left
    repeated = left.join(partly, left[id_col] == partly["__id"], "left_semi").dropDuplicates([id_col])
    return left.join(partly, left[id_col] == partly["__id"], "left_anti").unionByName(repeated)
