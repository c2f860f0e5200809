"""Leaderboards and numbering: global top-k, top-n within groups, gapless numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.sources.tables import stored


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject), so no full sort or single-partition window runs
    over the input; the rank is numbered afterwards over at most k rows.
    The order must be total (end with key columns) for a stable result.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    A ``row_number`` filter over a partitioned window; Spark inserts a
    per-partition group limit before the shuffle, so each task forwards at most
    n rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def numbered(df: DataFrame, order: Sequence[Column], name: str, path: str) -> DataFrame:
    """``df`` with gapless numbers from 0 in a total ``order``.

    The rows are sorted into ranges, stored under the new folder ``path``, and
    each range counts on from the sizes of those before it, so no task sorts
    more than its range.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranged.join(starts, "_range").withColumn(name, F.col("_start") + place).drop("_range", "_start")
