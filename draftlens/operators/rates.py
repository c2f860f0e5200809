"""Trials-and-successes aggregates and shares of a group total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, on=cond, how=how)
    if how in ("left", "inner", "left_outer"):
        return joined.drop(*[f"_r_{k}" for k in keys])
    merged = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*merged, *rest)


def share_of_group(df: DataFrame, group: Sequence[str], measure: str, out: str, digits: int | None = None) -> DataFrame:
    """``measure * 100 / sum(measure)`` within each group (NULL keys grouped together).

    The group totals come from a separate aggregate joined back, instead of a
    window, so no group ever has to sit in one task as a whole.
    """
    from draftlens.functions import pct

    totals = df.groupBy(*group).agg(F.sum(measure).alias("_group_total"))
    joined = null_safe_join(df, totals, group, "left")
    return joined.withColumn(out, pct(F.col(measure), F.col("_group_total"), digits)).drop("_group_total")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long."""
    return F.count_if(cond).cast("long")
