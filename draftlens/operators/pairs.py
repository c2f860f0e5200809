"""Combinations of items that occur together in one group, counted by weight.

Rows of one group (a team's draft in one game) are first collapsed to one row
per distinct (group, item, carried values) with its multiplicity ``n``.  The
self-join then pairs distinct entries only, and an occurrence weight of
``n_a * n_b`` (times ``n_c`` for trios) restores the count a row-by-row join
would have produced.  Repeated input rows therefore never multiply the join
output, so a group that was delivered many times costs no more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted_items(df: DataFrame, group: Sequence[str], item: str, carry: Sequence[str]) -> DataFrame:
    """Distinct (group, item, carry) rows with their multiplicity ``_n``."""
    return df.groupBy(*group, item, *carry).agg(F.count(F.lit(1)).alias("_n"))


def weighted_combinations(
    df: DataFrame,
    group: Sequence[str],
    item: str,
    carry: Sequence[str],
    size: int,
    item_names: Sequence[str],
) -> DataFrame:
    """All strictly ordered item combinations of ``size`` within each group.

    Output: group columns, the carried columns taken from the first (lowest)
    item's row, the items as ``item_names`` in ascending binary order, and
    ``weight`` = the number of row-level combinations represented.
    """
    if size not in (2, 3) or len(item_names) != size:
        raise ValueError("size must be 2 or 3, with one name per item")
    counted = counted_items(df, group, item, carry)
    parts = [counted.alias(f"p{i}") for i in range(size)]
    joined = parts[0]
    for i in range(1, size):
        prev, cur = f"p{i - 1}", f"p{i}"
        cond = [F.col(f"p0.{g}") == F.col(f"{cur}.{g}") for g in group]
        cond.append(F.col(f"{prev}.{item}") < F.col(f"{cur}.{item}"))
        joined = joined.join(parts[i], on=cond, how="inner")
    weight = F.col("p0._n")
    for i in range(1, size):
        weight = weight * F.col(f"p{i}._n")
    return joined.select(
        *[F.col(f"p0.{g}").alias(g) for g in group],
        *[F.col(f"p0.{c}").alias(c) for c in carry],
        *[F.col(f"p{i}.{item}").alias(name) for i, name in enumerate(item_names)],
        weight.alias("weight"),
    )
