"""Wide-to-long reshaping of repeating slot columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filled(c: Column) -> Column:
    """True when a text cell is neither NULL nor the empty string (no trimming)."""
    return c.isNotNull() & (c != F.lit(""))


def unpivot_slots(
    df: DataFrame,
    keep: Sequence[str],
    slots: Sequence[str],
    order_name: str,
    value_name: str,
) -> DataFrame:
    """One row per filled slot, with its 1-based slot number.

    A single ``posexplode`` over an array of the slot columns reads each input
    row once (no union of one scan per slot).  Blank slots are dropped and the
    remaining ones keep their original numbers.
    """
    exploded = df.select(*keep, F.posexplode(F.array(*[F.col(s) for s in slots])).alias("_slot", value_name))
    return exploded.where(filled(F.col(value_name))).select(
        *keep,
        (F.col("_slot") + 1).cast("int").alias(order_name),
        F.col(value_name),
    )


def draft_entries(team_rows: DataFrame, keep: Sequence[str], picks: Sequence[str], bans: Sequence[str]) -> DataFrame:
    """Picks and bans of team rows as (keep..., kind, slot, champion) in one pass.

    ``kind`` is 'pick' or 'ban'; blank slots are dropped.
    """
    entries = [F.struct(F.lit("pick").alias("kind"), F.lit(i + 1).alias("slot"), F.col(s).alias("champion"))
               for i, s in enumerate(picks)]
    entries += [F.struct(F.lit("ban").alias("kind"), F.lit(i + 1).alias("slot"), F.col(s).alias("champion"))
                for i, s in enumerate(bans)]
    return team_rows.select(*keep, F.inline(F.array(*entries))).where(filled(F.col("champion")))
