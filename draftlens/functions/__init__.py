"""Column expressions shared by the model tables and the analyses."""

from draftlens.functions.scalars import (
    game_date,
    game_time,
    leading_date,
    minutes_one_decimal,
    patch_minor,
    patch_major,
    pct,
    ratio,
    region_of,
    role_order_of,
    row_digest,
    version_label,
    version_sort_key,
)

__all__ = [
    "game_date", "game_time", "leading_date", "minutes_one_decimal", "patch_major",
    "patch_minor", "pct", "ratio", "region_of", "role_order_of", "row_digest", "version_label",
    "version_sort_key",
]
