"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from draftlens.schema import (
    INTERNATIONAL,
    INTERNATIONAL_MARKERS,
    OTHER_REGION,
    OTHER_ROLE_ORDER,
    REGION_BY_LEAGUE,
    ROLE_ORDER,
)

_DAY = r"\d{4}-\d{2}-\d{2}"
# A calendar day alone or followed by a space and a time of day.
_DAY_OR_DAY_TIME = rf"^{_DAY}( \d{{1,2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?)?$"
_DAY_TIME = rf"^{_DAY} \d{{2}}:\d{{2}}:\d{{2}}$"
_VERSION = r"^(\d+)\.(\d+)$"
_INT_MAX = 2147483647


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_of(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def game_date(text: Column | str) -> Column:
    """Date of a game: the text is a valid YYYY-MM-DD, alone or with a time of day.

    Anything else (empty, 'TBD', a bare year, day-first dates, impossible days)
    gives NULL.
    """
    t = _as_col(text)
    return F.when(t.rlike(_DAY_OR_DAY_TIME), _day_of(t))


def leading_date(text: Column | str) -> Column:
    """Date from text that merely starts with a valid YYYY-MM-DD."""
    t = _as_col(text)
    return F.when(t.rlike(rf"^{_DAY}"), _day_of(t))


def game_time(text: Column | str) -> Column:
    """Timestamp from text of exactly YYYY-MM-DD HH:MM:SS, else NULL."""
    t = _as_col(text)
    return F.when(t.rlike(_DAY_TIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))


def patch_major(text: Column | str) -> Column:
    """Major version number of a patch label such as '16.07'; NULL if unparseable."""
    t = _as_col(text)
    return F.when(t.rlike(_VERSION), F.regexp_extract(t, _VERSION, 1).try_cast("int"))


def patch_minor(text: Column | str) -> Column:
    """Minor version number of a patch label, so '16.1' and '16.01' both give 1."""
    t = _as_col(text)
    return F.when(t.rlike(_VERSION), F.regexp_extract(t, _VERSION, 2).try_cast("int"))


def version_label(major: Column | str, minor: Column | str) -> Column:
    """Canonical patch label: major, '.', minor with at least two digits."""
    return F.format_string("%d.%02d", _as_col(major), _as_col(minor))


def version_sort_key(text: Column | str) -> Column:
    """Orders patch labels by (major, minor) as integers, then by the text.

    Unparseable labels sort after every parseable one; NULL stays NULL.
    """
    t = _as_col(text)
    return F.when(
        t.isNotNull(),
        F.struct(
            F.coalesce(patch_major(t), F.lit(_INT_MAX)).alias("major"),
            F.coalesce(patch_minor(t), F.lit(_INT_MAX)).alias("minor"),
            t.alias("text"),
        ),
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_as_col(num).cast("double"), _as_col(den))


def pct(num: Column | str, den: Column | str, digits: int | None = 1) -> Column:
    """num * 100 / den as a double, rounded half away from zero.

    The multiplication comes first, as in the model's definitions; ``digits``
    of None leaves the value unrounded.  NULL for a 0 or NULL divisor.
    """
    value = F.try_divide(_as_col(num).cast("double") * F.lit(100.0), _as_col(den))
    return value if digits is None else F.round(value, digits)


def minutes_one_decimal(seconds: Column | str) -> Column:
    """Seconds as minutes, rounded to one decimal."""
    return F.round(_as_col(seconds) / F.lit(60.0), 1)


def region_of(league: Column | str) -> Column:
    """Region of a league code by fixed, case-sensitive name rules; else 'Other'."""
    lg = _as_col(league)
    expr = None
    for region, codes in REGION_BY_LEAGUE:
        cond = lg.isin(*codes)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    international = None
    for marker in INTERNATIONAL_MARKERS:
        cond = lg.contains(marker)
        international = cond if international is None else (international | cond)
    return expr.when(international, F.lit(INTERNATIONAL)).otherwise(F.lit(OTHER_REGION))


def role_order_of(position: Column | str) -> Column:
    """Display order of a position: top 1 ... sup 5, anything else 99."""
    pos = _as_col(position)
    expr = None
    for role, order in ROLE_ORDER.items():
        expr = F.when(pos == role, F.lit(order)) if expr is None else expr.when(pos == role, F.lit(order))
    return expr.otherwise(F.lit(OTHER_ROLE_ORDER)).cast("int")


def row_digest(names: list[str]) -> Column:
    """128 bits that stand for the values of a row, NULL apart from every value.

    Equal rows have equal digests; different ones practically never do.
    Grouping by it moves a few bytes per row in place of the row.
    """
    parts = [part for name in names for part in (F.col(name), F.col(name).isNull())]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b"))
