"""Column expressions on small invented values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from draftlens.functions import (
    game_date,
    game_time,
    leading_date,
    patch_major,
    patch_minor,
    pct,
    region_of,
    role_order_of,
    version_label,
    version_sort_key,
)


def test_game_date_accepts_only_full_calendar_days(spark):
    texts = ["2026-03-14", "2026-03-14 18:05:09", "2026-02-30", "2026", "14/03/2026", "TBD", "", None,
             "2026-03-14T10:00:00", "2026-03-14 9:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(game_date("t")).collect()]
    assert got == [dt.date(2026, 3, 14), dt.date(2026, 3, 14), None, None, None, None, None, None, None,
                   dt.date(2026, 3, 14)]
    loose = [r[0] for r in df.select(leading_date("t")).collect()]
    assert loose[8] == dt.date(2026, 3, 14) and loose[2] is None


def test_game_time_needs_seconds(spark):
    df = spark.createDataFrame([("2026-03-14 18:05:09",), ("2026-03-14",), ("2026-03-14 18:05",)], "t string")
    got = [r[0] for r in df.select(game_time("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 14, 18, 5, 9) and got[1] is None and got[2] is None


def test_patch_versions_compare_as_integers(spark):
    texts = ["16.1", "16.01", "16.10", "16.9", "15.24", "x16.1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(patch_major("t"), patch_minor("t")).collect()
    assert [tuple(r) for r in rows] == [(16, 1), (16, 1), (16, 10), (16, 9), (15, 24), (None, None), (None, None)]
    labels = [r[0] for r in df.where(patch_major("t").isNotNull()).select(version_label(patch_major("t"),
                                                                                        patch_minor("t"))).collect()]
    assert labels == ["16.01", "16.01", "16.10", "16.09", "15.24"]
    lowest = df.agg(F.min_by("t", version_sort_key("t"))).collect()[0][0]
    assert lowest == "15.24"


def test_pct_rounds_half_away_from_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 0), (None, 3), (2, 3), (1, 16)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [12.5, None, None, 66.7, 6.3]


def test_regions_and_role_order(spark):
    leagues = ["LCK", "lck", " LPL", "MSI 2026", "Worlds Qualifying Series", None, "LCS Challengers"]
    df = spark.createDataFrame([(x,) for x in leagues], "l string")
    assert [r[0] for r in df.select(region_of("l")).collect()] == [
        "Korea", "Other", "Other", "International", "International", "Other", "North America"]
    roles = spark.createDataFrame([("top",), ("sup",), ("team",), (None,)], "p string")
    assert [r[0] for r in roles.select(role_order_of("p")).collect()] == [1, 5, 99, 99]
