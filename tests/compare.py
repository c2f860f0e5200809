"""Bag-of-rows comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised_rows(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_bag(df: DataFrame, con, sql: str, digits: int = 6, check_names: bool = True) -> None:
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    if check_names:
        assert df.columns == expected_cols, f"columns differ: {df.columns} vs {expected_cols}"
    got = normalised_rows([tuple(r) for r in df.collect()], digits)
    want = normalised_rows(rel.fetchall(), digits)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
