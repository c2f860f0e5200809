"""Straightforward single-process versions of the distributed jobs, for tests on small tables."""

from __future__ import annotations

import csv
import math
import re

import numpy as np

from draftlens.schema import MATCH_COLUMNS

_WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")
_RANGES = {"int": (-2**31, 2**31 - 1), "long": (-2**63, 2**63 - 1)}


def _typed(text, kind):
    """(value, ok) of one cell by the export rules."""
    if text is None:
        return None, True
    if kind == "string":
        return text, True
    if kind == "double":
        try:
            return float(text), True
        except ValueError:
            return None, False
    if not _WHOLE.fullmatch(text):
        return None, False
    value = int(text.split(".")[0])
    lo, hi = _RANGES[kind]
    return (value, True) if lo <= value <= hi else (None, False)


def parse_lines(rows):
    """rows: (file_name, snapshot_at, line_no, line).  Returns (typed, rejected) lists."""
    headers = {}
    for f, _, n, line in rows:
        if n == 1:
            headers[f] = next(csv.reader([line]))
    typed, rejected = [], []
    for f, snap, n, line in rows:
        if n == 1:
            continue
        cells = next(csv.reader([line])) if line else [""]
        header = headers.get(f)
        if header is None or len(cells) != len(header):
            rejected.append((f, n, "cell_count", None, line))
            continue
        by_name = {}
        for i, name in enumerate(header):
            if name not in by_name:
                by_name[name] = (i, cells[i] if cells[i] != "" else None)
        values, first_bad = {}, None
        for name, kind in MATCH_COLUMNS:
            pos, text = by_name.get(name, (None, None))
            value, ok = _typed(text, kind)
            values[name] = value
            if not ok and (first_bad is None or pos < first_bad[0]):
                first_bad = (pos, name)
        if first_bad is not None:
            rejected.append((f, n, "bad_value", first_bad[1], line))
        else:
            typed.append((f, snap, n, values))
    return typed, rejected


def latest_per_participant(typed):
    """Last delivered version per (gameid, participantid) by (snapshot_at, file_name, line_no)."""
    best = {}
    for f, snap, n, values in typed:
        if values["gameid"] is None or values["participantid"] is None:
            continue
        key = (values["gameid"], values["participantid"])
        order = (snap, f, n)
        if key not in best or order > best[key][0]:
            best[key] = (order, f, snap, values)
    return best


def elo(games, k=32.0, start=1500.0):
    """games: (time, gameid, blue, red, blue_win) -> {team: (games, rating)}."""
    rating, played = {}, {}
    for _, _, blue, red, blue_win in sorted(games, key=lambda g: (g[0], g[1])):
        ra, rb = rating.get(blue, start), rating.get(red, start)
        expected = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        rating[blue] = ra + k * (blue_win - expected)
        rating[red] = rb + k * ((1 - blue_win) - (1 - expected))
        played[blue] = played.get(blue, 0) + 1
        played[red] = played.get(red, 0) + 1
    return {t: (played[t], rating[t]) for t in rating}


def pagerank(results, damping=0.85, iters=2000):
    """results: (winner, loser) -> {team: rank} by power iteration on the whole graph."""
    teams = sorted({t for r in results for t in r})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    losses = np.zeros(n)
    w = {}
    for winner, loser in results:
        losses[idx[loser]] += 1
        w[(idx[loser], idx[winner])] = w.get((idx[loser], idx[winner]), 0) + 1
    rank = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = np.zeros(n)
        for (u, v), c in w.items():
            nxt[v] += rank[u] * c / losses[u]
        dangling = rank[losses == 0].sum()
        nxt = (1 - damping) / n + damping * (nxt + dangling / n)
        if np.max(np.abs(nxt - rank)) < 1e-16:
            rank = nxt
            break
        rank = nxt
    return {t: rank[idx[t]] for t in teams}


def bradley_terry(games):
    """games: (winner, loser) -> {team: strength}, with a virtual win and loss against strength 1."""
    teams = sorted({t for g in games for t in g})
    idx = {t: i for i, t in enumerate(teams)}
    wins = np.ones(len(teams))
    pairs = {}
    for winner, loser in games:
        wins[idx[winner]] += 1
        key = (idx[winner], idx[loser])
        pairs[key] = pairs.get(key, 0) + 1
    s = np.ones(len(teams))
    for _ in range(100000):
        denom = 2.0 / (s + 1.0)
        for (i, j), c in pairs.items():
            denom[i] += c / (s[i] + s[j])
            denom[j] += c / (s[i] + s[j])
        nxt = wins / denom
        if np.max(np.abs(nxt - s) / nxt) < 1e-12:
            s = nxt
            break
        s = nxt
    return {t: s[idx[t]] for t in teams}


def components(edges):
    """edges: (a, b) -> {vertex: smallest vertex of its component} by union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def close(a, b, rel=1e-6):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
