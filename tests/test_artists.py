"""Returning artists, spellings and credits against plain computations."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest
from chartlake.plans import catalog
from chartlake.sources.tables import scan_table
from tests.conftest import data_dir


def table(spark, name):
    return scan_table(spark, data_dir("sf0.001"), name, catalog.INPUT_SCHEMAS[name])


def test_returning_artists_are_about_the_exact_counts(spark):
    charted = defaultdict(set)
    for artist, market, day in table(spark, "track_facts").select("artist_name", "chart_market", "chart_date").collect():
        if artist is not None and market is not None:
            charted[market, day.date() - dt.timedelta(days=day.weekday())].add(artist)

    def between(market, week, first, last):
        return set().union(*(a for (m, w), a in charted.items() if m == market and first <= (week - w).days // 7 <= last))

    rows = catalog.returning_artists(spark, data_dir("sf0.001")).collect()
    assert {(r.chart_market, r.week_start) for r in rows} == set(charted)
    for r in rows:
        now, before = between(r.chart_market, r.week_start, 0, 51), between(r.chart_market, r.week_start, 52, 103)
        assert (r.artists_estimate, r.returning_estimate) == (len(now), len(now & before))


def alike(a, b):
    a, b = a.lower(), b.lower()
    if a == b:
        return True
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def solved(titles):
    """Scores and credits by solving the linear equations."""
    names = sorted({a for a, _ in titles if a is not None})
    links = defaultdict(set)
    for artist, title in titles:
        for text in re.findall(r"(?i)\(feat\. ([^)]*)\)", title or "") if artist is not None else ():
            links[artist] |= {n for n in ([text] if text in names else re.split(", | & ", text)) if n in names and n != artist}
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for name in names:
        for other in links[name] or names:
            passed[place[other], place[name]] = 0.85 / len(links[name] or names)
    scores = np.linalg.solve(np.eye(n) - passed, np.full(n, 0.15 / n))
    return {name: (scores[place[name]], sum(name in links[o] for o in names)) for name in names}
