"""Mining against a comparison of all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string"


def all_pairs(rows, positives=5, negatives=5, percent=80, scale=256):
    """The result by definition, from every pair of an anchor and a row."""
    usable = {(i, label, tuple(math.floor(scale * float(np.float32(x))) for x in v)) for i, label, v, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, own, point in usable:
        if anchor % 10:
            continue
        scores = sorted((-sum(map(int.__mul__, point, v)), i, label) for i, label, v in usable if i != anchor)
        for best, positive, _ in [s for s in scores if s[2] == own][:positives]:
            near = [s for s in scores if s[2] != own and -percent * best <= -100 * s[0] <= -100 * best][:negatives]
            found += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


def mined(spark, rows, **options):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, **options).collect()))


def clustered(count, spread, seed):
    """Vectors around a few centres, so that ranges along the tree leave some rows out."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, 8))
    return [(i, int(random.integers(4)), (centres[i % 6] + spread * random.normal(size=8)).tolist(), "x") for i in range(count)]


@pytest.mark.parametrize("spread", [0.01, 0.3, 2.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 25)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 9)
    rows = clustered(400, spread, 5)
    assert mined(spark, rows) == all_pairs(rows) != []


def test_odd_rows(spark):
    nan, inf = math.nan, math.inf
    rows = [(0, 1, [1.0, 0.5], "a"), (1, 1, [1.0, 0.5], "a"), (2, 1, [1.0, 0.5], "a"), (3, 2, [1.0, 0.5], "a"), (4, 2, [1.0, 0.5], "a"),
            (5, 2, [1.0], "short"), (6, 2, [], "empty"), (7, None, [1.0, 0.5], "a"), (8, 2, None, "a"), (9, 2, [1.0, None], "a"),
            (11, 2, [nan, 0.5], "a"), (12, 2, [inf, 0.5], "a"), (10, 2, [-1.0, 0.1], "lonely"), (20, 3, [0.0, 0.0], "zero")]
    expected = all_pairs([r if r[2] is None or len(r[2]) == 2 else (*r[:2], (r[2] + [0.0, 0.0])[:2], r[3]) for r in rows])
    assert mined(spark, rows) == expected != []
    assert mined(spark, rows * 3) == expected
    assert mined(spark, []) == []
    assert mined(spark, [(1, 1, [1.0], "no anchor")]) == []


def test_many_equal_vectors(spark):
    rows = [(i, i % 2, [0.5, 0.25], "x") for i in range(3000)]
    found = defaultdict(list)
    for anchor, positive, rank, negative, high, low in mined(spark, rows):
        assert high == low
        found[anchor, positive].append((rank, negative))
    assert len(found) == 1500 and found[10, 0] == [(1, 1), (2, 3), (3, 5), (4, 7), (5, 9)]


def test_ranges_leave_out_far_rows():
    import pyarrow as pa

    rows = clustered(600, 0.01, 3)
    anchors = pa.table({"vec_id": [r[0] for r in rows[:60]], "label": [r[1] for r in rows[:60]], "embedding": [r[2] for r in rows[:60]]})
    tree, = hard_negatives.forest(anchors, 256)
    points = hard_negatives.matrix(pa.array([r[2] for r in rows]), 8, 256)
    exact = tree.points @ points.T
    high = exact.max(axis=1)
    calls = list(tree.scores(points, np.ones(exact.shape, bool), 0.99 * high, high))
    assert sum(len(a) for a, _, _ in calls) == (exact >= 0.99 * high[:, None]).sum()


def test_too_long_vectors_are_refused(spark):
    with pytest.raises(Exception, match="too long"):
        mined(spark, [(0, 1, [1e9], "x"), (1, 1, [1.0], "x")])
