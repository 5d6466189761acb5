"""Hard negatives against a plain search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowwatch.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, slab int"


def by_hand(rows, is_anchor, positives=5, negatives=3, band=(50, 95)):
    taking_part = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for own, vector, label in taking_part:
        if not is_anchor(own):
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, v, other in taking_part if i != own)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and band[0] * -p <= 100 * -s[0] <= band[1] * -p]
            out += [(own, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def found(spark, rows, anchors):
    made = spark.createDataFrame([(*row, "clashing", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, H.hard_negatives(made, anchors).collect()))


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_a_search_of_all_pairs(spark, spread, monkeypatch):
    monkeypatch.setattr(H, "SLAB_ROWS", 100)
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(4, 20)) + 0.5
    rows = [(i, (centres[i % 4] + spread * chance.normal(size=20)).tolist(), int(chance.integers(0, 5))) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(60)]  # one vector many times
    got = found(spark, rows, F.col("vec_id") % 10 == 0)
    assert got == by_hand(rows, lambda i: i % 10 == 0) and len(got) > 100


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.7, 0.0], 2), (3, None, 2), (4, [0.8, None], 2), (5, [0.8, nan], 2),
        (6, [0.8, inf], 2), (7, [0.8, 0.0], None), (8, [0.0, 0.0], 1), (9, [0.0, 5.0], 3), (10, [-1.0, 0.0], 1), (11, [0.7, 0.0], 0),
    ]
    # 8 scores 0, so rows that score 0 are its negatives; 10 scores below 0 and has none.
    assert found(spark, rows, F.col("vec_id") == 0) == by_hand(rows, lambda i: i == 0) == [
        (0, 1, 1, 2, 65536, 45824), (0, 1, 2, 11, 65536, 45824), (0, 8, 1, 9, 0, 0)]
    assert found(spark, [], F.lit(True)) == []
    assert found(spark, rows, F.lit(None).cast("boolean")) == []


def test_shorter_vectors_end_in_zeros(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0, 0.0], 1), (2, [0.6], 2), (3, [], 2)]
    assert found(spark, rows, F.col("vec_id") == 0) == [(0, 1, 1, 2, 65536, 39168)]


def test_bounds_hold():
    chance = random.Random(2)
    vectors = np.array([[chance.randrange(-500, 500) * chance.choice([0, 1, 1, 9]) for _ in range(37)] for _ in range(200)])
    slab = H.Slab(np.arange(200), np.zeros(200, int), vectors)
    for own in vectors[:30]:
        scores = vectors @ own
        width = None
        for level, segments in enumerate(H.SEGMENTS):
            anchor = [part[0] for part in H.summaries(own[None], segments)]
            low, high = slab.bounds(level, slice(None), anchor)
            assert (low <= scores).all() and (scores <= high).all()
            assert width is None or (high - low).mean() < width
            width = (high - low).mean()
