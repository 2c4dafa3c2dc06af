"""Hard negatives against a search of all rows, and the curve and bounds behind them."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import hard_negatives
from meteolake.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    def sound(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    rows = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, label, v, _ in rows if i is not None and label is not None and sound(v)]
    result = []
    for anchor, label, v in filter(lambda row: is_anchor(row[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            result += [(anchor, positive, rank + 1, s[1], -minus, -s[0]) for rank, s in enumerate(fitting[:negatives])]
    return sorted(result)


@pytest.mark.parametrize("clustered", [False, True])
def test_against_all_rows(spark, clustered, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 5)
    monkeypatch.setattr(hard_negatives, "ZONES_TOGETHER", 7)
    monkeypatch.setattr(hard_negatives, "ASKED_TOGETHER", 16)
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.standard_normal((900, 8)) / 4)
    if clustered:
        vectors = np.float32(vectors / 8 + rng.standard_normal((12, 8))[rng.integers(0, 12, 900)] / 3)
    vectors[300:500] = vectors[300]  # many equal vectors, so many ties
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(2000, None, [0.5] * 8, ""), (2020, 1, None, ""), (2040, 1, [None] + [0.5] * 7, ""), (2060, 1, [math.nan] * 8, ""),
             (2080, 2, [math.inf] * 8, ""), (2100, 3, [0.3, -0.2], ""), (2120, 3, [], ""), (None, 1, [0.1] * 8, ""), (2140, 9, [0.2] * 8, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 20 == 0)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_curve_steps_to_neighbours(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
