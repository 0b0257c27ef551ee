"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscore.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 8))
    made = [(i, [float(x) for x in np.float32(centres[i % 4] * (0.3 + i % 3) + draw.normal(size=8) * 0.6)], int(draw.integers(4)), "x") for i in range(400)]
    odd = [(400, None, 1, "x"), (401, made[1][1], None, "x"), (402, [1.0, float("nan")], 1, "x"), (403, [1.0, None], 1, "x"), (404, [], 1, "x"), (410, [0.0] * 8, 2, "x"), (405, [2.0, 1.0], 2, "x")]
    ties = [(500 + i, made[10][1], i % 2, "x") for i in range(60)]
    return made + odd + ties + [made[3], made[10]]


def brute_force(rows, every: int):
    whole = {}
    for vec_id, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = ([math.floor(256 * x) for x in vector], label)
    out = set()
    for anchor, (vector, label) in whole.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, l) for i, (other, l) in whole.items() if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            out |= {(anchor, positive, at, i, -p, -n) for at, (n, i, _) in enumerate(fits, 1)}
    return out


def test_results_equal_all_pairs(spark, rows, monkeypatch):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = brute_force(rows, 5)
    assert len(want) > 1000
    for block_values in (1 << 22, 300):  # one block of anchors, and several
        monkeypatch.setattr(H, "BLOCK_VALUES", block_values)
        got = [tuple(row) for row in H.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()]
        assert set(got) == want and len(got) == len(want)


def test_walks_stop_before_the_end_of_the_list(monkeypatch):
    draw = np.random.default_rng(1)
    vectors = np.floor(256 * np.concatenate([draw.normal(size=8) * 3 + draw.normal(size=(500, 8)) * 0.1 for _ in range(10)]))
    ids, labels = np.arange(len(vectors)), np.zeros(len(vectors), int)
    anchors = H._clustered(ids[::50], labels[::50], vectors[::50])
    scored = []
    monkeypatch.setattr(H, "_keep", lambda best, who, *found, keep=H._keep: (scored.append(1), keep(best, who, *found)))
    best = np.full((len(anchors.ids), 5), -np.inf)
    H._walk(anchors, ids, labels, vectors, True, best, np.full(best.shape, H.NOBODY))
    assert len(scored) < len(np.unique(anchors.cluster)) * len(vectors) / H.STEP / 2
    every = np.sort(anchors.vectors @ vectors.T - 1e18 * (anchors.ids[:, None] == ids), axis=1)[:, :-6:-1]
    assert (best == every).all()


def test_no_rows_and_no_anchors(spark, rows):
    vectors = spark.createDataFrame(rows[:20], SCHEMA)
    assert H.hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert H.hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0
    assert H.hard_negatives(vectors.where("vec_id = 1"), F.lit(True)).count() == 0
