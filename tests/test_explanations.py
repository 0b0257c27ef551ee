"""Feature contributions against their definition, summed over every set of known features."""

from __future__ import annotations

from itertools import combinations
from math import factorial, log

import numpy as np
import pytest

from txnscore.functions.columns import FEATURES
from txnscore.operators.explanations import base_score, contributions, explain, leaves
from txnscore.operators.models import fit_pipeline, score
from txnscore.plans import training

NAMES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def fitted(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(600, 4)).round(1)
    label = (x[:, 0] * x[:, 1] + x[:, 0] > 0.3).astype(int)  # c and d say nothing about the label
    rows = spark.createDataFrame([(i, *map(float, r), int(y)) for i, (r, y) in enumerate(zip(x, label))], "txn_id long, a double, b double, c double, d double, Class int")
    return rows, fit_pipeline("gbt", rows, NAMES, maxIter=3, maxDepth=4)


def value(node, row, known) -> float:
    """The tree's score when only these features are known."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    left, right, split = node.leftChild(), node.rightChild(), node.split()
    if split.featureIndex() in known:
        return value(left if row[split.featureIndex()] <= split.threshold() else right, row, known)
    n = [child.impurityStats().rawCount() for child in (left, right)]
    return (n[0] * value(left, row, known) + n[1] * value(right, row, known)) / sum(n)


def test_equals_definition(fitted):
    rows, pipeline = fitted
    model = pipeline.stages[-1]
    trees = [(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    total = lambda row, known: 2 * sum(weight * value(root, row, known) for root, weight in trees)
    sample = np.array([[r[n] for n in NAMES] for r in rows.orderBy("txn_id").limit(6).collect()])
    got = contributions(sample, leaves(model))
    for row, parts in zip(sample, got):
        for i in range(4):
            others = [j for j in range(4) if j != i]
            want = sum(factorial(k) * factorial(3 - k) / factorial(4) * (total(row, {*s, i}) - total(row, set(s)))
                       for k in range(4) for s in combinations(others, k))
            assert parts[i] == pytest.approx(want, abs=1e-9)
    assert base_score(leaves(model)) == pytest.approx(total(sample[0], set()), abs=1e-9)


def test_parts_add_up_to_the_score(fitted):
    rows, pipeline = fitted
    out = explain(score(pipeline, rows, ["txn_id", *NAMES]), pipeline.stages[-1], NAMES).collect()
    assert len(out) == 600
    for r in out:
        assert r.base + sum(r.contributions) == pytest.approx(log(r.probability / (1 - r.probability)), abs=1e-6)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_flagged_transactions(spark, request, which):
    out = training.explain_flagged_transactions(spark, request.getfixturevalue(which)).collect()
    assert len({r.txn_id for r in out}) == len(out) > 0
    assert len({r.base for r in out}) == 1
    for r in out:
        assert r.probability > 0.5 and len(r.contributions) == len(FEATURES)
        assert r.base + sum(r.contributions) == pytest.approx(log(r.probability / (1 - r.probability)), abs=1e-6)
