"""Feature drift against the exact distance between two sets of values."""

from __future__ import annotations

import math
import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES
from txnscore.operators.drift import feature_drift
from txnscore.plans.transactions import RECORDED_STATE_CUTOFF_EPOCH, feature_drift_since_training


def exact(old: list, new: list) -> tuple:
    a, b = (sorted(x for x in side if x is not None and math.isfinite(x)) for side in (old, new))
    distance = max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in a + b) if a and b else None
    return len(a), len(b), distance


def assert_close(got, want: dict):
    assert len(got) == len(want)
    for row in got:
        n_old, n_new, distance = want[row.feature]
        assert (row.n_old, row.n_new) == (n_old, n_new)
        assert row.distance == distance if distance is None else abs(row.distance - distance) <= 0.005, row


@pytest.fixture(scope="module")
def columns() -> dict[str, tuple[list, list]]:
    """Values before and after: with ties, of either sign, very close together, equal, and missing on one side."""
    draw = random.Random(8)
    odd = [None, float("nan"), float("inf"), -float("inf"), 0.0, -0.0, 5e-324, 1e300]
    return {
        "ties": ([draw.choice([0.0, 1.0, -2.5]) for _ in range(4000)] + odd, [draw.choice([0.0, 0.0, 1.0, 3.0]) for _ in range(3000)]),
        "signs": ([draw.gauss(0, 1) for _ in range(4000)], [draw.gauss(0.1, 1.2) for _ in range(3000)] + odd),
        "close": ([1e6 + draw.random() for _ in range(4000)], [1e6 + draw.random() ** 1.5 for _ in range(3000)]),
        "equal": ([7.0] * 4000, [7.0] * 3000),
        "one_side": ([1.0] * 4000, [None] * 3000),
        "none": ([None] * 4000, [None] * 3000),
    }


def table(spark, columns: dict, flip: bool = False):
    sides = [[(side, *values) for values in zip(*[c[side][:n] for c in columns.values()])] for side, n in ((0, 4000), (1, 3000))]
    rows = spark.createDataFrame(sides[0] + sides[1], "side int, " + ", ".join(f"{c} double" for c in columns)).repartition(6)
    return feature_drift(rows, F.col("side") == int(flip), list(columns)).collect()


def test_distances_are_within_the_error(spark, columns):
    want = {name: exact(old[:4000], new[:3000]) for name, (old, new) in columns.items()}
    assert want["close"][2] > 0.1 and want["equal"][2] == 0
    got = table(spark, columns)
    assert_close(got, want)
    swapped = {row.feature: (row.n_new, row.n_old, row.distance) for row in table(spark, columns, flip=True)}
    assert swapped == {row.feature: (row.n_old, row.n_new, row.distance) for row in got}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_drift_of_landed_rows(spark, request, which):
    base = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{base}/card_txns.parquet").withColumn("old", F.unix_micros("loaded_at") < RECORDED_STATE_CUTOFF_EPOCH * 10**6).collect()
    want = {name: exact([r[name] for r in rows if r.old], [r[name] for r in rows if not r.old]) for name in FEATURES}
    assert_close(feature_drift_since_training(spark, base).collect(), want)
