"""Calibrated probabilities against the definition of the best rising function."""

from __future__ import annotations

import random
import uuid
from itertools import groupby

import numpy as np
import pytest

from txnscore.operators.calibration import calibrate, fit_calibrations
from txnscore.plans import prediction_log as PL


def best_rising(points: list[tuple[float, int]]) -> tuple[list[float], list[float]]:
    """Distinct probabilities and their values: the greatest over starts of the least over ends of the mean label."""
    groups = [(p, [label for _, label in same]) for p, same in groupby(sorted(points), key=lambda r: r[0])]
    total = np.cumsum([0] + [sum(labels) for _, labels in groups])
    count = np.cumsum([0] + [len(labels) for _, labels in groups])
    mean = lambda i, j: (total[j + 1] - total[i]) / (count[j + 1] - count[i])
    n = len(groups)
    return [p for p, _ in groups], [max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)]


def test_equals_definition(spark, tmp_path):
    draw = random.Random(5)
    rows = []
    for run in (1, 2):  # run 2 has few distinct probabilities; a tenth of the rows has no label
        for txn in range(400):
            p = draw.random() if run == 1 else draw.randrange(8) / 8
            rows.append((run, txn, p, None if txn % 10 == 0 else int(draw.random() < p * p)))
    rows += [(3, 1, 0.4, None), (1, 900, 1e-9, None), (1, 901, 1.0, None), (1, 902, 0.5, 2)]
    pairs = spark.createDataFrame(rows, "run_id long, txn_id long, probability double, Class int").repartition(5)
    folder = str(tmp_path / uuid.uuid4().hex)
    runs = fit_calibrations(pairs, folder)
    assert runs == [1, 2]
    got = {(r.run_id, r.txn_id): r.calibrated for r in calibrate(pairs.drop("Class"), folder, runs).collect()}
    assert len(got) == len(rows) and got[3, 1] is None
    for run in runs:
        x, y = best_rising([(p, label) for r, _, p, label in rows if r == run and label in (0, 1)])
        for r, txn, p, _ in rows:
            if r == run:
                assert got[run, txn] == pytest.approx(np.interp(p, x, y), abs=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sum_and_order_are_kept(spark, request, which):
    base = request.getfixturevalue(which)
    out = PL.recalibrate_run_scores(spark, base)
    assert out.columns == ["run_id", "txn_id", "probability", "calibrated"]
    labels = PL._pairs(spark, base).where("Class IN (0, 1)").select("run_id", "txn_id", "Class")
    for row in out.join(labels, ["run_id", "txn_id"]).groupBy("run_id").agg({"calibrated": "sum", "Class": "sum"}).collect():
        assert row["sum(calibrated)"] == pytest.approx(row["sum(Class)"], abs=1e-6)
    for _, same in groupby(sorted((r.run_id, r.probability, r.calibrated) for r in out.collect() if r.calibrated is not None), key=lambda r: r[0]):
        values = [r[2] for r in same]
        assert all(a <= b + 1e-12 for a, b in zip(values, values[1:]))
