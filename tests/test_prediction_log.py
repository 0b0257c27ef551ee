"""Prediction-log jobs against their reference SQL, on the regular and the dirty tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from txnscore.plans import prediction_log as PL
from txnscore.plans import prediction_log_sql as SQL

CASES = [
    (PL.prediction_log_coverage, SQL.PREDICTION_LOG_COVERAGE),
    (PL.run_confusion_counts, SQL.RUN_CONFUSION_COUNTS),
    (PL.run_weighted_metrics, SQL.RUN_WEIGHTED_METRICS),
    (PL.run_class_metrics, SQL.RUN_CLASS_METRICS),
    (PL.run_metrics_by_event_day, SQL.RUN_METRICS_BY_EVENT_DAY),
    (PL.run_metrics_by_merchant, SQL.RUN_METRICS_BY_MERCHANT),
    (PL.threshold_sweep, SQL.THRESHOLD_SWEEP),
    (PL.run_cost_curve, SQL.RUN_COST_CURVE),
    (PL.roc_auc_exact, SQL.ROC_AUC_EXACT),
    (PL.average_precision, SQL.AVERAGE_PRECISION),
    (PL.calibration_bins, SQL.CALIBRATION_BINS),
    (PL.lift_by_decile, SQL.LIFT_BY_DECILE),
    (PL.top_scored_transactions, SQL.TOP_SCORED_TRANSACTIONS),
    (PL.run_agreement, SQL.RUN_AGREEMENT),
    (PL.run_ranking_difference, SQL.RUN_RANKING_DIFFERENCE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


def test_auc_approx_close_to_exact(spark, odd_dir):
    exact = {r.run_id: r for r in PL.roc_auc_exact(spark, odd_dir).collect()}
    approx = {r.run_id: r for r in PL.roc_auc_approx(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.n_pos, a.n_neg) == (e.n_pos, e.n_neg)
        if e.auc is None:
            assert a.auc is None
        else:
            assert 0.0 <= a.auc <= 1.0 and abs(a.auc - e.auc) <= 0.01


def test_weighted_metrics_golden_matrix(spark):
    """A confusion matrix that reproduces a published set of weighted scores to 1e-12."""
    from txnscore.operators.predictions import metrics_from_confusion
    counts = spark.createDataFrame(
        [(1, 0, 0.0, 56874), (1, 0, 1.0, 7), (1, 1, 0.0, 26), (1, 1, 1.0, 78)],
        "run_id bigint, label int, prediction double, n bigint")
    r = metrics_from_confusion(counts).collect()[0]
    assert abs(r.accuracy - 0.9994209002369044) < 1e-12
    assert abs(r.precision - 0.9993935943847628) < 1e-12
    assert abs(r.recall - 0.9994209002369044) < 1e-12
    assert abs(r.f1 - 0.9993918403989529) < 1e-12


def test_metrics_json_export(spark, sf001, tmp_path):
    import json
    out = PL.run_metrics_json_export(spark, sf001, str(tmp_path / "scores"))
    rows = out.collect()
    again = PL.run_metrics_json_export(spark, sf001, str(tmp_path / "scores"))
    assert again.count() == len(rows)
    back = spark.read.json(str(tmp_path / "scores")).collect()
    assert len(back) == len(rows)
    for r in rows:
        obj = json.loads(r.metrics_json)
        assert set(obj) == {"accuracy", "precision", "recall", "f1"}
        assert obj["f1"] == r.f1


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_compaction(spark, request, which, tmp_path):
    from txnscore.operators.predictions import latest_scorings
    base = request.getfixturevalue(which)
    out = PL.prediction_log_compaction(spark, base, str(tmp_path / "log"))
    assert_matches(out, base, SQL.PREDICTION_LOG_COMPACTION)
    again = latest_scorings(out.drop("n_logged")).collect()
    first = {(r.run_id, r.txn_id): (r.probability, r.prediction, r.scored_at) for r in out.collect()}
    assert all(r.n_logged == 1 for r in again)
    assert {(r.run_id, r.txn_id): (r.probability, r.prediction, r.scored_at) for r in again} == first
