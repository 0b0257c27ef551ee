"""Training jobs: closed forms, evaluator parity, split counts, saved artefacts and round trips."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.oracle import duck
from txnscore.functions.columns import FEATURES, is_usable
from txnscore.operators import models as M
from txnscore.operators.evaluation import binary_scores
from txnscore.plans import training as TR
from txnscore.plans.feed import csv_ingest_declared
from txnscore.plans import transactions_sql as TSQL


def _usable_split_counts(base):
    sql = f"""SELECT {TSQL._IS_TRAIN} AS t, count(*), count(*) FILTER (WHERE "Class" = 1)
              FROM card_txns WHERE {TSQL._USABLE} GROUP BY 1"""
    return {r[0]: (r[1], r[2]) for r in duck(base).sql(sql).fetchall()}


def test_four_family_comparison(spark, sf0001):
    out = {r.family: r for r in TR.four_family_comparison(spark, sf0001).collect()}
    assert set(out) == {"lr", "dt", "rf", "gbt"}
    counts = _usable_split_counts(sf0001)
    for r in out.values():
        assert r.n_train == counts[True][0]
        assert r.n_test == counts[False][0] and r.n_test_fraud == counts[False][1]
        assert r.tp + r.fp + r.fn + r.tn == r.n_test
        assert r.tp + r.fn == r.n_test_fraud
        assert math.isclose(r.accuracy, (r.tp + r.tn) / r.n_test)
        assert math.isclose(r.recall, r.accuracy)
    ws = TR.Workspace(spark, sf0001)
    for fam in out:
        assert os.path.exists(os.path.join(ws.model_path(fam), "metadata", "_SUCCESS"))
    ledger = spark.read.parquet(ws.ledger)
    fin = ledger.where(F.col("status") == "finished").select("family").distinct().collect()
    assert {r.family for r in fin} >= {"lr", "dt", "rf", "gbt"}
    js = spark.read.json(ws.scores).collect()
    assert all(set(json.loads(json.dumps(r.asDict()))) >= {"accuracy", "precision", "recall", "f1"} for r in js)


def test_scores_match_mllib_evaluator(spark, sf001):
    """The one-pass scores equal MLlib's evaluator on a real fit."""
    txns = spark.read.parquet(f"{sf001}/card_txns.parquet")
    from txnscore.functions.columns import hash_is_train, is_usable
    rows = txns.where(is_usable()).withColumn("is_train", hash_is_train("txn_id"))
    model = M.fit_pipeline("dt", rows.where("is_train"))
    scored = M.score(model, rows.where(~F.col("is_train")), prob_col="p_fraud")
    ours = binary_scores(scored).collect()[0]
    for name, metric in [("accuracy", "accuracy"), ("precision", "weightedPrecision"),
                         ("recall", "weightedRecall"), ("f1", "f1")]:
        ev = MulticlassClassificationEvaluator(labelCol="Class", predictionCol="prediction", metricName=metric)
        assert math.isclose(ours[name], ev.evaluate(scored.withColumn("Class", F.col("Class").cast("double"))),
                            rel_tol=1e-12)


def test_scores_of_a_never_predicted_class(spark):
    rows = [(1, 0.0)] * 3 + [(0, 0.0)] * 7
    df = spark.createDataFrame(rows, "Class int, prediction double")
    r = binary_scores(df).collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == (0, 0, 3, 7)
    assert math.isclose(r.precision, 0.7 * 0.7)
    empty = binary_scores(df.where("false")).collect()[0]
    assert empty.n == 0 and empty.accuracy is None and empty.f1 is None


def test_logistic_closed_form(spark):
    """One binary feature: intercept logit(p0), slope logit(p1) - logit(p0)."""
    rows = []
    for x, n, pos in [(0.0, 400, 40), (1.0, 200, 120)]:
        rows += [(x, 1)] * pos + [(x, 0)] * (n - pos)
    df = spark.createDataFrame(rows, "x double, Class int")
    model = M.classifier_pipeline("lr", ["x"], tol=1e-12).fit(df).stages[-1]
    logit = lambda p: math.log(p / (1 - p))
    assert abs(model.intercept - logit(0.1)) < 1e-4
    assert abs(model.coefficients[0] - (logit(0.6) - logit(0.1))) < 1e-4


def test_stump_split_is_a_midpoint(spark):
    """A depth-1 tree on an integer feature splits at a midpoint between observed values."""
    rows = [(float(v), 1 if v <= -4 else 0) for v in range(-8, 8) for _ in range(5)]
    df = spark.createDataFrame(rows, "f double, Class int")
    tree = M.classifier_pipeline("dt", ["f"], maxDepth=1).fit(df).stages[-1]
    assert "-3.5" in tree.toDebugString


def test_fitted_model_roundtrip(spark, sf0001):
    out = TR.fitted_model_roundtrip(spark, sf0001).collect()
    counts = _usable_split_counts(sf0001)
    n = counts[True][0] + counts[False][0]
    assert {r.family for r in out} == {"lr", "dt", "rf", "gbt"}
    assert all(r.n_scored == n and r.n_differ == 0 for r in out)


def test_bare_model_roundtrip_and_refusal(spark, sf0001):
    from pyspark.ml import PipelineModel
    r = TR.bare_model_roundtrip(spark, sf0001).collect()[0]
    assert r.n_differ == 0 and r.n_coefficients == 30
    assert r.n_scored == _usable_split_counts(sf0001)[False][0]
    ws = TR.Workspace(spark, sf0001)
    root = f"{ws.root}/models/lr_bare_roundtrip"
    latest = sorted(os.listdir(root))[-1]
    with pytest.raises(Exception):
        PipelineModel.load(f"{root}/{latest}")


def test_rounds_curve_ends_at_the_model(spark, sf0001):
    curve = sorted(TR.gbt_rounds_holdout_curve(spark, sf0001).collect(), key=lambda r: r.round)
    assert [r.round for r in curve] == list(range(1, 11))
    final = TR.gbt_train_evaluate(spark, sf0001).collect()[0]
    last = curve[-1]
    assert (last.tp, last.fp, last.fn, last.tn) == (final.tp, final.fp, final.fn, final.tn)
    assert all(r.tp + r.fp + r.fn + r.tn == r.n_test for r in curve)
    assert all(r.log_loss > 0 for r in curve)


def test_feature_importance_sums(spark, sf0001):
    rows = TR.tree_feature_importance(spark, sf0001).collect()
    assert len(rows) == 90
    for fam in ("dt", "rf", "gbt"):
        s = sum(r.importance for r in rows if r.family == fam)
        assert abs(s - 1.0) < 1e-9 or s == 0
        assert all(0 <= r.importance <= 1 for r in rows if r.family == fam)


def test_holdout_ranking_brute_force(spark, sf0001):
    out = {r.family: r for r in TR.family_holdout_ranking(spark, sf0001).collect()}
    assert set(out) == {"lr", "dt", "rf", "gbt"}
    for r in out.values():
        assert r.auc is None or 0.0 <= r.auc <= 1.0


def test_batch_score_uses_saved_model(spark, sf0001):
    out = TR.batch_score_transactions(spark, sf0001)
    rows = out.collect()
    sql = f"SELECT count(DISTINCT txn_id) FROM card_txns WHERE {TSQL._USABLE}"
    assert len(rows) == duck(sf0001).sql(sql).fetchall()[0][0]
    assert len({r.txn_id for r in rows}) == len(rows)
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)


def test_logistic_coefficients_shape(spark, sf0001):
    rows = TR.logistic_coefficients(spark, sf0001).collect()
    assert len(rows) == 31 and rows[0].term == "intercept"
    assert [r.term for r in rows[1:]] == FEATURES


def test_scored_test_preview(spark, sf0001):
    rows = TR.scored_test_preview(spark, sf0001).collect()
    assert 0 < len(rows) <= 5
    ids = [r.txn_id for r in rows]
    assert ids == sorted(ids)
    assert all(len(r.features) == 30 and r.prediction in (0.0, 1.0) for r in rows)


def test_training_summary_parity(spark, sf0001):
    for r in TR.training_summary_parity(spark, sf0001).collect():
        assert math.isclose(r.model_summary, r.one_pass, rel_tol=1e-12, abs_tol=1e-12), r


def test_quality_floors_on_ranking_and_fraud_recall(spark, sf001):
    """Floors on what matters under class imbalance: ranking quality and fraud recall, not accuracy."""
    auc = {r.family: r.auc for r in TR.family_holdout_ranking(spark, sf001).collect()}
    assert auc["gbt"] >= 0.9 and auc["lr"] >= 0.9
    r = TR.gbt_train_evaluate(spark, sf001).collect()[0]
    assert r.tp / (r.tp + r.fn) >= 0.5


def test_training_from_csv_rows_without_a_key(spark, sf001):
    r = TR.csv_feed_train_evaluate(spark, sf001).first()
    rows = csv_ingest_declared(spark, sf001)
    usable = rows.where(is_usable())
    assert (r.n_rows, r.n_usable, r.n_fraud) == (rows.count(), usable.count(), usable.where("Class = 1").count())
    assert r.n_train + r.n_test == r.n_usable and r.tp + r.fp + r.fn + r.tn == r.n_test
    assert abs(r.n_train - 0.8 * r.n_usable) <= 4 * math.sqrt(0.16 * r.n_usable)
    assert r.n_differ == 0 and math.isclose(r.accuracy, (r.tp + r.tn) / r.n_test)


def test_rows_without_a_key_are_written_before_they_are_split(spark, sf0001):
    with pytest.raises(ValueError, match="target"):
        TR.prepare(spark, spark.read.parquet(f"{sf0001}/card_txns.parquet"), None, key=None)
