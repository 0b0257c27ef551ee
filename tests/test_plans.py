"""Physical-plan properties that matter at scale: JVM-only work, single scans, early limits."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES, LABEL
from txnscore.plans import feed, prediction_log, runs, training, transactions

PLAIN_JOBS = [
    prediction_log.prediction_log_coverage, prediction_log.run_confusion_counts,
    prediction_log.run_weighted_metrics, prediction_log.run_class_metrics, prediction_log.threshold_sweep,
    prediction_log.calibration_bins, prediction_log.run_agreement, prediction_log.top_scored_transactions,
    transactions.feature_profile, transactions.class_balance, transactions.txn_load_quality_by_day,
    transactions.merchant_fraud_rates, transactions.late_arrival_by_hour, transactions.split_class_counts,
    runs.latest_run_per_family, runs.run_status_summary, runs.model_version_diff,
    feed.csv_feed_quarantine, feed.feed_file_inventory, feed.csv_inferred_types,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[j.__name__ for j in PLAIN_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_metrics_scan_each_input_once(spark, sf0001):
    plan = _plan(prediction_log.run_weighted_metrics(spark, sf0001))
    assert plan.count("txn_scores.parquet") == 1
    assert plan.count("card_txns.parquet") == 1


def test_review_queue_limits_before_shuffle(spark, sf0001):
    plan = _plan(prediction_log.top_scored_transactions(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_are_pruned(spark, sf0001):
    plan = _plan(prediction_log.run_weighted_metrics(spark, sf0001))
    assert "ReadSchema: struct<txn_id:bigint,Class:int>" in plan


def test_random_split_reads_one_column_once(spark, sf0001):
    plan = _plan(transactions.random_split_membership(spark, sf0001))
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<txn_id:bigint>" in plan and "Sort" not in plan


def test_training_rows_run_as_compiled_code(spark, tmp_path, capsys):
    """The JVM interprets methods of over 8000 bytes, which makes every pass over the training rows slow."""
    path = str(tmp_path / "txns")
    spark.range(10).select(F.col("id").alias("txn_id"), *[F.rand(1).alias(c) for c in FEATURES], F.lit(1).alias(LABEL)).write.parquet(path)
    training.prepare(spark, spark.read.parquet(path), None).where("is_train").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
