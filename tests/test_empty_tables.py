"""Every non-fitting job runs on empty tables with the stored schemas."""

from __future__ import annotations

import pytest

from txnscore.plans import feed, prediction_log, runs, transactions

TABLES = ["card_txns", "txn_scores", "train_runs", "artifact_files", "feed_lines", "txn_cards", "stream_score_log"]

JOBS = [
    prediction_log.prediction_log_coverage, prediction_log.run_confusion_counts,
    prediction_log.run_weighted_metrics, prediction_log.run_class_metrics, prediction_log.run_metrics_by_event_day,
    prediction_log.run_metrics_by_merchant, prediction_log.threshold_sweep, prediction_log.roc_auc_exact,
    prediction_log.roc_auc_approx, prediction_log.average_precision, prediction_log.calibration_bins,
    prediction_log.lift_by_decile, prediction_log.top_scored_transactions, prediction_log.run_agreement,
    transactions.project_card_columns, transactions.hash_train_test_split, transactions.split_class_counts,
    transactions.preview_rows, transactions.class_balance, transactions.amount_by_class,
    transactions.hourly_fraud_rate, transactions.merchant_fraud_rates, transactions.approx_merchants_by_day,
    transactions.txn_load_quality_by_day, transactions.repeated_txn_report, transactions.late_arrival_by_hour,
    transactions.input_changes, transactions.feature_quantiles_approx, transactions.feature_correlation_matrix,
    runs.latest_run_per_family, runs.best_run_per_family, runs.run_status_summary, runs.runs_by_data_version,
    runs.model_registry_view, runs.artifact_run_reconciliation, runs.model_metadata_catalog,
    runs.model_version_diff, feed.csv_feed_quarantine, feed.csv_inferred_types, feed.feed_file_inventory,
]


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    d = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).write.parquet(str(d / f"{t}.parquet"))
    return str(d)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is transactions.feature_quantiles_approx:
        assert len(rows) == 150 and all(r.n == 0 and r.value is None for r in rows)
    elif job is transactions.feature_correlation_matrix:
        assert len(rows) == 900 and all(r.correlation is None for r in rows)
    else:
        assert rows == []
