"""Jobs over the prediction log (``txn_scores``) and the transaction labels (``card_txns``).

Every job counts each (run_id, txn_id) pair once, at its latest scoring, and
labels it with the transaction's ``Class``; see ``operators.predictions``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, event_date, is_finite
from txnscore.operators import predictions as P
from txnscore.operators.agreement import run_agreement as agree
from txnscore.operators.calibration import calibrate, fit_calibrations
from txnscore.operators.joins import join_small
from txnscore.operators import ranking as R
from txnscore.operators.ranking_difference import ranking_difference
from txnscore.sources.tables import read_table
from txnscore.sources.versioned import write_new_version
from txnscore.sources.workspace import dataset_path

REVIEW_QUEUE_SIZE = 100


def _pairs(spark: SparkSession, base_dir: str, columns=(LABEL,)) -> DataFrame:
    return P.labelled_pairs(read_table(spark, base_dir, "txn_scores"),
                            read_table(spark, base_dir, "card_txns"), columns)


def prediction_log_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: log rows, distinct pairs, re-scored pairs, unknown ids, missing labels and scores."""
    return P.log_coverage(_pairs(spark, base_dir))


def run_confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, label and predicted class: number of evaluable pairs."""
    return P.confusion_counts(P.evaluable_pairs(_pairs(spark, base_dir)))


def run_weighted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 per run, from one confusion table."""
    return P.metrics_from_confusion(P.confusion_counts(P.evaluable_pairs(_pairs(spark, base_dir))))


def run_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and class: support, predicted, tp, precision, recall and F1."""
    return P.class_metrics(P.confusion_counts(P.evaluable_pairs(_pairs(spark, base_dir))))


def run_metrics_by_event_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and UTC event day: n, tp, fp, fn, tn (class 1 positive)."""
    pairs = P.evaluable_pairs(_pairs(spark, base_dir, (LABEL, "Time")))
    return P.flagged_counts(pairs.withColumn("event_date", event_date("Time")), ["run_id", "event_date"])


def run_metrics_by_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and merchant (NULL merchant its own group): n, tp, fp, fn, tn and fraud recall.

    The dominant merchant is only a grouping key of a partially aggregated
    count, so its share of the rows never lands in one task.
    """
    pairs = P.evaluable_pairs(_pairs(spark, base_dir, (LABEL, "merchant_id")))
    counts = P.flagged_counts(pairs, ["run_id", "merchant_id"])
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    return counts.withColumn("fraud_recall", recall)


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and cut-off 0.05..0.95: flagged frauds, false alarms, precision and recall."""
    return R.threshold_sweep(P.evaluable_pairs(_pairs(spark, base_dir), need="probability"))


def run_cost_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and cut-off 0.05..0.95: reviews triggered against frauds missed and their amount."""
    return R.cost_curve(_pairs(spark, base_dir, (LABEL, "Amount")))


def roc_auc_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC per run with ties counting one half."""
    return R.roc_auc_exact(P.evaluable_pairs(_pairs(spark, base_dir), need="probability"))


def roc_auc_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC per run from a bounded number of score buckets, for very large logs."""
    return R.roc_auc_approx(P.evaluable_pairs(_pairs(spark, base_dir), need="probability"))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under each run's precision-recall step curve."""
    return R.average_precision(P.evaluable_pairs(_pairs(spark, base_dir), need="probability"))


def calibration_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean probability against observed fraud rate in ten probability bands per run."""
    return R.calibration_bins(P.evaluable_pairs(_pairs(spark, base_dir), need="probability"))


def lift_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud capture and lift per run in ten equal groups by descending probability."""
    return R.lift_by_decile(P.evaluable_pairs(_pairs(spark, base_dir), need="probability"))


def top_scored_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review queue: each run's 100 highest-scored pairs with amount, merchant and label.

    The limit comes first; the transactions are then semi-joined with the few
    selected ids (a size-checked broadcast), so only matching rows are
    deduplicated and joined instead of the whole table.
    """
    scores = P.latest_scorings(read_table(spark, base_dir, "txn_scores"))
    top = R.top_per_run(scores, REVIEW_QUEUE_SIZE).cache()
    txns = read_table(spark, base_dir, "card_txns").select("txn_id", LABEL, "Amount", "merchant_id")
    wanted = join_small(txns, top.select("txn_id").distinct(), ["txn_id"], "left_semi")
    facts = P.transaction_facts(wanted, (LABEL, "Amount", "merchant_id"))
    return (top.join(facts, "txn_id", "left")
            .select("run_id", F.col("rank").cast("int").alias("rank"), "txn_id", "probability",
                    LABEL, "Amount", "merchant_id"))


def run_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise agreement of runs on the transactions both scored (see ``operators.agreement``)."""
    pairs = _pairs(spark, base_dir).where(F.col("prediction").isNotNull())
    return agree(pairs)


def run_ranking_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both ROC areas of every two runs on the transactions they share, and the standard error of their difference."""
    return ranking_difference(_pairs(spark, base_dir))


def recalibrate_run_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored pair with a probability that matches observed fraud rates.

    Each run's calibration is saved, and the log is converted by the saved models, as new scores without labels are.
    """
    folder = dataset_path(spark, base_dir, "calibrations", uuid.uuid4().hex)
    pairs = _pairs(spark, base_dir).where(is_finite("probability")).select("run_id", "txn_id", "probability", LABEL)
    pairs.write.partitionBy("run_id").parquet(f"{folder}/pairs")
    pairs = spark.read.schema(f"txn_id bigint, probability double, {LABEL} int, run_id bigint").parquet(f"{folder}/pairs")
    runs = fit_calibrations(pairs, folder)
    return calibrate(pairs.select("run_id", "txn_id", "probability"), folder, runs)


def run_metrics_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one JSON object of the four weighted scores per run, under a folder named by run_id.

    Each run's folder is replaced on rerun (dynamic partition overwrite
    replaces only the runs being written). Returns the scores with the JSON
    text as written.
    """
    metrics = run_weighted_metrics(spark, base_dir).cache()
    js = F.to_json(F.struct("accuracy", "precision", "recall", "f1"))
    out = metrics.withColumn("metrics_json", js)
    target = out_dir or dataset_path(spark, base_dir, "scores", "by_run")
    (out.select("run_id", "accuracy", "precision", "recall", "f1")
     .repartition("run_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").json(target))
    return out.select("run_id", "n", "accuracy", "precision", "recall", "f1", "metrics_json")


def prediction_log_compaction(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Compacts the log to one row per (run_id, txn_id): the latest scoring and how many rows logged it.

    The compacted log is written as a new version of the log table; readers
    switch to it only once it is completely written, and the older version is
    left untouched. Compacting the output again changes only n_logged (to 1).
    """
    compacted = P.latest_scorings(read_table(spark, base_dir, "txn_scores"))
    target = log_dir or dataset_path(spark, base_dir, "prediction_log", "compacted")
    v = write_new_version(compacted, target)
    return spark.read.parquet(f"{target.rstrip('/')}/version={v}").select(
        "run_id", "txn_id", "probability", "prediction", "scored_at", "n_logged")
