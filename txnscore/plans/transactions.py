"""Jobs over the landed transactions (``card_txns``): layout, split, profiles, quality, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import (LABEL, CARD_COLUMNS, count_if, event_date, event_hour,
                                        hash_is_train, is_usable, utc_date)
from txnscore.operators import prepare as PR
from txnscore.operators import profile as PF
from txnscore.operators import quality as Q
from txnscore.operators import quantile_summaries as QS
from txnscore.operators import versions as V
from txnscore.operators.drift import feature_drift
from txnscore.sources.tables import read_table
from txnscore.sources.versioned import write_new_version
from txnscore.sources.workspace import dataset_path

# The recorded state compared by ``input_changes``: rows landed before 2026-03-03 12:00:00 UTC.
RECORDED_STATE_CUTOFF_EPOCH = 1772539200


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def project_card_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row, copies kept, narrowed to Time, V1..V28, Amount, Class in that order."""
    return PR.project_columns(_txns(spark, base_dir))


def feature_column_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature columns of the table's layout with their vector positions (label excluded)."""
    names = PR.feature_columns(_txns(spark, base_dir))
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, name string")


def labeled_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows as txn_id, a 30-value feature array and the 0/1 label; unusable rows are refused."""
    return PR.labelled_vectors(_txns(spark, base_dir))


def hash_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct txn_id with its side of the seeded hash split."""
    ids = _txns(spark, base_dir).select("txn_id").distinct()
    return ids.select("txn_id", hash_is_train("txn_id").alias("is_train"))


def split_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per side of the hash split: rows, distinct ids, usable rows and frauds, fraud rate."""
    t = (_txns(spark, base_dir)
         .withColumn("split", F.when(hash_is_train("txn_id"), "train").otherwise("test"))
         .withColumn("_usable", is_usable()))
    per_txn = t.groupBy("split", "txn_id").agg(
        F.count(F.lit(1)).alias("c"), count_if(F.col("_usable")).alias("u"),
        count_if(F.col("_usable") & (F.col(LABEL) == 1)).alias("f"))
    out = per_txn.groupBy("split").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_txn"),
        F.sum("u").cast("bigint").alias("n_usable"), F.sum("f").cast("bigint").alias("n_usable_fraud"))
    return out.withColumn("fraud_rate", F.when(F.col("n_usable") > 0,
                                               F.col("n_usable_fraud") / F.col("n_usable")))


def random_split_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seeded random 80/20 split of every row, for tables without a key."""
    rows = PR.with_random_split(_txns(spark, base_dir))
    return rows.select("txn_id", F.when(F.col("is_train"), "train").otherwise("test").alias("part"))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five rows by txn_id, in the card layout."""
    return PR.preview(_txns(spark, base_dir).select("txn_id", *CARD_COLUMNS), 5, ["txn_id"])


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs, NaNs, infinities, range, mean and spread of each of the 30 features."""
    return PF.feature_profile(_txns(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct transactions and share per label value, NULL included."""
    return PF.class_balance(_txns(spark, base_dir))


def amount_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount statistics of fraud and genuine distinct transactions."""
    return PF.amount_by_class(_txns(spark, base_dir))


def feature_label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label."""
    return PF.feature_label_correlation(_txns(spark, base_dir))


def feature_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of all 30 features (900 rows)."""
    return PF.feature_correlation_matrix(_txns(spark, base_dir))


def class_conditional_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of every feature for fraud and for genuine transactions."""
    return PF.class_conditional_stats(_txns(spark, base_dir))


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of every feature in one pass."""
    return PF.feature_quantiles(_txns(spark, base_dir))


def feature_quantiles_by_load_date(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percentiles of every feature per load date and of all rows so far, answered from stored summaries.

    ``keep_summaries`` alone reads transactions; loading a date again replaces only that date's summaries.
    """
    target = out_dir or dataset_path(spark, base_dir, "curated", "feature_summaries")
    keep_summaries(_txns(spark, base_dir), target)
    return QS.quantiles_to_date(spark.read.parquet(target), "load_date")


def keep_summaries(rows: DataFrame, target: str) -> None:
    """Stores the quantile summaries of the load dates present in ``rows``, which are complete."""
    (QS.summaries(rows, utc_date("loaded_at"), "load_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(target))


def hourly_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate, volume and mean amount by hour of the day."""
    return PF.hourly_fraud_rate(_txns(spark, base_dir))


def merchant_fraud_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud counts, rates and amounts per merchant."""
    return PF.merchant_fraud_rates(_txns(spark, base_dir))


def approx_merchants_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and an approximate distinct-merchant count per UTC event day."""
    t = _txns(spark, base_dir).select(event_date("Time").alias("event_date"), "merchant_id")
    return (PF.approx_distinct_by(t, ["event_date"], "merchant_id")
            .withColumnRenamed("approx_count", "approx_merchants"))


def txn_load_quality_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies, label problems, unusable features and late rows per load date."""
    return Q.load_quality_by_day(_txns(spark, base_dir))


def unusable_txn_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sets aside rows a fit would refuse, with the first reason.

    One pass writes every row, whole, into a table partitioned by ``status``:
    ``status=unusable`` is the quarantine (with reason and bad column),
    ``status=usable`` a clean table for training. Returns the quarantined
    rows' (txn_id, reason, bad_column) read back from the written table.
    """
    target = out_dir or dataset_path(spark, base_dir, "curated", "txn_screened")
    classified = Q.classify_rows(_txns(spark, base_dir))
    v = write_new_version(
        classified.withColumn("status", F.when(F.col("reason").isNull(), "usable").otherwise("unusable")),
        target, partition_by=["status"])
    back = spark.read.parquet(f"{target.rstrip('/')}/version={v}")
    return back.where(F.col("status") == "unusable").select("txn_id", "reason", "bad_column")


def repeated_txn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions delivered more than once, with copy counts and landing times."""
    return Q.repeated_transactions(_txns(spark, base_dir))


def late_arrival_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing delay per event hour: rows, late rows, greatest delay, rows after the window."""
    return Q.late_arrival_by_hour(_txns(spark, base_dir))


def curated_txn_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the rows as Parquet partitioned by UTC load date; a rerun replaces only its dates.

    Dynamic partition overwrite replaces exactly the load_date partitions
    present in the written rows and leaves other dates untouched.
    """
    target = out_dir or dataset_path(spark, base_dir, "curated", "txn_snapshot")
    rows = _txns(spark, base_dir).select("txn_id", utc_date("loaded_at").alias("load_date"), *CARD_COLUMNS)
    write_snapshot(rows, target)
    back = spark.read.parquet(target)
    return back.select("txn_id", "load_date", *CARD_COLUMNS)


def write_snapshot(rows: DataFrame, target: str) -> None:
    """Dynamic partition overwrite of the load_date partitions present in ``rows``.

    No shuffle: each task sorts its rows by date and writes one file per date
    it holds, so a date carrying a large share of the rows is still written
    by many tasks in parallel.
    """
    (rows.sortWithinPartitions("load_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(target))


def dataset_fingerprint(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        run_id: int | None = None) -> DataFrame:
    """Row count and content digest per UTC load date, stored with the time they were taken.

    ``run_id`` names the run that read the data, if there is one; training runs store theirs themselves.
    """
    t = _txns(spark, base_dir)
    fp = V.fingerprint(t, by=utc_date("loaded_at"), by_name="load_date").cache()  # a row per day, read twice
    target = out_dir or dataset_path(spark, base_dir, "versions", "fingerprints")
    V.store_fingerprints(fp, target, run_id)
    return fp


def feature_drift_since_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each feature of the rows landed since the recorded state has moved from the rows before it."""
    old = F.unix_micros("loaded_at") < F.lit(RECORDED_STATE_CUTOFF_EPOCH * 1_000_000)
    return feature_drift(_txns(spark, base_dir), old)


def input_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which event-hour partitions changed between the recorded state and now.

    The recorded state is the rows landed before the cut-off; both states'
    fingerprints come from one aggregation pass, and the current ones are
    stored for the next comparison.
    """
    t = _txns(spark, base_dir)
    recorded = F.unix_micros("loaded_at") < F.lit(RECORDED_STATE_CUTOFF_EPOCH * 1_000_000)
    ch = V.state_changes(t, event_hour("Time"), "event_hour", recorded).cache()
    target = out_dir or dataset_path(spark, base_dir, "versions", "hour_fingerprints")
    write_new_version(ch.select("event_hour", F.col("n_current").alias("n_rows"),
                                F.col("current_digest").alias("digest")), target)
    return ch.select("event_hour", "n_recorded", "n_current", V.change_status().alias("status"))

