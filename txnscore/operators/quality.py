"""Load-quality checks on landed transactions: copies, labels, unusable features, late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import (FEATURES, LABEL, WINDOW_START_EPOCH, count_if, event_epoch_seconds,
                                        event_hour, is_finite, utc_date)

# A row is late when it lands more than this many seconds after its event time.
LATE_AFTER_SECONDS = 3600
# Rows loaded at or after this instant (2026-03-04 00:00:00 UTC) land after the two-day window.
WINDOW_END_EPOCH = WINDOW_START_EPOCH + 2 * 86400


def delay_seconds(loaded_at: str = "loaded_at", time_col: str = "Time") -> Column:
    """Seconds from event time to landing, with the microsecond fraction."""
    return F.unix_micros(F.col(loaded_at)) / F.lit(1_000_000.0) - event_epoch_seconds(time_col)


def any_unusable_feature(features: Sequence[str] = FEATURES) -> Column:
    cond = F.lit(False)
    for c in features:
        cond = cond | ~is_finite(c)
    return cond


def unusable_reason(features: Sequence[str] = FEATURES, label: str = LABEL) -> tuple[Column, Column]:
    """(reason, bad_column) of the first problem, or NULLs for a usable row.

    Reasons in order: no_label, bad_label, null_feature, nan_feature,
    infinite_feature; bad_column is the first feature with the named problem.
    """
    first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in features])
    first_nan = F.coalesce(*[F.when(F.isnan(F.col(c)), F.lit(c)) for c in features])
    first_inf = F.coalesce(*[F.when(F.abs(F.col(c)) == F.lit(float("inf")), F.lit(c)) for c in features])
    lab = F.col(label)
    reason = (F.when(lab.isNull(), F.lit("no_label"))
              .when(~lab.isin(0, 1), F.lit("bad_label"))
              .when(first_null.isNotNull(), F.lit("null_feature"))
              .when(first_nan.isNotNull(), F.lit("nan_feature"))
              .when(first_inf.isNotNull(), F.lit("infinite_feature")))
    bad = (F.when(lab.isNull() | ~lab.isin(0, 1), F.lit(None).cast("string"))
           .when(first_null.isNotNull(), first_null)
           .when(first_nan.isNotNull(), first_nan)
           .otherwise(first_inf))
    return reason, bad


def classify_rows(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """All rows with ``reason`` and ``bad_column`` (both NULL for usable rows)."""
    reason, bad = unusable_reason(features, label)
    return txns.withColumn("reason", reason).withColumn("bad_column", bad)


def load_quality_by_day(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Per UTC load date: rows, distinct txn_ids, copies, label problems, unusable features, late rows.

    Aggregates first per (load_date, txn_id) and then per load_date, so the
    distinct count is exact without collecting any group's ids.
    """
    lab = F.col(label)
    late = delay_seconds() > LATE_AFTER_SECONDS
    per_txn = (txns.withColumn("load_date", utc_date("loaded_at"))
               .groupBy("load_date", "txn_id")
               .agg(F.count(F.lit(1)).alias("c"),
                    count_if(lab.isNull()).alias("unl"),
                    count_if(lab.isNotNull() & ~lab.isin(0, 1)).alias("badl"),
                    count_if(any_unusable_feature(features)).alias("badf"),
                    count_if(F.col("Amount") < 0).alias("neg"),
                    count_if(late).alias("late")))
    out = per_txn.groupBy("load_date").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_txn"),
        F.sum("unl").cast("bigint").alias("n_unlabeled"), F.sum("badl").cast("bigint").alias("n_bad_label"),
        F.sum("badf").cast("bigint").alias("n_bad_features"), F.sum("neg").cast("bigint").alias("n_negative_amount"),
        F.sum("late").cast("bigint").alias("n_late"))
    return out.select("load_date", "n_rows", "n_txn", (F.col("n_rows") - F.col("n_txn")).alias("n_copies"),
                      "n_unlabeled", "n_bad_label", "n_bad_features", "n_negative_amount", "n_late")


def repeated_transactions(txns: DataFrame) -> DataFrame:
    """txn_ids delivered more than once, with copy count and first and last landing time."""
    return (txns.groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"), F.first("merchant_id", ignorenulls=True).alias("merchant_id"))
            .where(F.col("n_rows") > 1))


def late_arrival_by_hour(txns: DataFrame) -> DataFrame:
    """Per event hour: rows, late rows, greatest delay, rows landing after the window."""
    d = delay_seconds()
    return (txns.groupBy(event_hour("Time").alias("event_hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), count_if(d > LATE_AFTER_SECONDS).alias("n_late"),
                 F.max(d).alias("max_delay_s"),
                 count_if(F.unix_micros("loaded_at") >= F.lit(WINDOW_END_EPOCH * 1_000_000)).alias("n_after_window")))

