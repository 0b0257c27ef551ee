"""Column names and column expressions of the card-transaction layout.

Everything here builds Spark ``Column`` objects from built-in functions, so the
expressions stay inside whole-stage code generation and push down to scans
where Catalyst allows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label column and the 30 feature columns of the card-fraud layout, in
# table order; feature vectors use this order (position 0 is Time, 29 Amount).
# CARD_COLUMNS is the 31-column layout every training job starts from.
LABEL = "Class"
FEATURES: list[str] = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount"]
CARD_COLUMNS: list[str] = [*FEATURES, LABEL]

# Start of the transaction window, 2026-03-02 00:00:00 UTC, as Unix seconds.
# The ``Time`` column counts seconds from this instant.
WINDOW_START_EPOCH = 1772409600
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Default seed and train share of the reproducible split.
SPLIT_SEED = 7
TRAIN_SHARE = 0.8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor +/- infinity.

    Spark orders NaN above every double, so ``-inf < x < inf`` is false for
    NaN and for both infinities; NULL is mapped to false.
    """
    x = col(c)
    return F.coalesce((x > F.lit(float("-inf"))) & (x < F.lit(float("inf"))), F.lit(False))


def all_finite(columns: Sequence[str | Column]) -> Column:
    """True when ``is_finite`` holds for every column.

    Zero times a finite value is zero, times NaN or an infinity it is NaN, so one
    sum tests all columns. Two comparisons per column would make the code that
    Spark generates for a row too long for the JVM to compile.
    """
    return F.coalesce(reduce(add, (col(c) * F.lit(0.0) for c in columns), F.lit(0.0)) == 0, F.lit(False))


def is_usable(features: Sequence[str] = FEATURES, label: str = LABEL) -> Column:
    """Rows a model fit accepts: label 0 or 1 and every feature finite."""
    return F.coalesce(col(label).isin(0, 1), F.lit(False)) & all_finite(features)


def hash_bucket(key: str | Column, seed: int | str, buckets: int) -> Column:
    """Seeded hash bucket of a key.

    The first 8 hex digits of ``md5('<seed>:' || key)`` are read as an
    unsigned 32-bit number and taken modulo ``buckets``. It depends only on
    the key, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def hash_is_train(key: str | Column = "txn_id", seed: int = SPLIT_SEED,
                  train_share: float = TRAIN_SHARE) -> Column:
    """Train side of the reproducible split: bucket (of 10000) below the train share."""
    return hash_bucket(key, seed, 10000) < F.lit(int(round(train_share * 10000)))


def event_epoch_seconds(time_col: str | Column = "Time") -> Column:
    """Event time as Unix seconds (may carry a fraction)."""
    return F.lit(WINDOW_START_EPOCH).cast("double") + col(time_col)


def event_hour(time_col: str | Column = "Time") -> Column:
    """Event time truncated to the hour, as a timestamp (an instant)."""
    secs = F.floor(event_epoch_seconds(time_col) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    return F.timestamp_seconds(secs)


def event_date(time_col: str | Column = "Time") -> Column:
    """UTC calendar date of the event time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(event_epoch_seconds(time_col) / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def flag_counts(label: str | Column, flagged: Column) -> list[Column]:
    """tp, fp, fn, tn sums with class 1 positive and ``flagged`` the prediction."""
    pos = col(label) == 1
    return [
        F.sum(F.when(pos & flagged, 1).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(~pos & flagged, 1).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(pos & ~flagged, 1).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when(~pos & ~flagged, 1).otherwise(0)).cast("bigint").alias("tn"),
    ]


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 on no rows)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")
