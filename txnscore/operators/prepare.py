"""Shaping transaction tables for training: projection, feature list, splits, vectors, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import (FEATURES, LABEL, CARD_COLUMNS, SPLIT_SEED, TRAIN_SHARE,
                                        hash_is_train, is_usable)

BOOKKEEPING_COLUMNS = ("txn_id", "merchant_id", "loaded_at", "src_file")


def project_columns(df: DataFrame, names: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Keeps the named columns in the given order; a missing column is an analysis error."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def feature_columns(df: DataFrame, label: str = LABEL,
                    exclude: Sequence[str] = BOOKKEEPING_COLUMNS,
                    allowed: Sequence[str] | None = tuple(FEATURES)) -> list[str]:
    """Every column but the label (case-sensitive match), keys and bookkeeping, in table order."""
    out = [c for c in df.columns if c != label and c not in exclude]
    if allowed is not None:
        out = [c for c in out if c in set(allowed)]
    return out


def rename_label(df: DataFrame, label: str = LABEL, to: str = "label") -> DataFrame:
    """Renames the label to MLlib's default; unlike ``withColumnRenamed`` a missing label is an error."""
    if label not in df.columns:
        raise ValueError(f"label column {label!r} not in {df.columns}")
    return df.withColumnRenamed(label, to)


def assembler(features: Sequence[str] = FEATURES, output: str = "features",
              handle_invalid: str = "error") -> VectorAssembler:
    """Packs numeric columns into one vector, unscaled, in the given order."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid=handle_invalid)


def feature_pipeline(fit_on: DataFrame, apply_to: DataFrame,
                     features: Sequence[str] = FEATURES) -> DataFrame:
    """Fits a feature-only pipeline on one table and applies it to another."""
    model: PipelineModel = Pipeline(stages=[assembler(features)]).fit(fit_on)
    return model.transform(apply_to)


def usable_rows(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows a fit accepts: label 0 or 1 and all features finite. The filter reaches the scan."""
    return txns.where(is_usable(features, label))


def with_hash_split(df: DataFrame, key: str = "txn_id", seed: int = SPLIT_SEED,
                    train_share: float = TRAIN_SHARE) -> DataFrame:
    """Adds ``is_train`` from a seeded hash of the key: repeatable anywhere, copies kept together."""
    return df.withColumn("is_train", hash_is_train(key, seed, train_share))


def with_random_split(df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``is_train`` from a seeded random number, for tables without a key: one pass, no sort.

    Membership may move with partitioning, so write the result before reading both sides of it.
    """
    return df.withColumn("is_train", F.rand(seed) < train_share)


def labelled_vectors(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Usable rows as (txn_id, features array<double> in feature order, label int)."""
    return (usable_rows(txns, features, label)
            .select("txn_id", F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                    F.col(label).cast("int").alias("label")))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; with a key the order is defined (a distributed top-n, no full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
