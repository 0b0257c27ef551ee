"""Profiles of transaction features and labels, each computed in one aggregation pass.

Per-feature statistics are computed as one wide aggregate (partial on the map
side, so only a few hundred doubles per task are shuffled) and then unpivoted
into one row per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES, LABEL, count_if, is_finite, is_usable
from txnscore.operators.joins import join_small

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def distinct_transactions(txns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per txn_id (copies of a txn_id are identical), keeping only ``columns``."""
    cols = [c for c in dict.fromkeys(columns) if c != "txn_id"]
    return txns.select("txn_id", *cols).groupBy("txn_id").agg(*[F.first(c).alias(c) for c in cols])


def feature_profile(txns: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: rows, NULLs, NaNs, infinities, finite values and their range, mean, spread.

    Each row is turned into one (position, value) cell per feature and the
    cells are aggregated per position: a small aggregate that compiles fast,
    and partial aggregation leaves one row per feature per task to shuffle.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("x"))
                                for i, c in enumerate(features)]))
    x = F.col("x")
    fin = F.when(is_finite("x"), x)
    per = (txns.select(cells.alias("s")).select("s.position", "s.x")
           .groupBy("position")
           .agg(F.count(F.lit(1)).alias("n_rows"), count_if(x.isNull()).alias("n_null"),
                count_if(F.isnan(x)).alias("n_nan"), count_if(F.abs(x) == F.lit(float("inf"))).alias("n_inf"),
                F.count(fin).alias("n_finite"), F.min(fin).alias("min"), F.max(fin).alias("max"),
                F.avg(fin).alias("mean"), F.stddev_samp(fin).alias("stddev")))
    names = txns.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, features))).alias("position", "feature"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_nan", "n_inf", "n_finite")]
    return (names.join(F.broadcast(per), "position", "left")  # a row per feature
            .select("feature", "position", *counts, "min", "max", "mean", "stddev"))


def class_balance(txns: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label value (NULL its own row): rows, distinct transactions and share of all rows.

    Two-level aggregation: first per (label, txn_id), then per label, so the
    distinct count is exact and no group holds raw rows.
    """
    per_txn = txns.groupBy(label, "txn_id").agg(F.count(F.lit(1)).alias("c"))
    per_label = per_txn.groupBy(label).agg(F.sum("c").cast("bigint").alias("n_rows"),
                                           F.count(F.lit(1)).alias("n_txn"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_label.select(F.col(label).cast("int").alias(label), "n_rows", "n_txn",
                            (F.col("n_rows") / total).alias("share"))


def amount_by_class(txns: DataFrame, label: str = LABEL, amount: str = "Amount") -> DataFrame:
    """Per label 0/1 over distinct transactions: count, finite amounts, total, mean, extremes, zeros."""
    d = distinct_transactions(txns, [label, amount]).where(F.col(label).isin(0, 1))
    fin = F.when(is_finite(amount), F.col(amount))
    return (d.groupBy(F.col(label).cast("int").alias(label))
            .agg(F.count(F.lit(1)).alias("n_txn"), F.count(fin).alias("n_amount"),
                 F.sum(fin).alias("total_amount"), F.avg(fin).alias("mean_amount"),
                 F.min(fin).alias("min_amount"), F.max(fin).alias("max_amount"),
                 count_if(F.col(amount) == 0).alias("n_zero")))


def usable_distinct(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    return distinct_transactions(txns, [*features, label]).where(is_usable(features, label))


def feature_label_correlation(txns: DataFrame, features: Sequence[str] = FEATURES,
                              label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label over usable distinct transactions.

    NULL when the feature or the label does not vary.
    """
    d = usable_distinct(txns, features, label)
    y = F.col(label).cast("double")
    wide = d.agg(F.count(F.lit(1)).alias("n"),
                 *[F.try_divide(F.covar_pop(F.col(c), y), F.stddev_pop(c) * F.stddev_pop(y)).alias(f"corr__{i}")
                   for i, c in enumerate(features)])
    rows = wide.select("n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(f"corr__{i}").alias("correlation"))
        for i, c in enumerate(features)])).alias("s"))
    return rows.select("s.feature", "s.position", "n", "s.correlation")


def feature_correlation_matrix(txns: DataFrame, features: Sequence[str] = FEATURES,
                               label: str = LABEL) -> DataFrame:
    """Pairwise Pearson correlation of all features (both orders, diagonal included).

    The distinct usable rows are deduplicated once and kept (memory and
    disk); MLlib's ``Correlation`` computes the k x k matrix with a
    distributed tree-aggregation of the Gram matrix, and only k x k numbers
    reach the driver. A zero-variance feature has NULL correlations, its
    diagonal included; variances are computed separately only when fewer
    than two features vary.
    """
    d = usable_distinct(txns, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    spark = txns.sparkSession
    schema = "feature_a string, feature_b string, correlation double"
    k = len(features)
    try:
        if len(d.take(2)) < 2:  # nothing varies
            return spark.createDataFrame([(a, b, None) for a in features for b in features], schema)
        vec = VectorAssembler(inputCols=list(features), outputCol="_v").transform(d).select("_v")
        m = Correlation.corr(vec, "_v", "pearson").head()[0].toArray()
        # with two or more varying features, a feature varies exactly when it has
        # a defined correlation with some other feature; otherwise ask directly
        defined = [any(m[i][j] == m[i][j] for j in range(k) if j != i) for i in range(k)]
        if sum(defined) >= 2:
            varying = defined
        else:
            var = d.agg(*[F.var_samp(c).alias(f"v{i}") for i, c in enumerate(features)]).collect()[0]
            varying = [var[f"v{i}"] is not None and var[f"v{i}"] > 0 for i in range(k)]
    finally:
        d.unpersist()
    out = []
    for i in range(k):
        for j in range(k):
            v = float(m[i][j])
            ok = varying[i] and varying[j] and v == v
            out.append((features[i], features[j], (1.0 if i == j else v) if ok else None))
    return spark.createDataFrame(out, schema)


def class_conditional_stats(txns: DataFrame, features: Sequence[str] = FEATURES,
                            label: str = LABEL) -> DataFrame:
    """Per label and feature over usable distinct transactions: n, mean, sample stddev."""
    d = usable_distinct(txns, features, label)
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"mean__{i}"), F.stddev_samp(c).alias(f"sd__{i}")]
    wide = d.groupBy(F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = wide.select(label, "n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"mean__{i}").alias("mean"), F.col(f"sd__{i}").alias("stddev"))
        for i, c in enumerate(features)])).alias("s"))
    return rows.select(label, "s.feature", "n", "s.mean",
                       F.when(F.col("n") >= 2, F.col("s.stddev")).alias("stddev"))


def feature_quantiles(txns: DataFrame, features: Sequence[str] = FEATURES,
                      quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of every feature's finite values in one pass (rank error <= n/accuracy)."""
    qs = list(quantiles)
    aggs = []
    for i, c in enumerate(features):
        fin = F.when(is_finite(c), F.col(c))
        aggs += [F.count(fin).alias(f"n__{i}"),
                 F.percentile_approx(fin, qs, accuracy).alias(f"q__{i}")]
    wide = txns.select(*features).agg(*aggs)
    cells = [F.struct(F.lit(c).alias("feature"), F.lit(q).alias("q"), F.col(f"n__{i}").alias("n"),
                      F.when(F.col(f"n__{i}") > 0, F.col(f"q__{i}")[j]).alias("value"))
             for i, c in enumerate(features) for j, q in enumerate(qs)]
    return wide.select(F.explode(F.array(*cells)).alias("s")).select("s.*")


def hourly_fraud_rate(txns: DataFrame, label: str = LABEL) -> DataFrame:
    """Per hour of day over distinct transactions: volume, labelled, frauds, rate, mean amount."""
    d = distinct_transactions(txns, ["Time", label, "Amount"])
    hour = F.floor((F.col("Time") % 86400) / 3600).cast("int")
    fin = F.when(is_finite("Amount"), F.col("Amount"))
    out = (d.groupBy(hour.alias("hour"))
           .agg(F.count(F.lit(1)).alias("n_txn"), count_if(F.col(label).isin(0, 1)).alias("n_labeled"),
                count_if(F.col(label) == 1).alias("n_fraud"), F.avg(fin).alias("mean_amount")))
    return out.select("hour", "n_txn", "n_labeled", "n_fraud",
                      F.when(F.col("n_labeled") > 0, F.col("n_fraud") / F.col("n_labeled")).alias("fraud_rate"),
                      "mean_amount")


def merchant_fraud_rates(txns: DataFrame, label: str = LABEL) -> DataFrame:
    """Per merchant (NULL its own group) over distinct transactions: counts, rate, fraud amount.

    The grouping is a partial aggregation, so a merchant holding a large share
    of the rows is pre-reduced in every map task before the shuffle.
    """
    d = distinct_transactions(txns, ["merchant_id", label, "Amount"])
    fraud_amt = F.when((F.col(label) == 1) & is_finite("Amount"), F.col("Amount"))
    out = (d.groupBy("merchant_id")
           .agg(F.count(F.lit(1)).alias("n_txn"), count_if(F.col(label).isin(0, 1)).alias("n_labeled"),
                count_if(F.col(label) == 1).alias("n_fraud"),
                F.coalesce(F.sum(fraud_amt), F.lit(0.0)).alias("fraud_amount")))
    return out.select("merchant_id", "n_txn", "n_labeled", "n_fraud",
                      F.when(F.col("n_labeled") > 0, F.col("n_fraud") / F.col("n_labeled")).alias("fraud_rate"),
                      "fraud_amount")


def approx_distinct_by(df: DataFrame, group: Sequence[str], value: str, rsd: float = 0.01,
                       exact_below: int = 100) -> DataFrame:
    """Per group: rows and an approximate distinct count of non-null ``value`` (HyperLogLog++).

    Groups whose sketch estimate is small are recounted exactly, so counts
    below ``exact_below`` are exact; the recount reads only those groups'
    rows, and each such group has few distinct values by construction.
    """
    g = list(group)
    approx = df.groupBy(*g).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.approx_count_distinct(value, rsd).alias("approx"))
    approx = approx.cache()
    small = approx.where(F.col("approx") < F.lit(exact_below * 2)).select(*g)
    exact = (join_small(df.where(F.col(value).isNotNull()), small, g, "left_semi")
             .groupBy(*g, value).agg(F.lit(1).alias("_one"))
             .groupBy(*g).agg(F.count(F.lit(1)).alias("exact")))
    out = (approx.join(exact, g, "left")
           .select(*g, "n_rows", F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("approx_count")))
    return out
