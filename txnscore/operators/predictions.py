"""Prediction-log evaluation: one counted scoring per (run, transaction), labels, confusion counts.

A prediction log holds one row per scoring of one transaction by one model
run; restarts log some pairs again. Every evaluation counts each
(run_id, txn_id) pair once, taking its latest scoring, and labels it with the
transaction's ``Class``.

Scale notes: the log and the transactions are both large. The log is
hash-partitioned on ``txn_id`` once; the per-pair deduplication (grouping on
``run_id, txn_id``) and the join with the per-transaction labels (grouped on
``txn_id``) then reuse that partitioning, so the plan has one exchange per
input and a sort-merge join without a further shuffle. ``run_id`` has few
values and may hold a large share of the rows; it is only ever a grouping key
of partial (map-side) aggregations, never a partitioning key of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, count_if, flag_counts

def latest_scorings(scores: DataFrame) -> DataFrame:
    """One row per (run_id, txn_id): its latest scoring and how many rows logged it.

    Ties on ``scored_at`` go to the higher probability, then the higher
    prediction; NULL ranks lowest (Spark orders struct fields with NULL first,
    so ``max`` of the struct implements exactly this order).
    """
    latest = F.max(F.struct("scored_at", "probability", "prediction")).alias("_latest")
    return (scores.select("run_id", "txn_id", "scored_at", "probability", "prediction")
            .repartition("txn_id")
            .groupBy("run_id", "txn_id")
            .agg(latest, F.count(F.lit(1)).alias("n_logged"))
            .select("run_id", "txn_id",
                    F.col("_latest.probability").alias("probability"),
                    F.col("_latest.prediction").alias("prediction"),
                    F.col("_latest.scored_at").alias("scored_at"),
                    "n_logged"))


def transaction_facts(txns: DataFrame, columns: list[str] | tuple[str, ...] = (LABEL,)) -> DataFrame:
    """One row per txn_id with the given columns; copies of a txn_id are identical.

    ``known`` is always true; after an outer join it tells whether a txn_id
    exists in the transactions at all.
    """
    cols = list(dict.fromkeys(columns))
    return (txns.select("txn_id", *cols)
            .groupBy("txn_id")
            .agg(*[F.first(c).alias(c) for c in cols])
            .withColumn("known", F.lit(True)))


def labelled_pairs(scores: DataFrame, txns: DataFrame,
                   columns: list[str] | tuple[str, ...] = (LABEL,)) -> DataFrame:
    """Counted pairs with the transaction's columns; unknown txn_ids keep NULLs and ``known`` false."""
    facts = transaction_facts(txns, columns)
    return (latest_scorings(scores)
            .join(facts, "txn_id", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def evaluable_pairs(pairs: DataFrame, need: str = "prediction") -> DataFrame:
    """Pairs with a known, non-null label and a non-null ``need`` field."""
    return pairs.where(F.col("known") & F.col(LABEL).isNotNull() & F.col(need).isNotNull())


def log_coverage(pairs: DataFrame) -> DataFrame:
    """Per run: log rows, pairs, re-scored pairs, unknown ids, missing labels and scores."""
    known = F.col("known")
    return (pairs.groupBy("run_id")
            .agg(F.sum("n_logged").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_pairs"),
                 count_if(F.col("n_logged") > 1).alias("n_rescored"),
                 count_if(~known).alias("n_orphan"),
                 count_if(known & F.col(LABEL).isNull()).alias("n_unlabeled"),
                 count_if(F.col("prediction").isNull()).alias("n_null_prediction"),
                 count_if(F.col("probability").isNull()).alias("n_null_probability"),
                 count_if(known & F.col(LABEL).isin(0, 1) & F.col("prediction").isNotNull())
                 .alias("n_evaluable")))


def confusion_counts(pairs: DataFrame, group: list[str] | tuple[str, ...] = ("run_id",),
                     label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Rows per group, label and prediction value present: the table all scores derive from."""
    return (pairs.groupBy(*group, F.col(label).cast("int").alias("label"),
                          F.col(prediction).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def flagged_counts(pairs: DataFrame, group: list[str], label: str = LABEL,
                   prediction: str = "prediction") -> DataFrame:
    """n, tp, fp, fn, tn per group; class 1 positive, prediction 1.0 flagged."""
    flagged = F.coalesce(F.col(prediction) == 1.0, F.lit(False))
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *flag_counts(label, flagged))


def class_contributions(counts: DataFrame, group: list[str] | tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Per group and class: s (labelled), p (predicted, integer predictions only), tp.

    Every confusion cell contributes its count once to its label's class and
    once to its prediction's class, so one generate and one aggregation give
    all per-class counts without joining the table with itself (which would
    evaluate the whole upstream plan several times).
    """
    g = list(group)
    n = F.col("n")
    hit = F.when(F.col("label").cast("double") == F.col("prediction"), n).otherwise(F.lit(0))
    integral = F.col("prediction") == F.floor("prediction")
    by_label = F.struct(F.col("label").alias("k"), n.alias("s"), F.lit(0).cast("bigint").alias("p"),
                        hit.cast("bigint").alias("tp"))
    by_pred = F.struct(F.col("prediction").cast("int").alias("k"), F.lit(0).cast("bigint").alias("s"),
                       n.alias("p"), F.lit(0).cast("bigint").alias("tp"))
    parts = F.array(by_label, F.when(integral, by_pred))
    exploded = (counts.select(*g, F.explode(parts).alias("c")).where(F.col("c").isNotNull())
                .select(*g, "c.*"))
    return (exploded.groupBy(*g, "k")
            .agg(F.sum("s").alias("s"), F.sum("p").alias("p"), F.sum("tp").alias("tp")))


def metrics_from_confusion(counts: DataFrame, group: list[str] | tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from confusion counts.

    For each class k among the label values: tp_k, s_k (labelled k), p_k
    (predicted k), share_k = s_k / n. precision = sum share_k * tp_k / p_k
    (0 when p_k = 0), recall = sum share_k * tp_k / s_k (equals accuracy),
    f1 = sum share_k * 2 tp_k / (s_k + p_k). Since share_k = s_k / n, every
    score is a per-group sum divided by n, so one aggregation finishes it.
    """
    g = list(group)
    pc = class_contributions(counts, g).where(F.col("s") > 0)
    s, p, tp = (F.col(c).cast("double") for c in ("s", "p", "tp"))
    agg = pc.groupBy(*g).agg(
        F.sum("s").alias("n"), F.sum(tp).alias("_acc"),
        F.sum(F.when(p > 0, s * tp / p).otherwise(0.0)).alias("_prec"),
        F.sum(tp).alias("_rec"),
        F.sum(s * 2 * tp / (s + p)).alias("_f1"))
    n = F.col("n").cast("double")
    return agg.select(*g, F.col("n").cast("bigint").alias("n"), (F.col("_acc") / n).alias("accuracy"),
                      (F.col("_prec") / n).alias("precision"), (F.col("_rec") / n).alias("recall"),
                      (F.col("_f1") / n).alias("f1"))


def class_metrics(counts: DataFrame, group: list[str] | tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Per group and class (label values and integer prediction values): support, predicted, tp and scores."""
    g = list(group)
    hit = F.when(F.col("label").cast("double") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    by_label = F.struct(F.col("label").alias("k"), F.col("n").alias("s"), F.lit(0).cast("bigint").alias("p"),
                        hit.cast("bigint").alias("tp"))
    by_pred = F.struct(F.col("prediction").cast("int").alias("k"), F.lit(0).cast("bigint").alias("s"),
                       F.col("n").alias("p"), F.lit(0).cast("bigint").alias("tp"))
    per = (counts.select(*g, F.explode(F.array(by_label, by_pred)).alias("c")).select(*g, "c.*")
           .groupBy(*g, "k").agg(F.sum("s").alias("support"), F.sum("p").alias("predicted"),
                                 F.sum("tp").alias("tp")))
    return per.select(
        *g, F.col("k").cast("int").alias("class"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"),
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
        (2 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"))
