"""Hold-out evaluation of a scored table in one aggregation pass.

The four scores (accuracy, class-weighted precision, recall and F1) come from
the tp/fp/fn/tn counts of one global aggregate, instead of one evaluator
action per score; this matches MLlib's ``MulticlassClassificationEvaluator``
for 0/1 labels and predictions. Classes absent from the labels contribute no
term; a class never predicted has precision 0. No rows give NULL scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL


def _share_weighted(n: Column, classes: list[tuple[Column, Column, Column]], per_class) -> Column:
    """sum over classes with support s > 0 of (s / n) * per_class(s, p, hit)."""
    total = F.lit(0.0)
    for s, p, hit in classes:
        total = total + F.when(s > 0, (s / n) * per_class(s, p, hit)).otherwise(F.lit(0.0))
    return total


def _precision(s: Column, p: Column, hit: Column) -> Column:
    return F.when(p > 0, hit / p).otherwise(F.lit(0.0))


def _recall(s: Column, p: Column, hit: Column) -> Column:
    return hit / s


def _f1(s: Column, p: Column, hit: Column) -> Column:
    return 2 * hit / (s + p)


def weighted_scores(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """accuracy, precision, recall, f1 (class-share weighted) from binary confusion counts."""
    n = tp + fp + fn + tn
    classes = [(tp + fn, tp + fp, tp), (tn + fp, tn + fn, tn)]
    some = n > 0
    return {
        "accuracy": F.when(some, (tp + tn) / n),
        "precision": F.when(some, _share_weighted(n, classes, _precision)),
        "recall": F.when(some, _share_weighted(n, classes, _recall)),
        "f1": F.when(some, _share_weighted(n, classes, _f1)),
    }


def binary_scores(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: n, n_fraud, tp, fp, fn, tn and the four weighted scores (class 1 positive)."""
    pos = F.col(label) == 1
    flag = F.coalesce(F.col(prediction) == 1.0, F.lit(False))

    def cnt(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    counts = scored.agg(F.count(F.lit(1)).alias("n"), cnt(pos).alias("n_fraud"),
                        cnt(pos & flag).alias("tp"), cnt(~pos & flag).alias("fp"),
                        cnt(pos & ~flag).alias("fn"), cnt(~pos & ~flag).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    return counts.select("n", "n_fraud", "tp", "fp", "fn", "tn",
                         *[v.alias(k) for k, v in weighted_scores(tp, fp, fn, tn).items()])
