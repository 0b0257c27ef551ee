"""Whether one run ranks frauds better than another, beyond chance.

Two areas under the ROC curve over the same transactions are correlated, so the error of their
difference comes from each transaction's own part in both areas: its win, the share of the other
class that it is ranked right against.

Transactions with equal scores in both runs count as one cell. Running totals over the distinct scores of
each run give the wins, and no task receives a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, count_if
from txnscore.operators.joins import join_small
from txnscore.operators.ranking import running_totals
from txnscore.sources.workspace import ensure_checkpoint_dir

RUNS = ["run_a", "run_b"]


def _cells(pairs: DataFrame, score: str) -> DataFrame:
    """(run_a, run_b, score_a, score_b, pos, neg): frauds and genuine transactions by their scores in two runs.

    A transaction's list has one entry per run that scored it.
    """
    scored = pairs.groupBy("txn_id").agg(F.sort_array(F.collect_list(F.struct("run_id", score))).alias("runs"), F.first(LABEL).alias(LABEL))
    first = scored.select(LABEL, "runs", F.posexplode("runs").alias("at", "a"))
    both = first.select(LABEL, "a", F.explode(F.expr("slice(runs, at + 2, size(runs))")).alias("b"))
    return (both.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"), F.col(f"a.{score}").alias("score_a"), F.col(f"b.{score}").alias("score_b"))
            .agg(count_if(F.col(LABEL) == 1).alias("pos"), count_if(F.col(LABEL) == 0).alias("neg")))


def _variance(n: Column, total: Column, squares: Column) -> Column:
    return F.when(n > 1, F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1))


def ranking_difference(pairs: DataFrame, score: str = "probability") -> DataFrame:
    """Per two runs that share transactions labelled 0 or 1: both areas over these, and the standard error of their difference.

    ``pairs`` has one row per run and transaction. Ties count one half. The areas are NULL without both classes, and
    the error is NULL with fewer than two transactions of either.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    cells = _cells(pairs.where(F.col(LABEL).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score)), score).checkpoint()
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("score")) for side in "ab"]))
    scores = (cells.select(*RUNS, "pos", "neg", sides.alias("s")).groupBy(*RUNS, F.col("s.side").alias("side"), F.col("s.score").alias("score"))
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    totals = running_totals(scores, [*RUNS, "side"], ["score"], ["pos", "neg"])
    wins = totals.select(*RUNS, "side", "score",
                         F.try_divide(F.col("neg_cum") - F.col("neg") / 2, F.col("neg_total")).alias("pos_win"),
                         F.try_divide(F.col("pos_total") - F.col("pos_cum") + F.col("pos") / 2, F.col("pos_total")).alias("neg_win")).checkpoint()
    for side in "ab":
        of_side = wins.where(F.col("side") == side).select(*RUNS, F.col("score").alias(f"score_{side}"), F.col("pos_win").alias(f"pos_{side}"), F.col("neg_win").alias(f"neg_{side}"))
        cells = join_small(cells, of_side, [*RUNS, f"score_{side}"])
    sums = [F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")]
    sums += [F.sum(F.col("pos") * F.col(f"pos_{side}")).alias(f"wins_{side}") for side in "ab"]
    for label in ("pos", "neg"):
        apart = F.col(f"{label}_a") - F.col(f"{label}_b")
        sums += [F.sum(F.col(label) * apart).alias(f"{label}_sum"), F.sum(F.col(label) * apart * apart).alias(f"{label}_squares")]
    summed = cells.groupBy(*RUNS).agg(*sums)
    spread = {label: _variance(F.col(f"n_{label}"), F.col(f"{label}_sum"), F.col(f"{label}_squares")) / F.col(f"n_{label}") for label in ("pos", "neg")}
    return summed.select(*RUNS, "n_pos", "n_neg", *[F.when(F.col("n_neg") > 0, F.try_divide(f"wins_{side}", "n_pos")).alias(f"auc_{side}") for side in "ab"],
                         F.sqrt(spread["pos"] + spread["neg"]).alias("std_error"))
