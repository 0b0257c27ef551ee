"""Gradient-boosted trees whose rounds are saved as they are fitted, so a stopped fit resumes.

MLlib's ``GBTClassifier`` fits all rounds in one call and keeps nothing if
the call dies. This fit runs the same recursion one round at a time:
labels are mapped to y' = 2y - 1; round 1 fits a regression tree to y' with
weight 1; every later round fits a regression tree (variance impurity) to
the negative gradient of the logistic loss, 4y' / (1 + exp(2y'F)), with
weight ``step``; the fraud probability is 1 / (1 + exp(-2F)) where F is the
weighted sum of the trees' outputs.

Every round's tree is saved under ``<root>/round=<k>`` (in a folder of its
own attempt) and the round counts as done once its ``_DONE`` marker, which
names the attempt's folders, exists. Every ``margins_every`` rounds the
training rows with their margin F are also written there, which cuts the
lineage; trees are small, margin tables are as large as the training data,
so they are written only periodically. A restarted fit loads the latest
margin table and replays the saved trees after it (no refit), then
continues, so no round is fitted twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators.models import BOOST_ROUNDS, BOOST_STEP, TREE_BINS, TREE_DEPTH
from txnscore.sources.versioned import path_exists


@dataclass
class BoostedModel:
    trees: list[DecisionTreeRegressionModel]
    weights: list[float]

    def margin(self, rows: DataFrame, rounds: int | None = None, features: str = "features") -> DataFrame:
        """Adds ``margin`` (F after the first ``rounds`` trees) to rows with a features vector."""
        k = len(self.trees) if rounds is None else rounds
        out = rows.withColumn("margin", F.lit(0.0))
        for i in range(k):
            col = f"_tree{i}"
            out = (self.trees[i].copy().setFeaturesCol(features).setPredictionCol(col).transform(out)
                   .withColumn("margin", F.col("margin") + F.lit(self.weights[i]) * F.col(col)).drop(col))
        return out

    def probability(self, rows: DataFrame, rounds: int | None = None) -> DataFrame:
        m = self.margin(rows, rounds)
        return m.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col("margin"))))


def _round_dir(root: str, k: int) -> str:
    return f"{root.rstrip('/')}/round={k}"


def done_rounds(spark: SparkSession, root: str, max_rounds: int) -> list[dict]:
    """The completed rounds, from the first, each with its tree and (maybe) margins folder."""
    out = []
    k = 1
    while k <= max_rounds and path_exists(spark, f"{_round_dir(root, k)}/_DONE/_SUCCESS"):
        out.append(spark.read.parquet(f"{_round_dir(root, k)}/_DONE").collect()[0].asDict())
        k += 1
    return out


def _apply(state: DataFrame, tree: DecisionTreeRegressionModel, weight: float, features: str) -> DataFrame:
    return (tree.copy().setFeaturesCol(features).setPredictionCol("_p").transform(state)
            .select(features, "_y", (F.col("_f") + F.lit(weight) * F.col("_p")).alias("_f")))


def fit_resumable(train: DataFrame, root: str, label: str = "Class", features: str = "features",
                  rounds: int = BOOST_ROUNDS, step: float = BOOST_STEP, depth: int = TREE_DEPTH,
                  bins: int = TREE_BINS, seed: int = 7, stop_after: int | None = None,
                  margins_every: int = 5) -> tuple[BoostedModel, int]:
    """Fits (or continues) the boosted model under ``root``; returns it and the rounds fitted by this call.

    ``stop_after`` ends the call after that many new rounds, as an interruption would.
    """
    spark = train.sparkSession
    done = done_rounds(spark, root, rounds)
    have = len(done)
    trees = [DecisionTreeRegressionModel.load(r["tree"]) for r in done]
    weights = [1.0] + [step] * (rounds - 1)
    saved = [r for r in done if r["margins"]]
    if saved:
        base = saved[-1]["round"]
        state = spark.read.parquet(saved[-1]["margins"])
    else:
        base = 0
        state = train.select(features, (2 * F.col(label).cast("double") - 1).alias("_y"), F.lit(0.0).alias("_f"))
    for k in range(base + 1, have + 1):
        state = _apply(state, trees[k - 1], weights[k - 1], features)
    fitted = 0
    for k in range(have + 1, rounds + 1):
        if stop_after is not None and fitted >= stop_after:
            break
        if k == 1:
            target = F.col("_y")
        else:
            target = 4 * F.col("_y") / (1 + F.exp(2 * F.col("_y") * F.col("_f")))
        data = state.withColumn("_target", target)
        learner = DecisionTreeRegressor(featuresCol=features, labelCol="_target", maxDepth=depth, maxBins=bins,
                                        impurity="variance", seed=seed, minInstancesPerNode=1, minInfoGain=0.0)
        tree = learner.fit(data)
        # each attempt writes into its own folder, so a resumed fit never
        # touches what an interrupted one left behind
        d = f"{_round_dir(root, k)}/attempt={uuid.uuid4().hex}"
        tree.save(f"{d}/tree")
        state = _apply(state, tree, weights[k - 1], features)
        margins = None
        if k % margins_every == 0:
            margins = f"{d}/margins"
            state.write.mode("errorifexists").parquet(margins)
            state = spark.read.parquet(margins)
        spark.createDataFrame([(k, f"{d}/tree", margins)], "round int, tree string, margins string") \
            .write.mode("errorifexists").parquet(f"{_round_dir(root, k)}/_DONE")
        trees.append(tree)
        fitted += 1
    return BoostedModel(trees, weights[:len(trees)]), fitted
