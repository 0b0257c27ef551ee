"""Model families, fitted pipelines and scoring, all on stock MLlib estimators.

Families and their parameters (fixed seeds make reruns repeatable):

* ``lr``  - unregularised logistic regression with intercept, at most 100
  iterations, tolerance 1e-6, standardised features.
* ``dt``  - one Gini decision tree, depth 5, 32 bins.
* ``rf``  - random forest of 10 bootstrapped Gini trees, square-root feature
  subsets per split, depth 5, 32 bins.
* ``gbt`` - 10 rounds of gradient-boosted regression trees on logistic loss,
  step 0.1, depth 5, 32 bins.

MLlib distributes every fit: logistic regression aggregates gradients over
the partitions per iteration; the tree learners bin the features once,
persist the binned rows and aggregate split statistics per level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES, LABEL, SPLIT_SEED
from txnscore.operators.prepare import assembler

FAMILIES = ("lr", "dt", "rf", "gbt")
TREE_DEPTH = 5
TREE_BINS = 32
FOREST_TREES = 10
BOOST_ROUNDS = 10
BOOST_STEP = 0.1
DECISION_THRESHOLD = 0.5


def classifier(family: str, seed: int = SPLIT_SEED, label: str = LABEL, features: str = "features", **overrides):
    """The estimator of one family with the documented parameters; ``overrides`` replace any of them."""
    common = dict(labelCol=label, featuresCol=features)
    if family == "lr":
        params = dict(maxIter=100, regParam=0.0, elasticNetParam=0.0, tol=1e-6, fitIntercept=True,
                      standardization=True, threshold=DECISION_THRESHOLD)
        params.update(overrides)
        return LogisticRegression(**common, **params)
    trees = dict(maxDepth=TREE_DEPTH, maxBins=TREE_BINS, minInstancesPerNode=1, minInfoGain=0.0, seed=seed)
    if family == "dt":
        params = dict(trees, impurity="gini")
        params.update(overrides)
        return DecisionTreeClassifier(**common, **params)
    if family == "rf":
        params = dict(trees, impurity="gini", numTrees=FOREST_TREES, bootstrap=True, subsamplingRate=1.0,
                      featureSubsetStrategy="sqrt")
        params.update(overrides)
        return RandomForestClassifier(**common, **params)
    if family == "gbt":
        params = dict(trees, maxIter=BOOST_ROUNDS, stepSize=BOOST_STEP, lossType="logistic", subsamplingRate=1.0,
                      featureSubsetStrategy="all")
        params.update(overrides)
        return GBTClassifier(**common, **params)
    raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")


def classifier_pipeline(family: str, features: Sequence[str] = FEATURES, seed: int = SPLIT_SEED,
                        label: str = LABEL, **overrides) -> Pipeline:
    """Assembler and classifier chained into one unit, fitted and saved together."""
    return Pipeline(stages=[assembler(features), classifier(family, seed, label, **overrides)])


def fit_pipeline(family: str, train: DataFrame, features: Sequence[str] = FEATURES,
                 seed: int = SPLIT_SEED, label: str = LABEL, **overrides) -> PipelineModel:
    return classifier_pipeline(family, features, seed, label, **overrides).fit(train)


def fraud_probability(probability: str | Column = "probability") -> Column:
    """P(class 1) from MLlib's probability vector; 0 when the model saw only class 0."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.coalesce(F.try_element_at(vector_to_array(p), F.lit(2)), F.lit(0.0))


def flagged(prob: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Predicted class: 1.0 when the fraud probability exceeds the threshold."""
    return F.when(prob > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def score(model, rows: DataFrame, keep: Sequence[str] = ("txn_id", LABEL),
          prob_col: str = "probability", pred_col: str = "prediction") -> DataFrame:
    """Scores rows with a fitted model, returning ``keep`` plus fraud probability and predicted class.

    Scoring is a narrow transformation (no shuffle); the model's trees or
    coefficients travel with the tasks.
    """
    out = model.transform(rows)
    p = fraud_probability("probability")
    return out.select(*keep, p.alias(prob_col), flagged(p).alias(pred_col))
