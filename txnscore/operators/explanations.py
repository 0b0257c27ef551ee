"""How much each feature raised or lowered the fraud score of a boosted-tree model.

The contributions are Shapley values: what a feature adds to the score, averaged over all orders in which
features become known. A split on an unknown feature averages its branches by the fitted rows that took each.

Within a leaf's path, only the features that its splits test matter, and only whether the transaction would pass all
splits on each. So the average over all orders is a short sum per leaf, exact and without sampling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Leaf(NamedTuple):
    """A leaf's part of the score, and for each feature on its path the range (low, high] that leads
    to it and the share of fitted rows that took these branches."""

    value: float
    features: list[int]
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def leaves(model: GBTClassificationModel) -> list[Leaf]:
    """All leaves of the model's trees, whose values add up to the log odds of fraud."""
    found = []

    def walk(node, weight: float, path: dict[int, tuple[float, float, float]]) -> None:
        if node.subtreeDepth() == 0:
            low, high, share = np.array(list(path.values()), dtype=float).reshape(-1, 3).T
            found.append(Leaf(weight * node.prediction(), list(path), low, high, share))
            return
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        rows = node.impurityStats().rawCount()
        for child, bounds in ((node.leftChild(), (low, min(high, threshold))), (node.rightChild(), (max(low, threshold), high))):
            walk(child, weight, path | {feature: (*bounds, share * child.impurityStats().rawCount() / rows)})

    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        walk(tree._call_java("rootNode"), 2 * weight, {})  # the log odds are twice the trees' sum
    return found


def base_score(model_leaves: Sequence[Leaf]) -> float:
    """The score when no feature is known."""
    return float(sum(leaf.value * leaf.share.prod() for leaf in model_leaves))


def contributions(rows: np.ndarray, model_leaves: Sequence[Leaf]) -> np.ndarray:
    """The Shapley value of every feature (column) for every row."""
    out = np.zeros(rows.shape)
    for leaf in model_leaves:
        values, m = rows[:, leaf.features], len(leaf.features)
        passes = ((values > leaf.low) & (values <= leaf.high)).astype(float)
        orders = np.array([factorial(known) * factorial(m - known - 1) / factorial(m) for known in range(m)])
        for i, feature in enumerate(leaf.features):
            reach = np.zeros((len(rows), m))  # by how many other features are known, summed over which ones
            reach[:, 0] = 1
            for j in range(m):
                if j != i:
                    one_more = np.roll(reach, 1, axis=1) * passes[:, [j]]
                    one_more[:, 0] = 0
                    reach = reach * leaf.share[j] + one_more
            out[:, feature] += leaf.value * (passes[:, i] - leaf.share[i]) * (reach @ orders)
    return out


def explain(scored: DataFrame, model: GBTClassificationModel, features: Sequence[str]) -> DataFrame:
    """(txn_id, probability, base, contributions in the order of ``features``) for rows with a probability and finite features.

    Rows pass through in Arrow batches without a shuffle; the leaves, at most two to the depth per tree, go along with the tasks.
    """
    model_leaves, names = leaves(model), list(features)
    base = base_score(model_leaves)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = contributions(frame[names].to_numpy(dtype=float), model_leaves)
            yield pd.DataFrame({"txn_id": frame["txn_id"], "probability": frame["probability"], "base": base, "contributions": list(parts)})

    return (scored.select("txn_id", "probability", *[F.col(name).cast("double").alias(name) for name in names])
            .mapInPandas(batches, "txn_id bigint, probability double, base double, contributions array<double>"))
