"""Promotion of retrained models."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL
from txnscore.plans import promotion
from txnscore.plans.training import Workspace
from txnscore.sources.tables import read_table


def roles(df) -> dict:
    return {r.role: r for r in df.collect()}


def test_better_model_replaces_a_bad_one(spark, sf001):
    ws = Workspace(spark, sf001, "promotion_test")
    txns = read_table(spark, sf001, "card_txns")
    misled = txns.withColumn(LABEL, (1 - F.col(LABEL)).cast("int"))  # labels turned around, made up for the test
    old = promotion.train_candidate(spark, misled, ws)
    promotion.put_in_force(spark, ws, old)

    first = roles(promotion.retrain_and_promote(spark, txns, ws))
    assert first["challenger"].in_force and not first["champion"].in_force
    assert first["challenger"].average_precision > first["champion"].average_precision
    assert first["champion"].n_test == first["challenger"].n_test > 0
    now = promotion.model_in_force(spark, ws)
    assert now.run_id != old["run_id"] and now.n_train == first["challenger"].n_train
    PipelineModel.load(old["model_path"])  # kept, so the change can be undone

    promotion.put_in_force(spark, ws, old)
    assert promotion.model_in_force(spark, ws).run_id == old["run_id"]


def test_incomplete_folder_is_refused(spark, sf001, tmp_path):
    ws = Workspace(spark, sf001, "promotion_refused")
    with pytest.raises(Exception):
        promotion.put_in_force(spark, ws, {"family": "gbt", "run_id": 1, "model_path": str(tmp_path / "none"), "n_train": 1})
    assert promotion.model_in_force(spark, ws) is None


def test_without_rows_nothing_is_in_force(spark, sf001):
    ws = Workspace(spark, sf001, "promotion_empty")
    got = roles(promotion.retrain_and_promote(spark, read_table(spark, sf001, "card_txns").limit(0), ws))
    assert tuple(got["champion"]) == ("champion", 0, 0, 0, None, True)
    assert tuple(got["challenger"]) == ("challenger", 0, 0, 0, None, False)
