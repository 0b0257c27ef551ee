"""Tuning, the backtest over time and training on card history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, hash_is_train, is_usable
from txnscore.plans import cards
from txnscore.plans.training import Workspace


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_card_history_training_holds_out_whole_cards(spark, request, which):
    base = request.getfixturevalue(which)
    base_rows, history = cards.card_history_train_evaluate(spark, base).orderBy("feature_set").collect()
    assert (base_rows.n_features, history.n_features) == (30, 33)
    paid = cards.paid_by_card(spark, base, [*[f"V{i}" for i in range(1, 29)], "Time", "Amount", LABEL]).where(is_usable() & F.col("card_id").isNotNull())
    sides = {r.side: r.n for r in paid.groupBy(hash_is_train("card_id").alias("side")).agg(F.count("*").alias("n")).collect()}
    for row in (base_rows, history):
        assert (row.n_train, row.n_test) == (sides[True], sides[False]) and row.tp + row.fn == row.n_test_fraud == base_rows.n_test_fraud
    ledger = spark.read.parquet(Workspace(spark, base, "card_training").ledger).where("status = 'finished'")
    assert {r.params["features"].count(",") + 1 for r in ledger.collect()} == {30, 33}
