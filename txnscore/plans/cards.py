"""Jobs over the cards behind the transactions (``card_txns`` with ``txn_cards``)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES, LABEL
from txnscore.operators.exposure import exposed_cards
from txnscore.operators.models import score
from txnscore.operators.profile import distinct_transactions
from txnscore.operators.ranking import roc_auc_exact
from txnscore.operators.velocity import HISTORY_COLUMNS, card_activity
from txnscore.plans.training import Workspace, data_digest, new_run_id, prepare, train_and_evaluate
from txnscore.sources.tables import read_table

CARD_RESULT = ("feature_set string, n_features int, n_train bigint, n_test bigint, n_test_fraud bigint, "
               "tp bigint, fp bigint, fn bigint, tn bigint, auc double")


def paid_by_card(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """One row per transaction with the given columns and its card, NULL when the card system does not know it."""
    txns = distinct_transactions(read_table(spark, base_dir, "card_txns"), columns)
    cards = distinct_transactions(read_table(spark, base_dir, "txn_cards"), ["card_id"])
    return txns.join(cards, "txn_id", "left")


def card_velocity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's recent card activity, from payments strictly before it, so later data changes nothing."""
    return card_activity(paid_by_card(spark, base_dir, ["Time", "Amount"]))


def compromised_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants by how many of their cards were hit by fraud after paying there, against the share of all cards."""
    return exposed_cards(paid_by_card(spark, base_dir, ["merchant_id", "Time", LABEL]))


def card_history_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees with and without the card's recent activity, tested on cards that were held out whole.

    Both fits read one stored table of usable rows with a known card. The split is a hash of the card,
    so none is on both sides, and ids are never features.
    """
    ws = Workspace(spark, base_dir, "card_training")
    rows = paid_by_card(spark, base_dir, [*FEATURES, LABEL]).where("card_id IS NOT NULL")
    activity = card_velocity_features(spark, base_dir).select("txn_id", *HISTORY_COLUMNS)
    sets = {"base": list(FEATURES), "card_history": [*FEATURES, *HISTORY_COLUMNS]}
    prepared = prepare(spark, rows.join(activity, "txn_id"), ws.prepared_path(new_run_id()), features=sets["card_history"], key="card_id")
    digest = data_digest(prepared)
    if prepared.where("is_train").isEmpty():
        return spark.createDataFrame([], CARD_RESULT)

    def fit(name: str):
        return train_and_evaluate(spark, prepared, "gbt", ws, digest, features=sets[name], key="card_id", model_name=f"gbt_{name}")

    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        fitted = dict(zip(sets, pool.map(fit, sets), strict=True))
    test = prepared.where("NOT is_train")
    scored = reduce(DataFrame.unionByName, [score(model, test, [LABEL]).withColumn("feature_set", F.lit(name)) for name, (model, _) in fitted.items()])
    areas = {row["feature_set"]: row["auc"] for row in roc_auc_exact(scored, group="feature_set").collect()}
    return spark.createDataFrame([{"feature_set": name, "n_features": len(sets[name]), "auc": areas.get(name), **result}
                                  for name, (_, result) in fitted.items()], CARD_RESULT)
