"""Which model is in force, and replacing it by a better one.

The table of promotions only grows: its latest row per family names the model in force. Every candidate has a
folder of its own, so an earlier model can be put in force again at any time.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, count_if
from txnscore.operators.models import score
from txnscore.operators.ranking import average_precision
from txnscore.plans.training import RunInput, Workspace, new_run_id, prepare, train_and_evaluate
from txnscore.sources.versioned import path_exists

PROMOTION = "family string, run_id bigint, model_path string, n_train bigint, average_precision double, promoted_at timestamp"
COMPARISON = "role string, n_train bigint, n_test bigint, n_test_fraud bigint, average_precision double, in_force boolean"


def _promotions(ws: Workspace) -> str:
    return f"{ws.root}/promotions"


def model_in_force(spark: SparkSession, ws: Workspace, family: str = "gbt") -> Row | None:
    """The family's latest promotion, or None before the first."""
    if not path_exists(spark, _promotions(ws)):
        return None
    return spark.read.schema(PROMOTION).parquet(_promotions(ws)).where(F.col("family") == family).orderBy(F.desc("promoted_at")).first()


def put_in_force(spark: SparkSession, ws: Workspace, model: dict, average_precision: float | None = None) -> None:
    """Records a candidate as the model in force. Its folder is loaded first, so an incomplete one is refused."""
    PipelineModel.load(model["model_path"])
    row = [(model["family"], model["run_id"], model["model_path"], model["n_train"], average_precision, datetime.now(timezone.utc))]
    spark.createDataFrame(row, PROMOTION).coalesce(1).write.mode("append").parquet(_promotions(ws))


def train_candidate(spark: SparkSession, txns: DataFrame, ws: Workspace, family: str = "gbt") -> dict | None:
    """Fits, saves and records a model in a folder of its own; None when no row can be fitted."""
    prepared = prepare(spark, txns, None)
    if prepared.where("is_train").isEmpty():
        return None
    name = f"{family}_candidate_{new_run_id()}"
    _, result = train_and_evaluate(spark, prepared, family, ws, RunInput(txns, ws.fingerprints), model_name=name)
    return result | {"model_path": ws.model_path(name)}


def retrain_and_promote(spark: SparkSession, txns: DataFrame, ws: Workspace, family: str = "gbt") -> DataFrame:
    """Fits a challenger to all of ``txns`` and puts it in force if it finds frauds better than the champion.

    Both score the same held-out rows, and the higher average precision wins; a tie changes nothing. A missing model has
    a row without a score.
    """
    champion = model_in_force(spark, ws, family)
    models = {"champion": champion and champion.asDict(), "challenger": train_candidate(spark, txns, ws, family)}
    test = prepare(spark, txns, None).where("NOT is_train")
    n_test, n_fraud = test.agg(F.count(F.lit(1)), count_if(F.col(LABEL) == 1)).first()
    scored = [score(PipelineModel.load(model["model_path"]), test, [LABEL]).withColumn("run_id", F.lit(role)) for role, model in models.items() if model]
    found = {row["run_id"]: row["average_precision"] for row in average_precision(reduce(DataFrame.unionByName, scored)).collect()} if scored else {}
    quality = {role: -1.0 if found.get(role) is None else found[role] for role in models}
    better = quality["challenger"] > quality["champion"]
    if better:
        put_in_force(spark, ws, models["challenger"], found["challenger"])
    rows = [(role, model["n_train"] if model else 0, n_test, n_fraud, found.get(role), (role == "challenger") == better) for role, model in models.items()]
    return spark.createDataFrame(rows, COMPARISON)
