"""Stage-level jobs: retrain only on changed input, and resume an interrupted boosted fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, count_if
from txnscore.operators import boosting as B
from txnscore.operators import ledger as L
from txnscore.operators import models as M
from txnscore.plans import training as TR
from txnscore.sources.tables import read_table
from txnscore.sources.versioned import path_exists

STAGE_SCHEMA = ("family string, action string, run_id bigint, data_digest string, model_path string, "
                "accuracy double, precision double, recall double, f1 double")


def last_finished(spark: SparkSession, ledgers: list[DataFrame], family: str) -> dict | None:
    """The latest finished run of a family over one or more ledgers (current-record rules)."""
    cols = ["run_id", "family", "status", "recorded_at", "params", "data_digest", "scored_on", "model_path",
            *L.SCORES]
    union = None
    for led in ledgers:
        part = led.select(*cols)
        union = part if union is None else union.unionByName(part)
    fin = L.finished_runs(union).where(F.col("family") == family)
    rows = L.latest_per_family(fin).collect()
    return rows[0].asDict() if rows else None


def stage_retrain_on_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reruns the boosted-tree stage only when the input's digest differs from the last finished run's.

    The digest of ``card_txns`` is compared with the data digest recorded by
    the family's latest finished run, looked up in this workspace's ledger and
    in the given ``train_runs`` ledger. Equal digests reuse that run's model
    and scores (action 'reused'); otherwise the stage runs and records a new
    run (action 'retrained').
    """
    ws = TR.Workspace(spark, base_dir)
    txns = read_table(spark, base_dir, "card_txns")
    read = TR.RunInput(txns, ws.fingerprints)
    digest = read.digest
    ledgers = [read_table(spark, base_dir, "train_runs")]
    if path_exists(spark, ws.ledger):
        ledgers.append(spark.read.parquet(ws.ledger))
    last = last_finished(spark, ledgers, "gbt")
    if last and last["data_digest"] == digest and last["model_path"] and \
            path_exists(spark, f"{last['model_path']}/metadata/_SUCCESS"):
        row = ("gbt", "reused", last["run_id"], digest, last["model_path"],
               last["accuracy"], last["precision"], last["recall"], last["f1"])
        return spark.createDataFrame([row], STAGE_SCHEMA)
    prepared = TR.prepare(spark, txns, None)
    _, result = TR.train_and_evaluate(spark, prepared, "gbt", ws, read)
    run = last_finished(spark, [spark.read.parquet(ws.ledger)], "gbt")
    row = ("gbt", "retrained", run["run_id"], digest, ws.model_path("gbt"),
           result["accuracy"], result["precision"], result["recall"], result["f1"])
    return spark.createDataFrame([row], STAGE_SCHEMA)


def gbt_resume_after_stop(spark: SparkSession, base_dir: str, stop_after: int = 4) -> DataFrame:
    """Fits the boosted model, stops after ``stop_after`` rounds, then resumes from the saved rounds.

    Returns one row per round: the call that fitted it ('first' or
    'resumed'), the training rows, and held-out fraud counts and log loss of
    the ensemble up to that round.
    """
    ws = TR.Workspace(spark, base_dir)
    txns = read_table(spark, base_dir, "card_txns")
    prepared = TR.prepare(spark, txns, None)
    assembled = M.assembler().transform(prepared)
    root = f"{ws.root}/resumable_gbt/fit={TR.new_run_id()}"
    train = assembled.where(F.col("is_train"))
    _, first = B.fit_resumable(train, root, stop_after=stop_after)
    model, _ = B.fit_resumable(train, root)
    test = assembled.where(~F.col("is_train")).select("features", LABEL)
    n_train = train.count()
    rows = []
    scored = test
    y = F.col(LABEL).cast("double")
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for r in range(1, len(model.trees) + 1):
        m = F.col(f"_m{r}")
        scored = (model.trees[r - 1].copy().setFeaturesCol("features").setPredictionCol(f"_t{r}")
                  .transform(scored)
                  .withColumn(f"_m{r}", (F.col(f"_m{r - 1}") if r > 1 else F.lit(0.0))
                              + F.lit(model.weights[r - 1]) * F.col(f"_t{r}")))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m))
        pc = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        pos, flag = F.col(LABEL) == 1, p > 0.5
        aggs += [count_if(pos & flag).alias(f"tp{r}"), count_if(~pos & flag).alias(f"fp{r}"),
                 F.avg(-(y * F.log(pc) + (1 - y) * F.log(1 - pc))).alias(f"ll{r}")]
    wide = scored.agg(*aggs).collect()[0]
    for r in range(1, len(model.trees) + 1):
        rows.append((r, "first" if r <= first else "resumed", n_train, wide["n_test"],
                     wide[f"tp{r}"], wide[f"fp{r}"], wide[f"ll{r}"]))
    return spark.createDataFrame(rows, "round int, fitted_in string, n_train bigint, n_test bigint, "
                                       "tp bigint, fp bigint, log_loss double")
