"""Training jobs: fit, score the hold-out split, evaluate, save the model, record the run.

The input is the usable rows of ``card_txns`` (label 0/1, all 30 features
finite) with ``is_train`` from the seeded hash of txn_id. A job with one fit
reads them straight from the scan (MLlib persists its own binned or instance
data); a job with several fits writes them once to a table in the shared
folder, and every fit reads that table. The fits are MLlib's distributed
learners, and several fits run as concurrent Spark jobs. Each run appends a
``started`` and a ``finished`` record to the run ledger, writes its scores as
one JSON object, and saves the assembler and classifier together as one
model folder per family, replacing the family's previous folder.
"""

from __future__ import annotations

import ast
import hashlib
import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.columns import FEATURES, LABEL, SPLIT_SEED, TRAIN_SHARE, count_if, hash_is_train, is_finite, is_usable, utc_date
from txnscore.operators import models as M
from txnscore.operators.evaluation import binary_scores
from txnscore.operators.explanations import explain
from txnscore.operators.prepare import feature_pipeline, preview
from txnscore.operators.ranking import roc_auc_exact
from txnscore.operators.versions import fingerprint, fingerprint_parts, store_fingerprints, total_digest
from txnscore.plans.feed import csv_ingest_declared
from txnscore.sources.data_versions import restore_version
from txnscore.sources.tables import read_table
from txnscore.sources.versioned import path_exists, store_once, stored_table
from txnscore.sources.workspace import dataset_path

RESULT_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("n_test_fraud", T.LongType()),
    T.StructField("tp", T.LongType()), T.StructField("fp", T.LongType()),
    T.StructField("fn", T.LongType()), T.StructField("tn", T.LongType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("family", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("recorded_at", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("data_digest", T.StringType()), T.StructField("scored_on", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
])


class Workspace:
    """Where one dataset's training outputs live under the shared folder."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str = "training"):
        self.spark = spark
        self.root = dataset_path(spark, base_dir, name)
        self.ledger = f"{self.root}/ledger"
        self.scores = f"{self.root}/scores"
        self.prediction_log = f"{self.root}/prediction_log"
        self.prepared = f"{self.root}/prepared"
        self.vectors = f"{self.root}/vectors"
        self.data_versions = f"{self.root}/data_versions"
        self.fingerprints = dataset_path(spark, base_dir, "versions", "fingerprints")

    def model_path(self, family: str) -> str:
        return f"{self.root}/models/{family}"

    def prepared_path(self, run_id: int) -> str:
        return f"{self.prepared}/run_id={run_id}"


def new_run_id() -> int:
    return time.time_ns() // 1000


def _now() -> datetime:
    return datetime.now(timezone.utc)


def prepare(spark: SparkSession, txns: DataFrame, target: str | None, seed: int = SPLIT_SEED,
            train_share: float = TRAIN_SHARE, features: Sequence[str] = FEATURES, label: str = LABEL,
            key: str | None = "txn_id") -> DataFrame:
    """Usable rows with their split side; written once when several fits of a run read them.

    Without a ``target`` the rows stay a lazy scan (a job with a single fit
    reads them directly; MLlib persists its own binned or instance data).

    The usability filter is applied right after the scan, before anything
    else; writing the table cuts the lineage, so a lost executor
    re-reads files instead of recomputing the scan and hash.

    The side follows from a hash of the key. Rows of a table without a key are
    dealt at random, and then have to be written, so that every pass over
    them sees the same sides.
    """
    side = hash_is_train(key, seed, train_share) if key else F.rand(seed) < train_share
    rows = (txns.where(is_usable(features, label))
            .select(*([key] if key else []), *features, F.col(label).cast("int").alias(label), side.alias("is_train")))
    if target is None:
        if not key:
            raise ValueError("rows without a key need a target folder")
        return rows
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def prepared_table(spark: SparkSession, txns: DataFrame, root: str, digest: str, seed: int = SPLIT_SEED,
                   train_share: float = TRAIN_SHARE, features: Sequence[str] = FEATURES, label: str = LABEL,
                   key: str = "txn_id") -> tuple[DataFrame, bool]:
    """The usable, split rows of ``txns`` as a stored table, and whether this call wrote it.

    The table is written once per digest of the data and way to prepare it, and jobs that
    ask for the same share it. Newer data has another digest, so it leaves the table alone.
    """
    name = hashlib.md5(repr((digest, seed, train_share, list(features), label, key)).encode()).hexdigest()
    written = store_once(prepare(spark, txns, None, seed, train_share, features, label, key), root, name)
    return spark.read.parquet(stored_table(spark, root, name)), written


def data_digest(txns: DataFrame) -> str:
    """Content digest of the whole input table, recorded with the run."""
    return fingerprint(txns).collect()[0]["digest"]


# Appends to one folder from concurrent jobs would share the committer's
# staging folder, so appends to the ledger and the fingerprints are serialised.
_LEDGER_LOCK = threading.Lock()


class RunInput:
    """The data that one or more runs read: called with a run's id, it stores the fingerprints of each load date for
    that run and returns the digest of all rows. The table is read for the first run only.
    """

    def __init__(self, txns: DataFrame, fingerprints: str):
        self.txns, self.path = txns, fingerprints
        self.lock = threading.Lock()
        self.days: DataFrame | None = None

    @property
    def digest(self) -> str:
        with self.lock:
            if self.days is None:  # a row per load date
                rows = fingerprint_parts(self.txns, utc_date("loaded_at"), "load_date")
                self.days = self.txns.sparkSession.createDataFrame(rows.collect(), rows.schema)
                self.total = self.days.agg(total_digest().alias("d")).first()["d"]
        return self.total

    def __call__(self, run_id: int) -> str:
        digest = self.digest
        with _LEDGER_LOCK:
            store_fingerprints(self.days.select("load_date", "n_rows", "digest"), self.path, run_id)
        return digest


def append_run_record(spark: SparkSession, ledger: str, **record) -> None:
    row = {f.name: record.get(f.name) for f in LEDGER_SCHEMA.fields}
    with _LEDGER_LOCK:
        spark.createDataFrame([row], LEDGER_SCHEMA).write.mode("append").parquet(ledger)


def _params(family: str, seed: int, label: str = LABEL, key: str | None = "txn_id",
            features: Sequence[str] = FEATURES, **overrides) -> dict[str, str]:
    est = M.classifier(family, seed, label, **overrides)
    out = {p.name: str(v) for p, v in est.extractParamMap().items()
           if p.name not in ("featuresCol", "labelCol", "predictionCol", "probabilityCol", "rawPredictionCol")}
    out.update(featuresCol="features", labelCol=label, splitSeed=str(seed), trainRatio=str(TRAIN_SHARE),
               split=f"hash of {key}" if key else "random", features=",".join(features))
    return out


def recorded_settings(params: dict[str, str]) -> tuple[dict, dict]:
    """What a run record says about preparing the data, and the parameters of its estimator."""
    if not params["split"].startswith("hash of "):
        raise ValueError("a random split cannot be repeated")
    how = dict(seed=int(params["splitSeed"]), train_share=float(params["trainRatio"]), label=params["labelCol"],
               features=params["features"].split(","), key=params["split"].removeprefix("hash of "))

    def value(text: str):
        try:
            return ast.literal_eval(text)
        except (ValueError, SyntaxError):  # plain words
            return text

    about_data = ("splitSeed", "trainRatio", "split", "features", "featuresCol", "labelCol", "family")
    return how, {name: value(text) for name, text in params.items() if name not in about_data}


def train_and_evaluate(spark: SparkSession, prepared: DataFrame, family: str, ws: Workspace,
                       digest: str | Callable[[int], str], seed: int = SPLIT_SEED,
                       features: Sequence[str] = FEATURES, label: str = LABEL, key: str | None = "txn_id",
                       model_name: str | None = None, **overrides) -> tuple[PipelineModel, dict]:
    """Fits one family on the train side, scores the test side and records everything.

    ``prepared`` comes from ``prepare`` with the same features, label and key.
    ``overrides`` are parameters of the estimator, and the model is saved
    under its family or ``model_name``.

    The fit starts first, as its own Spark jobs; the data digest (when given
    as a function of the run's id) and the ``started`` ledger record are produced while it
    runs. Returns the fitted model and the result row (as a dict, with the run's id).
    """
    run_id = new_run_id()
    params = _params(family, seed, label, key, features, **overrides)
    train = prepared.where(F.col("is_train"))
    test = prepared.where(~F.col("is_train"))
    with ThreadPoolExecutor(max_workers=1) as pool:
        fitting = pool.submit(M.fit_pipeline, family, train, features=features, seed=seed, label=label, **overrides)
        digest = digest(run_id) if callable(digest) else digest
        append_run_record(spark, ws.ledger, run_id=run_id, family=family, status="started", recorded_at=_now(),
                          params=params, data_digest=digest, scored_on="holdout")
        model = fitting.result()
    path = ws.model_path(model_name or family)
    model.write().overwrite().save(path)
    ev = binary_scores(M.score(model, test, keep=[label]), label).collect()[0].asDict()
    n_train = prepared.agg(count_if(F.col("is_train")).alias("n")).collect()[0]["n"]
    result = dict(run_id=run_id, family=family, n_train=n_train, n_test=ev["n"], n_test_fraud=ev["n_fraud"],
                  tp=ev["tp"], fp=ev["fp"], fn=ev["fn"], tn=ev["tn"], accuracy=ev["accuracy"],
                  precision=ev["precision"], recall=ev["recall"], f1=ev["f1"])
    write_scores_json(spark, ws.scores, run_id, result, scored_on="holdout")
    append_run_record(spark, ws.ledger, run_id=run_id, family=family, status="finished", recorded_at=_now(),
                      params=params, data_digest=digest, scored_on="holdout", model_path=path,
                      accuracy=result["accuracy"], precision=result["precision"], recall=result["recall"],
                      f1=result["f1"])
    return model, result


def repeat_run(spark: SparkSession, ws: Workspace, run_id: int) -> dict:
    """Fits and evaluates a finished run again from its record alone: its data version, split and parameters.

    The data is restored by the recorded digest and refused when it has changed. The new
    run has its own model folder and ledger records. Returns its result row.
    """
    record = (spark.read.parquet(ws.ledger).where((F.col("run_id") == run_id) & (F.col("status") == "finished")).first())
    if record is None:
        raise ValueError(f"run {run_id} has no finished record")
    how, estimator = recorded_settings(record["params"])
    txns = restore_version(spark, ws.data_versions, record["data_digest"])
    seed = estimator.pop("seed", how["seed"])
    _, result = train_and_evaluate(spark, prepare(spark, txns, None, **how), record["family"], ws, RunInput(txns, ws.fingerprints),
                                   seed, how["features"], how["label"], how["key"], f"{record['family']}_again", **estimator)
    return result


def write_scores_json(spark: SparkSession, root: str, run_id: int, result: dict, scored_on: str) -> None:
    """The run's four scores as one JSON object file under ``<root>/run_id=<id>`` (a new folder per run)."""
    schema = "accuracy double, precision double, recall double, f1 double, scored_on string"
    row = [(result["accuracy"], result["precision"], result["recall"], result["f1"], scored_on)]
    spark.createDataFrame(row, schema).coalesce(1).write.mode("errorifexists").json(f"{root}/run_id={run_id}")


def _start(spark: SparkSession, base_dir: str, shared_by_fits: bool = False) -> tuple[Workspace, DataFrame, RunInput]:
    """Where outputs go, the prepared rows and the input they come from.

    Jobs with several fits share a stored table, which later such jobs find by the data's digest.
    """
    ws = Workspace(spark, base_dir)
    txns = read_table(spark, base_dir, "card_txns")
    read = RunInput(txns, ws.fingerprints)
    prepared = prepared_table(spark, txns, ws.prepared, read.digest)[0] if shared_by_fits else prepare(spark, txns, None)
    return ws, prepared, read


def _one_family(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    ws, prepared, read = _start(spark, base_dir)
    _, result = train_and_evaluate(spark, prepared, family, ws, read)
    return spark.createDataFrame([result], RESULT_SCHEMA)


def gbt_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared training stage: 10-round boosted trees, held-out scores, saved model, ledger record."""
    return _one_family(spark, base_dir, "gbt")


def decision_tree_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Gini decision tree, held-out scores, saved model, ledger record."""
    return _one_family(spark, base_dir, "dt")


def random_forest_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 10-tree random forest, held-out scores, saved model, ledger record."""
    return _one_family(spark, base_dir, "rf")


def logistic_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregularised logistic regression, held-out scores, saved model, ledger record."""
    return _one_family(spark, base_dir, "lr")


def four_family_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four families fitted on one shared split, read and split once, one ledger record each."""
    ws, prepared, read = _start(spark, base_dir, shared_by_fits=True)
    with ThreadPoolExecutor(max_workers=len(M.FAMILIES)) as pool:
        futures = [pool.submit(train_and_evaluate, spark, prepared, fam, ws, read) for fam in M.FAMILIES]
        rows = [f.result()[1] for f in futures]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def logistic_in_sample_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample logistic scores: fit on the test split itself and score those same rows.

    The features are assembled first and the classifier is saved alone,
    without its assembler; the scores are written labelled ``fit_rows``. A test
    split without usable rows fits nothing and has NULL scores.
    """
    ws, prepared, _ = _start(spark, base_dir)
    schema = ("family string, scored_on string, n_fit bigint, n_fit_fraud bigint, tp bigint, fp bigint, "
              "fn bigint, tn bigint, accuracy double, precision double, recall double, f1 double")
    if prepared.where(~F.col("is_train")).isEmpty():
        return spark.createDataFrame([("lr", "fit_rows", *[0] * 6, *[None] * 4)], schema)
    rows = feature_pipeline(prepared.where(F.col("is_train")), prepared.where(~F.col("is_train")))
    lr = M.classifier("lr").fit(rows)
    lr.write().overwrite().save(f"{ws.root}/models/lr_bare")
    scored = M.score(lr, rows)
    ev = binary_scores(scored).collect()[0].asDict()
    result = dict(family="lr", scored_on="fit_rows", n_fit=ev["n"], n_fit_fraud=ev["n_fraud"],
                  tp=ev["tp"], fp=ev["fp"], fn=ev["fn"], tn=ev["tn"], accuracy=ev["accuracy"],
                  precision=ev["precision"], recall=ev["recall"], f1=ev["f1"])
    write_scores_json(spark, ws.scores, new_run_id(), result, scored_on="fit_rows")
    return spark.createDataFrame([result], schema)


def fit_families(prepared: DataFrame, families=M.FAMILIES, seed: int = SPLIT_SEED) -> dict[str, PipelineModel]:
    """Fits the families on the train side; the fits run as concurrent Spark jobs."""
    train = prepared.where(F.col("is_train"))
    with ThreadPoolExecutor(max_workers=max(len(families), 1)) as pool:
        futures = {fam: pool.submit(M.fit_pipeline, fam, train, seed=seed) for fam in families}
        return {fam: f.result() for fam, f in futures.items()}


def scored_differently(one: PipelineModel, other: PipelineModel, rows: DataFrame,
                       columns: Sequence[str] = ("txn_id", *FEATURES, LABEL)) -> tuple[int, int]:
    """(rows, rows to which the two models give another probability or class).

    The second model is applied to the output of the first, so no join is
    needed to pair the scores.
    """
    first = M.score(one, rows, keep=list(columns), prob_col="p_a", pred_col="y_a")
    both = M.score(other, first, keep=["p_a", "y_a"], prob_col="p_b", pred_col="y_b")
    differ = ~(F.col("p_a").eqNullSafe(F.col("p_b")) & F.col("y_a").eqNullSafe(F.col("y_b")))
    r = both.agg(F.count(F.lit(1)).alias("n"), count_if(differ).alias("d")).collect()[0]
    return r["n"], r["d"]


def csv_feed_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw CSV export lines to a saved boosted model and its held-out scores.

    The accepted rows are written to a table and trained on from there. They have
    no key, so a seeded random split deals them out. The saved model is
    loaded again and has to score the test rows as the fitted one does.
    """
    rows = csv_ingest_declared(spark, base_dir)
    ws = Workspace(spark, base_dir, "csv_training")
    prepared = prepare(spark, rows, ws.prepared_path(new_run_id()), key=None)
    fraud = F.col(LABEL) == 1
    n = prepared.agg(F.count(F.lit(1)).alias("n_usable"), count_if(fraud).alias("n_fraud"),
                     count_if(F.col("is_train")).alias("n_train")).first().asDict()
    result = dict(family="gbt", n_rows=rows.count(), **n, n_test=n["n_usable"] - n["n_train"], n_differ=0)
    if n["n_train"]:
        model, scores = train_and_evaluate(spark, prepared, "gbt", ws, lambda run_id: data_digest(rows), key=None)
        loaded = PipelineModel.load(ws.model_path("gbt"))
        _, differ = scored_differently(model, loaded, prepared.where(~F.col("is_train")), [*FEATURES, LABEL])
        result |= {k: scores[k] for k in ("tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")} | {"n_differ": differ}
    schema = ("family string, n_rows bigint, n_usable bigint, n_fraud bigint, n_train bigint, n_test bigint, tp bigint, "
              "fp bigint, fn bigint, tn bigint, accuracy double, precision double, recall double, f1 double, n_differ bigint")
    return spark.createDataFrame([result], schema)


def fitted_model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves each family's fitted pipeline, loads it back and counts rows scored differently."""
    ws, prepared, _ = _start(spark, base_dir, shared_by_fits=True)
    out = []
    for fam, model in fit_families(prepared).items():
        path = f"{ws.root}/roundtrip/{fam}"
        model.write().overwrite().save(path)
        out.append((fam, *scored_differently(model, PipelineModel.load(path), prepared)))
    return spark.createDataFrame(out, "family string, n_scored bigint, n_differ bigint")


def bare_model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits logistic regression on assembled test rows, saves it alone and reloads it as a bare model."""
    ws, prepared, _ = _start(spark, base_dir)
    rows = M.assembler().transform(prepared.where(~F.col("is_train")))
    lr = M.classifier("lr").fit(rows)
    path = f"{ws.root}/models/lr_bare_roundtrip/run_id={new_run_id()}"
    lr.save(path)
    loaded = LogisticRegressionModel.load(path)
    first = M.score(lr, rows, keep=["features"], prob_col="p_a", pred_col="y_a")
    both = M.score(loaded, first, keep=["p_a", "y_a"], prob_col="p_b", pred_col="y_b")
    differ = ~(F.col("p_a").eqNullSafe(F.col("p_b")) & F.col("y_a").eqNullSafe(F.col("y_b")))
    r = both.agg(F.count(F.lit(1)).alias("n"), count_if(differ).alias("d")).collect()[0]
    return spark.createDataFrame([(r["n"], r["d"], len(loaded.coefficients))],
                                 "n_scored bigint, n_differ bigint, n_coefficients int")


def tree_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tree family's share of total impurity decrease per feature (averaged over trees)."""
    _, prepared, _ = _start(spark, base_dir, shared_by_fits=True)
    rows = []
    for fam, model in fit_families(prepared, ("dt", "rf", "gbt")).items():
        imp = model.stages[-1].featureImportances.toArray()
        rows += [(fam, f, i, float(imp[i])) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "family string, feature string, position int, importance double")


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logistic model fitted on the train split: intercept and one coefficient per feature.

    ``term`` is 'intercept' or the feature name; ``position`` is the vector
    position (NULL for the intercept). Coefficients are on the original,
    unscaled feature units.
    """
    _, prepared, _ = _start(spark, base_dir)
    lr = fit_families(prepared, ("lr",))["lr"].stages[-1]
    rows = [("intercept", None, float(lr.intercept))]
    rows += [(f, i, float(c)) for i, (f, c) in enumerate(zip(FEATURES, lr.coefficients.toArray()))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def family_holdout_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out ROC AUC of the four families, ties counting one half."""
    _, prepared, _ = _start(spark, base_dir, shared_by_fits=True)
    test = prepared.where(~F.col("is_train"))
    scored = None
    for fam, model in fit_families(prepared).items():
        s = M.score(model, test).withColumn("family", F.lit(fam))
        scored = s if scored is None else scored.unionByName(s)
    return roc_auc_exact(scored, group="family").select("family", "n_pos", "n_neg", "auc")


def gbt_rounds_holdout_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out confusion counts and log loss of the boosted model after each of its rounds.

    Every tree of the fitted ensemble scores the test rows in one projection;
    the margins of the first r trees are running sums, and all rounds are
    aggregated in one pass.
    """
    _, prepared, _ = _start(spark, base_dir)
    model = fit_families(prepared, ("gbt",))["gbt"]
    gbt = model.stages[-1]
    rows = model.stages[0].transform(prepared.where(~F.col("is_train")))
    k = len(gbt.trees)
    for i, tree in enumerate(gbt.trees):
        rows = tree.copy().setFeaturesCol("features").setPredictionCol(f"_t{i}").transform(rows)
    margin = F.lit(0.0)
    y = F.col(LABEL).cast("double")
    aggs = [F.count(F.lit(1)).alias("n_test")]
    eps = 1e-15
    for r in range(k):
        margin = margin + F.lit(float(gbt.treeWeights[r])) * F.col(f"_t{r}")
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))
        pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        flag = p > 0.5
        pos = F.col(LABEL) == 1
        aggs += [count_if(pos & flag).alias(f"tp_{r}"), count_if(~pos & flag).alias(f"fp_{r}"),
                 count_if(pos & ~flag).alias(f"fn_{r}"), count_if(~pos & ~flag).alias(f"tn_{r}"),
                 F.avg(-(y * F.log(pc) + (1 - y) * F.log(1 - pc))).alias(f"ll_{r}")]
    wide = rows.agg(*aggs)
    cells = [F.struct(F.lit(r + 1).alias("round"), F.col(f"tp_{r}").alias("tp"), F.col(f"fp_{r}").alias("fp"),
                      F.col(f"fn_{r}").alias("fn"), F.col(f"tn_{r}").alias("tn"), F.col(f"ll_{r}").alias("log_loss"))
             for r in range(k)]
    return (wide.select("n_test", F.explode(F.array(*cells)).alias("s"))
            .select("s.round", "n_test", "s.tp", "s.fp", "s.fn", "s.tn", "s.log_loss"))


def batch_score_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every distinct usable transaction with the saved boosted-tree model.

    The model folder is loaded rather than refitted (the training stage runs
    first only when no folder exists). Scores are appended to the prediction
    log with the model's run_id and the scoring time.
    """
    ws = Workspace(spark, base_dir)
    path = ws.model_path("gbt")
    if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
        gbt_train_evaluate(spark, base_dir)
    model = PipelineModel.load(path)
    run_id = latest_run_for(spark, ws, "gbt", path)
    txns = read_table(spark, base_dir, "card_txns")
    # copies of a transaction have equal scores, so they are dropped after scoring, when rows are short
    scored = M.score(model, txns.where(is_usable()).select("txn_id", *FEATURES), keep=["txn_id"]).dropDuplicates(["txn_id"])
    target = f"{ws.prediction_log}/batch={new_run_id()}"
    (scored.withColumn("run_id", F.lit(run_id).cast("bigint"))
     .withColumn("scored_at", F.current_timestamp())
     .write.mode("errorifexists").parquet(target))
    return spark.read.parquet(target).select("txn_id", "probability", "prediction")


def explain_flagged_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the saved boosted-tree model flags a transaction: each feature's part in its fraud score.

    Only flagged transactions, few of all, are deduplicated and explained.
    """
    model = PipelineModel.load(saved_model_path(spark, base_dir, "gbt"))
    complete = reduce(and_, map(is_finite, FEATURES))
    scored = M.score(model, read_table(spark, base_dir, "card_txns").where(complete), keep=["txn_id", *FEATURES])
    flagged = scored.where(F.col("probability") > M.DECISION_THRESHOLD).dropDuplicates(["txn_id"])
    return explain(flagged, model.stages[-1], FEATURES)


def latest_run_for(spark: SparkSession, ws: Workspace, family: str, path: str) -> int | None:
    if not path_exists(spark, ws.ledger):
        return None
    rows = (spark.read.parquet(ws.ledger)
            .where((F.col("family") == family) & (F.col("status") == "finished") & (F.col("model_path") == path))
            .agg(F.max_by("run_id", "recorded_at").alias("r")).collect())
    return rows[0]["r"] if rows else None


def saved_model_path(spark: SparkSession, base_dir: str, family: str) -> str:
    """The family's saved pipeline folder for this dataset, training and saving it first if absent."""
    ws = Workspace(spark, base_dir)
    path = ws.model_path(family)
    if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
        _one_family(spark, base_dir, family)
    return path


def scored_test_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first scored hold-out rows by txn_id: prediction, Class and the feature values.

    The boosted model is the saved one of the training stage; the ordered
    limit is a distributed top-n, and the feature vector is returned as an
    array so any engine can read it.
    """
    model = PipelineModel.load(saved_model_path(spark, base_dir, "gbt"))
    txns = read_table(spark, base_dir, "card_txns")
    test = txns.where(is_usable() & ~hash_is_train("txn_id")).select("txn_id", *FEATURES, LABEL)
    scored = model.transform(test)
    out = scored.select("txn_id", "prediction", F.col(LABEL).cast("int").alias(LABEL),
                        vector_to_array("features").alias("features"))
    return preview(out, n, ["txn_id"])


def training_summary_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression's own training summary beside the one-pass scores of the same fitted rows.

    A model's training summary holds these scores but is lost when the model
    is saved and loaded; the library computes them from a scoring pass
    instead. Both are reported per score so
    they can be compared (they must agree).
    """
    _, prepared, _ = _start(spark, base_dir)
    rows = M.assembler().transform(prepared.where(~F.col("is_train")))
    lr = M.classifier("lr").fit(rows)
    summ = lr.summary
    ours = binary_scores(M.score(lr, rows)).collect()[0]
    data = [("accuracy", float(summ.accuracy), ours["accuracy"]),
            ("precision", float(summ.weightedPrecision), ours["precision"]),
            ("recall", float(summ.weightedRecall), ours["recall"]),
            ("f1", float(summ.weightedFMeasure()), ours["f1"])]
    return spark.createDataFrame(data, "score string, model_summary double, one_pass double")
