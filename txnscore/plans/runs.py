"""Jobs over the run ledger (``train_runs``) and the saved model files (``artifact_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscore.operators import artifacts as A
from txnscore.operators import ledger as L
from txnscore.plans.prediction_log import run_weighted_metrics
from txnscore.sources.tables import read_table
from txnscore.sources.versioned import path_exists, upsert, write_new_version
from txnscore.sources.workspace import dataset_path


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "train_runs")


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "artifact_files")


def score_history(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    """Each finished run's recorded scores beside the family's previous run.

    New score records are appended to the history table; records already in
    it (by run_id) are never rewritten.
    """
    hist = score_history_rows(spark, base_dir)
    target = history_dir or dataset_path(spark, base_dir, "ledger", "score_history")
    new = hist
    if path_exists(spark, target):
        new = hist.join(spark.read.parquet(target).select("run_id"), "run_id", "left_anti")
    new.write.mode("append").parquet(target)
    return hist


def score_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.score_history(_runs(spark, base_dir))


def latest_run_per_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model in force per family: latest finished run, its folder and data version."""
    latest = L.latest_per_family(L.finished_runs(_runs(spark, base_dir)))
    return latest.select("family", "run_id", "finished_at", "model_path", "data_digest")


def best_run_per_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each family's best finished run by recorded held-out F1."""
    return L.best_per_family(_runs(spark, base_dir))


def run_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per family by current status, and mean duration of finished runs."""
    return L.status_summary(_runs(spark, base_dir))


def runs_by_data_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training runs grouped by the data version they read."""
    return L.runs_by_data_version(_runs(spark, base_dir))


def backfill_run_scores(spark: SparkSession, base_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Upserts one current row per run into the ledger, filling missing scores from prediction logs.

    Finished runs that recorded no scores take the weighted scores computed
    from their prediction log. The rows are merged into a versioned ledger
    table by run_id, replacing older rows of the same run, so a rerun adds no
    rows.
    """
    computed = run_weighted_metrics(spark, base_dir).where(F.col("n") > 0)
    rows = L.backfill_scores(_runs(spark, base_dir), computed).cache()  # a row per run, read twice
    target = ledger_dir or dataset_path(spark, base_dir, "ledger", "runs_current")
    upsert(rows, target, ["run_id"])
    return rows


def model_registry_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per family, the model in force with its recorded scores and whether its folder is complete."""
    latest = L.latest_per_family(L.finished_runs(_runs(spark, base_dir)))
    latest = latest.select("family", "run_id", "model_path", "accuracy", "f1")
    files = A.files_under(_files(spark, base_dir).select("path", "length"),
                          latest.select("model_path").where(F.col("model_path").isNotNull()).distinct())
    per = files.groupBy("model_path").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes"),
        F.max((F.col("rel") == A.SUCCESS_MARKER).cast("int")).alias("_ok"))
    j = latest.join(per, "model_path", "left")
    return j.select("family", "run_id", "model_path", "accuracy", "f1",
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
                    F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("complete"))


def artifact_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per saved model folder: content digest, total bytes and file count, stored as version pointers."""
    m = A.manifest(_files(spark, base_dir))
    target = out_dir or dataset_path(spark, base_dir, "versions", "artifact_manifest")
    v = write_new_version(m, target)
    return spark.read.parquet(f"{target.rstrip('/')}/version={v}")


def artifact_run_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved folders matched against the ledger: ok, incomplete, missing or orphan."""
    runs = _runs(spark, base_dir)
    return A.reconcile(_files(spark, base_dir), L.current_records(runs), runs.select("run_id", "model_path"))


def model_metadata_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level metadata of every saved model folder."""
    return A.metadata_catalog(_files(spark, base_dir))


def model_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-by-file changes between each family's two latest finished runs that have saved files."""
    files = _files(spark, base_dir).select("path", "content")
    fin = L.finished_runs(_runs(spark, base_dir)).where(F.col("model_path").isNotNull())
    has_files = A.files_under(files.select("path"), fin.select("model_path").distinct()) \
        .select("model_path").distinct()
    cand = fin.join(has_files, "model_path", "left_semi")
    w = Window.partitionBy("family").orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
    ranked = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pairs = (ranked.groupBy("family")
             .agg(F.max(F.when(F.col("_rn") == 2, F.col("run_id"))).alias("old_run_id"),
                  F.max(F.when(F.col("_rn") == 1, F.col("run_id"))).alias("new_run_id"),
                  F.max(F.when(F.col("_rn") == 2, F.col("model_path"))).alias("old_path"),
                  F.max(F.when(F.col("_rn") == 1, F.col("model_path"))).alias("new_path"))
             .where(F.col("old_run_id").isNotNull()))
    old = A.files_under(files, pairs.select("family", F.col("old_path").alias("model_path")))
    new = A.files_under(files, pairs.select("family", F.col("new_path").alias("model_path")))
    diff = A.folder_diff(old.select("family", "rel", "content"), new.select("family", "rel", "content"), ["family"])
    return (diff.join(pairs.select("family", "old_run_id", "new_run_id"), "family")
            .select("family", "rel", "old_run_id", "new_run_id", "change"))
