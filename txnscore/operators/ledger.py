"""The run ledger: one status record per training run event (started, finished, failed).

A run's current record is its record with the latest ``recorded_at``, ties
going to finished, then failed, then started; exact copies count once.
Families are compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORES = ["accuracy", "precision", "recall", "f1"]
LEDGER_FIELDS = ["family", "status", "recorded_at", "params", "data_digest", "scored_on", "model_path", *SCORES]


def status_rank(status: str | Column = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "finished", 3).when(s == "failed", 2).when(s == "started", 1).otherwise(0)


def normalise(runs: DataFrame) -> DataFrame:
    """Family trimmed and lower-cased; status trimmed."""
    return (runs.withColumn("family", F.lower(F.trim("family")))
            .withColumn("status", F.trim("status")))


def current_records(runs: DataFrame) -> DataFrame:
    """One row per run_id: its current record (latest recorded_at, then finished > failed > started)."""
    r = normalise(runs)
    fields = [c for c in LEDGER_FIELDS if c in r.columns]
    order = F.struct(F.col("recorded_at").alias("_t"), status_rank().alias("_r"))
    best = F.max_by(F.struct(*fields), order).alias("_cur")
    return r.groupBy("run_id").agg(best).select("run_id", *[F.col(f"_cur.{c}").alias(c) for c in fields])


def finished_runs(runs: DataFrame) -> DataFrame:
    """Runs whose current status is finished, with finished_at the current record's time."""
    return (current_records(runs).where(F.col("status") == "finished")
            .withColumn("finished_at", F.col("recorded_at")))


def latest_per_family(finished: DataFrame) -> DataFrame:
    """Per family, the finished run with the greatest finished_at (ties: larger run_id).

    ``row_number() = 1`` lets Spark cut each family to one row per task
    before the shuffle.
    """
    w = Window.partitionBy("family").orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
    return finished.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def score_history(runs: DataFrame) -> DataFrame:
    """Finished runs with recorded accuracy and f1, each beside the family's previous such run."""
    f = finished_runs(runs).where(F.col("accuracy").isNotNull() & F.col("f1").isNotNull())
    w = Window.partitionBy("family").orderBy("finished_at", "run_id")
    return f.select(
        "run_id", "family", "finished_at", "data_digest", "scored_on", "accuracy", "f1",
        F.lag("run_id").over(w).alias("prev_run_id"),
        (F.col("accuracy") - F.lag("accuracy").over(w)).alias("delta_accuracy"),
        (F.col("f1") - F.lag("f1").over(w)).alias("delta_f1"))


def best_per_family(runs: DataFrame) -> DataFrame:
    """Per family, the finished holdout run with the highest recorded f1 (ties: later, then larger id)."""
    c = finished_runs(runs).where((F.col("scored_on") == "holdout") & F.col("f1").isNotNull())
    w = Window.partitionBy("family").orderBy(F.col("f1").desc(), F.col("finished_at").desc(),
                                             F.col("run_id").desc())
    return (c.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("family", "run_id", "f1", "accuracy", "finished_at"))


def status_summary(runs: DataFrame) -> DataFrame:
    """Per family: runs, finished, failed and open runs, and mean duration of finished runs."""
    cur = current_records(runs)
    started = (normalise(runs).where(F.col("status") == "started")
               .groupBy("run_id").agg(F.min("recorded_at").alias("first_started")))
    j = cur.join(started, "run_id", "left")
    dur = F.when(F.col("status") == "finished",
                 (F.unix_micros("recorded_at") - F.unix_micros("first_started")) / F.lit(1_000_000.0))
    return (j.groupBy("family")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count(F.when(F.col("status") == "finished", 1)).alias("n_finished"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed"),
                 F.count(F.when(F.col("status") == "started", 1)).alias("n_open"),
                 F.avg(dur).alias("mean_duration_s")))


def runs_by_data_version(runs: DataFrame) -> DataFrame:
    """Per data_digest: runs, their sorted families, finished runs, first start and last finish."""
    r = normalise(runs)
    cur = current_records(runs).select("run_id", F.col("family").alias("cur_family"),
                                       F.col("status").alias("cur_status"))
    per_run = (r.groupBy("data_digest", "run_id")
               .agg(F.min(F.when(F.col("status") == "started", F.col("recorded_at"))).alias("first_started"),
                    F.max(F.when(F.col("status") == "finished", F.col("recorded_at"))).alias("last_finished"))
               .join(cur, "run_id", "left"))
    return (per_run.groupBy("data_digest")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.sort_array(F.collect_set("cur_family")).alias("families"),
                 F.count(F.when(F.col("cur_status") == "finished", 1)).alias("n_finished"),
                 F.min("first_started").alias("first_started"),
                 F.max("last_finished").alias("last_finished")))


def backfill_scores(runs: DataFrame, computed: DataFrame) -> DataFrame:
    """One current row per run; finished runs without any recorded score take ``computed`` scores.

    ``computed`` has run_id and the four scores, for runs with evaluable pairs.
    score_source is 'recorded' when the record has scores, 'computed' when
    they were filled, else NULL.
    """
    cur = current_records(runs)
    c = computed.select("run_id", *[F.col(s).alias(f"_c_{s}") for s in SCORES])
    j = cur.join(c, "run_id", "left")
    none_recorded = F.lit(True)
    for s in SCORES:
        none_recorded = none_recorded & F.col(s).isNull()
    fill = none_recorded & (F.col("status") == "finished") & F.col("_c_accuracy").isNotNull()
    source = (F.when(~none_recorded, F.lit("recorded"))
              .when(fill, F.lit("computed")))
    return j.select("run_id", "family", "status", "recorded_at", "model_path", "scored_on",
                    *[F.when(fill, F.col(f"_c_{s}")).otherwise(F.col(s)).alias(s) for s in SCORES],
                    source.alias("score_source"))
