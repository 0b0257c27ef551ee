"""Resumable boosting and the retrain-on-change stage."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnscore.operators import boosting as B
from txnscore.operators import models as M
from txnscore.plans import stages as ST
from txnscore.plans import training as TR


def test_resumed_fit_equals_uninterrupted_and_mllib(spark, sf0001, tmp_path):
    txns = spark.read.parquet(f"{sf0001}/card_txns.parquet")
    prep = TR.prepare(spark, txns, str(tmp_path / "prep"))
    rows = M.assembler().transform(prep)
    # one partition: split statistics are then summed in a fixed order, the only
    # layout in which boosted trees (MLlib's included) are bit-for-bit repeatable
    train = rows.where("is_train").coalesce(1)
    _, n1 = B.fit_resumable(train, str(tmp_path / "a"), stop_after=3)
    assert n1 == 3
    resumed, n2 = B.fit_resumable(train, str(tmp_path / "a"))
    assert n2 == 7 and len(resumed.trees) == 10
    whole, _ = B.fit_resumable(train, str(tmp_path / "b"))
    gbt = M.classifier("gbt").fit(train)
    a = resumed.probability(rows.select("txn_id", "features")).select("txn_id", F.col("probability").alias("a"))
    b = whole.probability(rows.select("txn_id", "features")).select("txn_id", F.col("probability").alias("b"))
    c = M.score(gbt, rows, keep=["txn_id"]).select("txn_id", F.col("probability").alias("c"))
    j = a.join(b, "txn_id").join(c, "txn_id")
    r = j.agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("ab"),
              F.max(F.abs(F.col("a") - F.col("c"))).alias("ac")).collect()[0]
    assert r.ab == 0.0
    assert r.ac < 1e-9


def test_resume_job_rounds(spark, sf0001):
    rows = sorted(ST.gbt_resume_after_stop(spark, sf0001).collect(), key=lambda r: r.round)
    assert [r.round for r in rows] == list(range(1, 11))
    assert [r.fitted_in for r in rows] == ["first"] * 4 + ["resumed"] * 6


def test_retrain_only_on_change(spark, odd_dir):
    first = ST.stage_retrain_on_change(spark, odd_dir).collect()[0]
    again = ST.stage_retrain_on_change(spark, odd_dir).collect()[0]
    assert first.action in ("retrained", "reused")
    assert again.action == "reused"
    assert again.data_digest == first.data_digest and again.f1 == first.f1
