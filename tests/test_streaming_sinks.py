"""Streaming sinks: a replayed micro-batch adds nothing, and a restart resumes where it stopped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES, LABEL
from txnscore.operators import models as M
from txnscore.sources.versioned import read_batches
from txnscore.streaming import jobs as S


def test_replayed_batch_is_skipped(spark, tmp_path):
    out = str(tmp_path / "out")
    write = S._batch_writer(out, lambda b: b)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(batch, 0)
    write(batch, 0)
    write(batch.where("k = 1"), 1)
    got = read_batches(spark, out)
    assert got.count() == 3
    assert sorted(r.batch_id for r in got.select("batch_id").collect()) == [0, 0, 1]


def test_files_of_a_stopped_attempt_are_not_read(spark, tmp_path):
    out = str(tmp_path / "out")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch.write.parquet(f"{out}/batch_id=0/attempt=stopped")  # visible files, but the attempt never ended
    S._batch_writer(out, lambda b: b)(batch, 0)
    assert sorted(r.k for r in read_batches(spark, out).collect()) == [1, 2]
    assert sorted(r.k for r in S.latest_snapshot(spark, out).collect()) == [1, 2]


def test_feed_stream_any_stop_point(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    from txnscore.sources.csv_feed import classify_lines, typed_rows
    want = sorted(tuple(r) for r in typed_rows(classify_lines(lines)).collect())
    for stop in (1, len(names) - 1):
        root = tmp_path / f"stop{stop}"
        src, out, ckpt = str(root / "src"), str(root / "out"), str(root / "ckpt")
        for part in (names[:stop], names[stop:]):
            (lines.where(F.col("file_name").isin(part)).repartition(len(part), "file_name")
             .write.mode("append").parquet(src))
            S.ingest_feed_stream(spark, src, out, ckpt, files_per_batch=1)
        got = sorted(tuple(r) for r in S.ingested_rows(spark, out).collect())
        assert got == want


def test_confusion_stream_replaces_rescored_pairs(spark, tmp_path):
    # made-up prediction-log rows for the test
    schema = "run_id bigint, txn_id bigint, probability double, prediction double, scored_at timestamp"
    t1, t2 = datetime(2026, 3, 5, 1), datetime(2026, 3, 5, 2)
    wave1 = [(1, 1, 0.2, 0.0, t1), (1, 2, None, 1.0, t1), (1, 2, 0.3, 0.0, t1), (1, 3, 0.9, 1.0, t1),
             (1, 4, 0.7, 1.0, t1), (2, 1, 0.6, 1.0, t1)]
    wave2 = [(1, 1, 0.8, 1.0, t2), (1, 4, 0.1, None, t2), (2, 1, 0.6, 1.0, t1)]
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0)], "txn_id bigint, Class int")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    expected = [
        {(1, 0, 0.0): 1, (1, 1, 0.0): 1, (1, 0, 1.0): 1, (2, 1, 1.0): 1},
        {(1, 0, 0.0): 1, (1, 1, 1.0): 1, (2, 1, 1.0): 1},
    ]
    for rows, want in zip((wave1, wave2), expected):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        S.confusion_counts_stream(spark, src, spark.read.parquet(src).schema, labels, out, ckpt)
        got = {(r.run_id, r.label, r.prediction): r.n for r in S.current_counts(spark, out).collect()}
        assert got == want


def test_confusion_stream_keeps_its_scorings_in_tables(spark, tmp_path):
    # made-up prediction-log rows: pairs without a run, a missing and an undefined probability, an older row that comes late
    schema = "run_id bigint, txn_id bigint, probability double, prediction double, scored_at timestamp"
    t1, t2 = datetime(2026, 3, 5, 1), datetime(2026, 3, 5, 2)
    waves = [[(None, 1, 0.2, 0.0, t2), (1, 1, None, 0.0, t2)], [(None, 1, 0.9, 1.0, t1), (1, 1, float("nan"), 1.0, t2)], [(None, 1, 0.2, 1.0, t2)]]
    labels = spark.createDataFrame([(1, 1)], "txn_id bigint, Class int")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    found = []
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        S.confusion_counts_stream(spark, src, spark.read.parquet(src).schema, labels, out, ckpt)
        found.append({tuple(r) for r in S.current_counts(spark, out).collect()})
    assert found == [{(None, 1, 0.0, 1), (1, 1, 0.0, 1)}, {(None, 1, 0.0, 1), (1, 1, 1.0, 1)}, {(None, 1, 1.0, 1), (1, 1, 1.0, 1)}]
    assert not (tmp_path / "ckpt" / "state").exists()  # no entry per pair in the memory of the executors


def test_scores_logged_again_change_no_latency(spark, tmp_path):
    # made-up log rows: batch 1 is retried, transaction 9 never landed
    schema = "batch_id bigint, txn_id bigint, scored_at timestamp"
    at = [datetime(2026, 3, 5, 1, 0, s) for s in range(10)]
    waves = [[(1, 5, at[4]), (1, 6, at[4]), (2, 5, at[6])], [(1, 5, at[8]), (1, 6, at[8]), (1, 9, at[2]), (1, 5, at[8])], [(1, 5, at[9]), (2, 5, at[9])]]
    landed = spark.createDataFrame([(5, at[1]), (5, at[1]), (6, at[5])], "txn_id bigint, loaded_at timestamp")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    found = []
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        S.score_latency_stream(spark, src, spark.read.parquet(src).schema, out, ckpt)
        found.append({tuple(r) for r in S.score_latency(spark, out, landed).collect()})
    assert found[1] == found[2] == {(1, 3, 1, at[2], -1.0, 1.0, 3.0), (2, 1, 0, at[6], 5.0, 5.0, 5.0)}


def test_streams_look_up_earlier_transactions_in_tables(spark, tmp_path):
    # made-up transactions: copies in one wave and across waves, one without an id, one row landing late
    schema = f"txn_id bigint, {', '.join(f'{c} double' for c in FEATURES)}, {LABEL} int"

    def txn(txn_id, time, amount, label):
        return (txn_id, time, *[float(i) for i in range(28)], amount, label)

    waves = [[txn(1, 10.0, 2.0, 1), txn(1, 10.0, 2.0, 1), txn(2, 4000.0, 3.0, 0), txn(None, 20.0, 1.0, 0)],
             [txn(1, 10.0, 2.0, 1), txn(3, 30.0, float("inf"), None), txn(None, 20.0, 1.0, 0), txn(4, 40.0, 5.0, 0)],
             [txn(2, 4000.0, 3.0, 0), txn(4, 40.0, 5.0, 0)]]
    model = str(tmp_path / "model")
    M.fit_pipeline("dt", spark.createDataFrame(waves[0], schema)).save(model)
    src, root = str(tmp_path / "src"), str(tmp_path)
    totals, scored = [], []
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        landed = spark.read.parquet(src).schema
        S.event_hour_totals_stream(spark, src, landed, f"{root}/hours", f"{root}/hours-ckpt")
        S.score_stream(spark, src, landed, model, 7, f"{root}/scores", f"{root}/scores-ckpt")
        totals.append([tuple(r)[1:] for r in S.latest_snapshot(spark, f"{root}/hours").orderBy("event_hour").collect()])
        scored.append(sorted((r.batch_id, r.txn_id or 0) for r in S.score_log(spark, f"{root}/scores").collect()))
    assert totals == [[(2, 1, 0, 3.0), (1, 0, 0, 3.0)], [(4, 1, 1, 8.0), (1, 0, 0, 3.0)], [(4, 1, 1, 8.0), (1, 0, 0, 3.0)]]
    assert scored[0] == [(0, 0), (0, 1), (0, 2)] and scored[1] == scored[2] == [*scored[0], (1, 4)]
    for name in ("hours", "scores"):
        assert not (tmp_path / f"{name}-ckpt" / "state").exists()  # no entry per transaction in the memory of the executors
