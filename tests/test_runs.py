"""Run-ledger and model-file jobs against reference SQL, and the ledger's write laws."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from txnscore.plans import runs as RU
from txnscore.plans import runs_sql as SQL

CASES = [
    (RU.score_history_rows, SQL.SCORE_HISTORY),
    (RU.latest_run_per_family, SQL.LATEST_RUN_PER_FAMILY),
    (RU.best_run_per_family, SQL.BEST_RUN_PER_FAMILY),
    (RU.run_status_summary, SQL.RUN_STATUS_SUMMARY),
    (RU.runs_by_data_version, SQL.RUNS_BY_DATA_VERSION),
    (RU.model_registry_view, SQL.MODEL_REGISTRY_VIEW),
    (RU.artifact_run_reconciliation, SQL.ARTIFACT_RUN_RECONCILIATION),
    (RU.model_metadata_catalog, SQL.MODEL_METADATA_CATALOG),
    (RU.model_version_diff, SQL.MODEL_VERSION_DIFF),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_manifest_matches_sql(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    assert_matches(RU.artifact_manifest(spark, base, str(tmp_path / "m")), base, SQL.ARTIFACT_MANIFEST)


def test_manifest_order_free_and_sensitive(spark, sf001):
    from pyspark.sql import functions as F
    from txnscore.operators.artifacts import manifest
    files = spark.read.parquet(f"{sf001}/artifact_files.parquet")
    base = {r.folder: r.digest for r in manifest(files).collect()}
    again = {r.folder: r.digest for r in manifest(files.repartition(5).sortWithinPartitions(F.rand(3))).collect()}
    assert base == again
    one = files.orderBy("path").limit(1).collect()[0]
    changed = files.withColumn("content", F.when(F.col("path") == one.path, F.lit(b"x")).otherwise(F.col("content")))
    after = {r.folder: r.digest for r in manifest(changed).collect()}
    diff = [k for k in base if base[k] != after[k]]
    assert len(diff) == 1


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_backfill_matches_sql_and_is_idempotent(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    ledger = str(tmp_path / "ledger")
    first = RU.backfill_run_scores(spark, base, ledger)
    assert_matches(first, base, SQL.BACKFILL_RUN_SCORES)
    from txnscore.sources.versioned import read_latest
    n1 = read_latest(spark, ledger).count()
    RU.backfill_run_scores(spark, base, ledger)
    table = read_latest(spark, ledger)
    assert table.count() == n1 == first.count()
    assert table.select("run_id").distinct().count() == n1


def test_score_history_appends_only_new(spark, sf001, tmp_path):
    hist = str(tmp_path / "hist")
    a = RU.score_history(spark, sf001, hist).count()
    RU.score_history(spark, sf001, hist)
    assert spark.read.parquet(hist).count() == a
