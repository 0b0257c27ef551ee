"""Data versions found by digest, prepared tables shared by later jobs, and runs repeated from their records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnscore.operators.versions import fingerprint
from txnscore.plans import training as TR
from txnscore.sources.data_versions import VersionError, keep_version, restore_version
from txnscore.sources.versioned import stored_table
from txnscore.sources.workspace import dataset_key


@pytest.fixture
def txns(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/card_txns.parquet")


def test_a_version_outlives_newer_data_and_refuses_changes(spark, txns, tmp_path):
    root = str(tmp_path)
    first = keep_version(txns.where("Time < 86400"), root)
    second = keep_version(txns, root)
    assert first != second and keep_version(txns.where("Time < 86400").repartition(3), root) == first
    assert restore_version(spark, root, first).exceptAll(txns.where("Time < 86400")).count() == 0
    assert restore_version(spark, root, second).count() == txns.count()
    # a row added to the stored copy behind the library's back
    txns.limit(1).write.mode("append").parquet(stored_table(spark, root, first))
    with pytest.raises(VersionError, match=first):
        restore_version(spark, root, first)
    with pytest.raises(VersionError, match="no data version"):
        restore_version(spark, root, "unknown")


def test_prepared_tables_are_written_once_per_data_and_seed(spark, txns, tmp_path):
    root = str(tmp_path)
    table, written = TR.prepared_table(spark, txns, root, "a")
    assert written and table.exceptAll(TR.prepare(spark, txns, None)).count() == 0
    assert [TR.prepared_table(spark, txns, root, digest, seed)[1] for digest, seed in (("a", 7), ("b", 7), ("a", 8), ("a", 8))] == [False, True, True, False]


@pytest.fixture
def own_workspace(spark, sf0001, monkeypatch):
    """A workspace that no other test has written to."""
    name = f"test_{TR.new_run_id()}"
    monkeypatch.setattr(TR, "dataset_path", lambda spark, base, *parts, path=TR.dataset_path: path(spark, f"{base}/{name}", *parts))
    assert dataset_key(sf0001) != dataset_key(f"{sf0001}/{name}")
    return TR.Workspace(spark, sf0001)


def test_later_jobs_with_several_fits_write_no_copy(spark, sf0001, own_workspace):
    TR.tree_feature_importance(spark, sf0001).count()
    before = _files(spark, own_workspace.prepared)
    TR.family_holdout_ranking(spark, sf0001).count()
    assert before and _files(spark, own_workspace.prepared) == before


def _files(spark, root: str) -> set[str]:
    return {row.path for row in spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root).select("path").collect()}


def test_a_run_is_repeated_from_its_record(spark, txns, own_workspace):
    ws, old = own_workspace, txns.where("Time < 120000")
    digest = keep_version(old, ws.data_versions)
    prepared = TR.prepare(spark, old, None, seed=8)
    _, first = TR.train_and_evaluate(spark, prepared, "dt", ws, TR.RunInput(old, ws.fingerprints), seed=8, maxDepth=2)
    keep_version(txns, ws.data_versions)
    again = TR.repeat_run(spark, ws, first["run_id"])
    assert {**again, "run_id": 0} == {**first, "run_id": 0}
    runs = {r.run_id: r for r in spark.read.parquet(ws.ledger).where("status = 'finished'").collect()}
    a, b = runs[first["run_id"]], runs[again["run_id"]]
    assert a.data_digest == b.data_digest == digest and a.params == b.params and a.params["maxDepth"] == "2"
    assert a.model_path != b.model_path
    days = spark.read.parquet(ws.fingerprints).groupBy("run_id").agg(F.sum("n_rows").alias("n")).collect()
    assert {r.run_id: r.n for r in days} == {first["run_id"]: old.count(), again["run_id"]: old.count()}


def test_the_digest_of_all_rows_follows_from_the_days(spark, txns, tmp_path):
    for rows in (txns, txns.where("false")):
        assert TR.RunInput(rows, str(tmp_path / "f")).digest == fingerprint(rows).first().digest
