"""Versioned tables: readers see only complete versions; writers never reuse a version folder."""

from __future__ import annotations

import os

from txnscore.sources.versioned import committed_versions, read_latest, upsert, write_new_version


def test_incomplete_versions_are_skipped(spark, tmp_path):
    root = str(tmp_path / "t")
    assert read_latest(spark, root) is None
    v0 = write_new_version(spark.createDataFrame([(1, "a")], "k int, v string"), root)
    # an interrupted write: a version folder without Spark's commit marker
    os.makedirs(os.path.join(root, "version=1"))
    assert committed_versions(spark, root) == [v0]
    assert [tuple(r) for r in read_latest(spark, root).collect()] == [(1, "a")]
    v2 = write_new_version(spark.createDataFrame([(2, "b")], "k int, v string"), root)
    assert v2 == 2 and committed_versions(spark, root) == [0, 2]


def test_upsert_replaces_by_key_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "u")
    upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), root, ["k"])
    upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), root, ["k"])
    again = upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), root, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(tuple(r) for r in read_latest(spark, root).collect()) == [(1, "a"), (2, "c"), (3, "d")]
