"""Transaction jobs against reference SQL, plus laws for the jobs without a fixed output."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from txnscore.plans import transactions as TX
from txnscore.plans import transactions_sql as SQL

CASES = [
    (TX.project_card_columns, SQL.PROJECT_CARD_COLUMNS),
    (TX.feature_column_order, SQL.FEATURE_COLUMN_ORDER),
    (TX.labeled_feature_vectors, SQL.LABELED_FEATURE_VECTORS),
    (TX.hash_train_test_split, SQL.HASH_TRAIN_TEST_SPLIT),
    (TX.split_class_counts, SQL.SPLIT_CLASS_COUNTS),
    (TX.preview_rows, SQL.PREVIEW_ROWS),
    (TX.feature_profile, SQL.FEATURE_PROFILE),
    (TX.class_balance, SQL.CLASS_BALANCE),
    (TX.amount_by_class, SQL.AMOUNT_BY_CLASS),
    (TX.feature_label_correlation, SQL.FEATURE_LABEL_CORRELATION),
    (TX.feature_correlation_matrix, SQL.FEATURE_CORRELATION_MATRIX),
    (TX.class_conditional_feature_stats, SQL.CLASS_CONDITIONAL_FEATURE_STATS),
    (TX.hourly_fraud_rate, SQL.HOURLY_FRAUD_RATE),
    (TX.merchant_fraud_rates, SQL.MERCHANT_FRAUD_RATES),
    (TX.txn_load_quality_by_day, SQL.TXN_LOAD_QUALITY_BY_DAY),
    (TX.repeated_txn_report, SQL.REPEATED_TXN_REPORT),
    (TX.late_arrival_by_hour, SQL.LATE_ARRIVAL_BY_HOUR),
    (TX.input_changes, SQL.INPUT_CHANGES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quarantine_matches_sql(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    out = TX.unusable_txn_quarantine(spark, base, str(tmp_path / "screened"))
    assert_matches(out, base, SQL.UNUSABLE_TXN_QUARANTINE)
    usable = spark.read.parquet(str(tmp_path / "screened" / "version=0")).where(F.col("status") == "usable")
    total = spark.read.parquet(f"{base}/card_txns.parquet").count()
    assert usable.count() + out.count() == total


def test_snapshot_rerun_replaces_only_its_dates(spark, odd_dir, tmp_path):
    target = str(tmp_path / "snap")
    first = TX.curated_txn_snapshot(spark, odd_dir, target)
    assert_matches(first, odd_dir, SQL.CURATED_TXN_SNAPSHOT)
    rows = first.collect()
    dates = sorted({r.load_date for r in rows})
    one = spark.read.parquet(f"{odd_dir}/card_txns.parquet")
    from txnscore.functions.columns import CARD_COLUMNS, utc_date
    day = one.select("txn_id", utc_date("loaded_at").alias("load_date"), *CARD_COLUMNS) \
             .where(F.col("load_date") == F.lit(dates[0]))
    TX.write_snapshot(day, target)
    again = spark.read.parquet(target).select(*first.columns)
    assert again.count() == len(rows)
    assert_matches(again, odd_dir, SQL.CURATED_TXN_SNAPSHOT)


def test_random_split_laws(spark, sf001):
    out = TX.random_split_membership(spark, sf001)
    n = spark.read.parquet(f"{sf001}/card_txns.parquet").count()
    rows = out.collect()
    assert len(rows) == n
    share = sum(r.part == "train" for r in rows) / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)
    got = sorted(r.txn_id for r in rows)
    want = sorted(r.txn_id for r in spark.read.parquet(f"{sf001}/card_txns.parquet").select("txn_id").collect())
    assert got == want


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    import numpy as np
    out = TX.feature_quantiles_approx(spark, odd_dir).collect()
    pdf = duck(odd_dir).sql("SELECT * FROM card_txns").fetchdf()
    by_feature = {}
    for r in out:
        by_feature.setdefault(r.feature, []).append(r)
    assert len(out) == 150
    for feat, rs in by_feature.items():
        vals = np.sort(pdf[feat].to_numpy(dtype=float))
        vals = vals[np.isfinite(vals)]
        n = len(vals)
        prev = -math.inf
        for r in sorted(rs, key=lambda r: r.q):
            assert r.n == n
            target = math.ceil(r.q * n)
            lo = np.searchsorted(vals, r.value, side="left") + 1
            hi = np.searchsorted(vals, r.value, side="right")
            assert lo <= hi, (feat, r.value)
            assert lo - 0.001 * n - 1e-9 <= target or hi + 0.001 * n + 1e-9 >= target
            assert max(lo - target, target - hi, 0) <= 0.001 * n + 1e-9, (feat, r.q, lo, hi, target)
            assert r.value >= prev
            prev = r.value


def test_approx_merchants_close(spark, odd_dir):
    out = {r.event_date: r for r in TX.approx_merchants_by_day(spark, odd_dir).collect()}
    sql = """
      SELECT CAST(TIMESTAMP '2026-03-02 00:00:00' + to_microseconds(CAST(round("Time" * 1000000) AS BIGINT)) AS DATE) d,
             count(*) n, count(DISTINCT merchant_id) m FROM card_txns GROUP BY 1"""
    exact = duck(odd_dir).sql(sql).fetchall()
    assert len(exact) == len(out)
    for d, n, m in exact:
        r = out[d]
        assert r.n_rows == n
        if m < 100:
            assert r.approx_merchants == m
        else:
            assert abs(r.approx_merchants - m) <= 0.05 * m


def test_fingerprint_laws(spark, odd_dir, tmp_path):
    from txnscore.operators.versions import fingerprint
    t = spark.read.parquet(f"{odd_dir}/card_txns.parquet")
    base = {r.load_date: r.digest for r in TX.dataset_fingerprint(spark, odd_dir, str(tmp_path / "fp")).collect()}
    from txnscore.functions.columns import utc_date
    shuffled = t.repartition(7, "merchant_id").sortWithinPartitions("V3")
    again = {r.load_date: r.digest for r in fingerprint(shuffled, utc_date("loaded_at"), by_name="load_date").collect()}
    assert again == base
    one = t.limit(1)
    copied = t.unionByName(one)
    changed = {r.load_date: r.digest for r in fingerprint(copied, utc_date("loaded_at"), by_name="load_date").collect()}
    assert sum(changed[d] != base[d] for d in base) == 1
    # NULL, NaN, zero and the empty string are different values
    rows = [(None,), (float("nan"),), (0.0,)]
    digests = {fingerprint(spark.createDataFrame([r], "x double")).collect()[0].digest for r in rows}
    assert len(digests) == 3
    s = {fingerprint(spark.createDataFrame([r], "x string")).collect()[0].digest for r in [(None,), ("",)]}
    assert len(s) == 2
    stored = spark.read.parquet(str(tmp_path / "fp"))
    assert {"load_date", "n_rows", "digest", "taken_at"} <= set(stored.columns)


def test_hash_split_ignores_partitioning(spark, sf001):
    from txnscore.functions.columns import hash_is_train
    t = spark.read.parquet(f"{sf001}/card_txns.parquet")
    a = {r.txn_id: r.s for r in t.select("txn_id", hash_is_train("txn_id").alias("s")).collect()}
    b = {r.txn_id: r.s for r in t.repartition(7).sortWithinPartitions("V2")
         .select("txn_id", hash_is_train("txn_id").alias("s")).collect()}
    assert a == b
    assert abs(sum(a.values()) / len(a) - 0.8) < 0.05
