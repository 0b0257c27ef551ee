"""Stored quantile summaries: ranks within their error, and later days without a second read."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from txnscore.functions.columns import utc_date
from txnscore.operators import quantile_summaries as QS
from txnscore.plans import transactions as TX


def assert_ranks(rows, values_of) -> None:
    for r in rows:
        values = values_of(r)
        assert r.n == len(values) and (r.value is None) == (not values), r
        if values:
            want, low, high = math.ceil(round(r.q * r.n, 6)), bisect_left(values, r.value) + 1, bisect_right(values, r.value)
            assert low <= high and max(low - want, want - high, 0) <= 0.001 * r.n, (r, low, high, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quantiles_of_days_and_all_so_far(spark, request, which, tmp_path):
    base, target = request.getfixturevalue(which), str(tmp_path / "kept")
    txns = spark.read.parquet(f"{base}/card_txns.parquet").withColumn("day", utc_date("loaded_at"))
    stored = txns.collect()
    days = sorted({r.day for r in stored})

    def values(r):
        return sorted(s[r.feature] for s in stored if (s.day == r.load_date or (r.span == "to_date" and s.day < r.load_date))
                      and s[r.feature] is not None and math.isfinite(s[r.feature]))

    rows = TX.feature_quantiles_by_load_date(spark, base, target).where(F.col("feature").isin("Time", "V1", "Amount")).collect()
    assert len(rows) == len(days) * 2 * 3 * 5
    assert_ranks(rows, values)
    before = {r.load_date: bytes(r.sketch) for r in spark.read.parquet(target).where("feature = 'V1'").collect()}
    TX.keep_summaries(txns.where(F.col("day") == days[-1]).limit(3).drop("day"), target)  # the last day again, with other rows
    after = {r.load_date: bytes(r.sketch) for r in spark.read.parquet(target).where("feature = 'V1'").collect()}
    assert after.keys() == before.keys() and [d for d in days if after[d] != before[d]] == days[-1:]


def test_large_groups_stay_within_the_error(spark):
    n = 600_000
    rows = spark.range(0, n, 1, 9).select(F.date_add(F.lit(date(2026, 3, 2)), (F.col("id") % 2).cast("int")).alias("day"),
                                          F.pow((F.col("id") * 7919 % n) / n, 3).alias("x"), F.least(F.col("id") % 7, F.lit(2)).cast("double").alias("ties"), F.lit(None).cast("double").alias("none"))
    kept = QS.summaries(rows, F.col("day"), "day", ["x", "ties", "none"])
    found = QS.quantiles_to_date(kept, "day").where("span = 'to_date' AND day = '2026-03-03'").collect()
    every = {"x": sorted((i / n) ** 3 for i in range(n)), "ties": sorted(float(min(i % 7, 2)) for i in range(n)), "none": []}
    assert len(found) == 15
    assert_ranks(found, lambda r: every[r.feature])
