"""Operators on small rows built here, with odd cases, against brute-force answers."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from txnscore.functions.columns import FEATURES, all_finite, is_finite
from txnscore.operators import profile as PF
from txnscore.operators.artifacts import manifest, metadata_catalog
from txnscore.operators.joins import join_small
from txnscore.operators.profile import approx_distinct_by, feature_correlation_matrix
from txnscore.operators.quality import classify_rows
from txnscore.sources import csv_feed as C


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, txn_id bigint, probability double, Class int")


def _brute_auc(rows):
    pos = [p for _, _, p, c in rows if c == 1 and p is not None]
    neg = [p for _, _, p, c in rows if c == 0 and p is not None]
    if not pos or not neg:
        return None
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    tid = 0
    # run 1 holds most rows (a hot group); probabilities come from a small set so ties are common
    for run, n in [(1, 400), (2, 60), (3, 30)]:
        for _ in range(n):
            tid += 1
            p = rnd.choice([0.0, 0.05, 0.1, 0.1, 0.35, 0.5, 0.5, 0.9, 1.0, None])
            c = 1 if rnd.random() < (0.1 + 0.6 * (p or 0)) else 0
            rows.append((run, tid, p, c))
    rows.append((4, 10**6, 0.3, 0))  # a run without frauds
    return rows


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=2, max_size=2))
def test_bucket_is_order_preserving(spark_session_values):
    a, b = sorted(spark_session_values)
    assert _bucket_py(a) <= _bucket_py(b)


def _bucket_py(p: float, bits: int = 12) -> float:
    if p == 0:
        return -2000.0
    e = math.floor(math.log2(p))
    m = min(max(math.floor((p / 2.0 ** e - 1.0) * 2 ** bits), 0), 2 ** bits - 1)
    return e + m / 2 ** bits


def test_unusable_reason_order(spark):
    base = {c: 1.0 for c in FEATURES}
    odd = [
        dict(base, txn_id=1, Class=None, V1=float("nan")),
        dict(base, txn_id=2, Class=2),
        dict(base, txn_id=3, Class=1, V3=None, V1=float("nan")),
        dict(base, txn_id=4, Class=0, V9=float("inf"), V20=float("nan")),
        dict(base, txn_id=5, Class=0, Amount=float("-inf")),
        dict(base, txn_id=6, Class=1),
    ]
    schema = "txn_id bigint, " + ", ".join(f"{c} double" for c in FEATURES) + ", Class int"
    df = spark.createDataFrame([tuple(r[c] if c in r else None for c in ["txn_id", *FEATURES, "Class"])
                                for r in odd], schema)
    got = {r.txn_id: (r.reason, r.bad_column) for r in classify_rows(df).collect()}
    assert got == {1: ("no_label", None), 2: ("bad_label", None), 3: ("null_feature", "V3"),
                   4: ("nan_feature", "V20"), 5: ("infinite_feature", "Amount"), 6: (None, None)}


def test_csv_lines_odd_cases(spark):
    # made-up export lines for the test: BOM, carriage returns, quoted names, and dirty fields
    names = ["Class", *FEATURES]
    header = "\ufeff" + ",".join(f'"{n}"' for n in names) + "\r"
    good = ",".join(["1"] + ["1.5"] * 29 + ["1.234500e+02"])
    lines = [
        ("a.csv", 1, header), ("a.csv", 2, good + "\r"), ("a.csv", 3, "   "), ("a.csv", 4, good),
        ("a.csv", 5, ",".join(names)), ("a.csv", 6, good + ",7"), ("a.csv", 7, good.replace("1.5", "n/a", 1)),
        ("a.csv", 8, "2" + good[1:]), ("a.csv", 9, "," + good[2:]),
        ("b.csv", 1, good), ("b.csv", 2, ""),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    cl = {(r.file_name, r.line_no): r for r in C.classify_lines(df).collect()}
    outcome = {k: (v.outcome, v.reason) for k, v in cl.items()}
    assert outcome == {
        ("a.csv", 1): ("header", None), ("a.csv", 2): ("accepted", None), ("a.csv", 3): ("blank", None),
        ("a.csv", 4): ("accepted", None), ("a.csv", 5): ("rejected", "repeated_header"),
        ("a.csv", 6): ("rejected", "field_count"), ("a.csv", 7): ("rejected", "bad_value"),
        ("a.csv", 8): ("rejected", "bad_class"), ("a.csv", 9): ("accepted", None),
        ("b.csv", 1): ("rejected", "no_header"), ("b.csv", 2): ("blank", None)}
    row = cl[("a.csv", 2)]
    assert row.Class == 1 and row.Time == 1.5 and row.Amount == 123.45
    assert cl[("a.csv", 9)].Class is None
    inv = {r.file_name: r for r in C.file_inventory(C.classify_lines(df)).collect()}
    assert inv["a.csv"].has_bom and inv["a.csv"].has_header and not inv["a.csv"].standard_order
    assert not inv["b.csv"].has_header and inv["b.csv"].n_rejected == 1


def test_metadata_catalog_odd_content(spark):
    # made-up model files for the test, one of them not JSON
    files = [
        ("models/a/metadata/part-00000", b'{"class":"x.Y","uid":"u1","sparkVersion":"4.1","timestamp":1000,'
                                         b'"paramMap":{"a":1,"b":"c"}}'),
        ("models/b/metadata/part-00000", b"not json"),
        ("models/c/metadata/part-00000", b'{"uid":"u3"}'),
        ("models/c/data/part-1", b"\x00\x01"),
    ]
    df = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files],
                               "path string, modified_at timestamp, length bigint, content binary")
    got = {r.folder: r for r in metadata_catalog(df).collect()}
    assert set(got) == {"models/a", "models/b", "models/c"}
    assert got["models/a"].n_params == 2 and got["models/a"].model_class == "x.Y"
    assert got["models/a"].saved_at.timestamp() == 1.0
    assert got["models/b"].uid is None and got["models/b"].n_params is None
    assert got["models/c"].uid == "u3" and got["models/c"].model_class is None
    m = {r.folder: r for r in manifest(df).collect()}
    assert m["models/c"].n_files == 2 and m["models/c"].digest.endswith(".dir")


def test_approx_distinct_exact_when_small(spark):
    rows = [(1, i % 57) for i in range(2000)] + [(2, None)] * 5 + [(3, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "d int, m bigint")
    got = {r.d: r.approx_count for r in approx_distinct_by(df, ["d"], "m").collect()}
    assert got[1] == 57 and got[2] == 0
    assert abs(got[3] - 5000) <= 250


def test_correlation_zero_variance(spark):
    rows = []
    for i in range(20):
        r = {c: float((i * (j + 3)) % 7) for j, c in enumerate(FEATURES)}
        r["V5"] = 2.0
        rows.append((i, *[r[c] for c in FEATURES], i % 2))
    schema = "txn_id bigint, " + ", ".join(f"{c} double" for c in FEATURES) + ", Class int"
    out = {(r.feature_a, r.feature_b): r.correlation
           for r in feature_correlation_matrix(spark.createDataFrame(rows, schema)).collect()}
    assert len(out) == 900
    assert out[("V5", "V5")] is None and out[("V5", "V1")] is None and out[("V1", "V5")] is None
    assert math.isclose(out[("V1", "V1")], 1.0)
    assert math.isclose(out[("V1", "V2")], out[("V2", "V1")])


def test_rename_label_refuses_missing_column(spark):
    import pytest
    from txnscore.operators.prepare import rename_label
    df = spark.createDataFrame([(1.0, 1)], "x double, Class int")
    assert rename_label(df).columns == ["x", "label"]
    with pytest.raises(ValueError):
        rename_label(df.drop("Class"))


def test_feature_pipeline_fits_on_one_table_applies_to_another(spark):
    from txnscore.operators.prepare import feature_pipeline
    a = spark.createDataFrame([(1.0, 2.0)], "p double, q double")
    b = spark.createDataFrame([(3.0, 4.0), (5.0, 6.0)], "p double, q double")
    out = feature_pipeline(a, b, ["q", "p"]).collect()
    assert [list(r.features) for r in out] == [[4.0, 3.0], [6.0, 5.0]]


def test_compare_fingerprints_statuses(spark):
    from txnscore.operators.versions import compare_fingerprints, fingerprint
    old = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "g int, v string")
    new = spark.createDataFrame([(1, "b"), (1, "a"), (2, "x"), (4, "e")], "g int, v string")
    got = {r.g: r.status for r in compare_fingerprints(fingerprint(old, ["g"]), fingerprint(new, ["g"]), ["g"])
           .collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "removed", 4: "added"}


def test_declared_csv_read_checks_header_names(spark, tmp_path):
    import pytest
    from pyspark.sql import types as T
    from txnscore.sources.csv_feed import read_csv_files
    # made-up CSV files for the test: one in declared order, one with two columns swapped
    names = ["a", "b", "Class"]
    good = tmp_path / "good.csv"
    good.write_text("a,b,Class\n1.5,2,0\n")
    bad = tmp_path / "bad.csv"
    bad.write_text("b,a,Class\n1.5,2,0\n")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType()),
                           T.StructField("Class", T.IntegerType())])
    assert read_csv_files(spark, str(good), schema, names).collect()[0].a == 1.5
    with pytest.raises(Exception):
        read_csv_files(spark, str(bad), schema, names).collect()
    inferred = read_csv_files(spark, str(good), None, names)
    assert dict(inferred.dtypes) == {"a": "double", "b": "int", "Class": "int"}


def test_correlation_with_one_varying_feature(spark):
    rows = [(i, *[float(i) if c == "V1" else 3.0 for c in FEATURES], i % 2) for i in range(10)]
    schema = "txn_id bigint, " + ", ".join(f"{c} double" for c in FEATURES) + ", Class int"
    out = {(r.feature_a, r.feature_b): r.correlation
           for r in feature_correlation_matrix(spark.createDataFrame(rows, schema)).collect()}
    assert out[("V1", "V1")] == 1.0
    assert all(v is None for k, v in out.items() if k != ("V1", "V1"))


def test_thin_data_gives_nulls_not_errors(spark):
    features = ["V1", "V2"]
    schema = "txn_id bigint, V1 double, V2 double, Class int"
    for rows in ([], [(1, 1.0, 2.0, 0)], [(1, 1.0, 2.0, 0), (2, 1.0, 3.0, 0)]):
        txns = spark.createDataFrame(rows, schema)
        assert {r.correlation for r in PF.feature_label_correlation(txns, features).collect()} == {None}
        matrix = {(r.feature_a, r.feature_b): r.correlation for r in PF.feature_correlation_matrix(txns, features).collect()}
        assert matrix[("V1", "V2")] is None and len(matrix) == 4
        assert {r.n_rows for r in PF.feature_profile(txns, features).collect()} == {len(rows)}


def test_small_join_is_the_same_with_and_without_broadcast(spark):
    big = spark.range(1000).selectExpr("id % 10 k", "id")
    small = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k bigint, v string")
    results = []
    for limit in (10_000, 0):
        joined = join_small(big, small, ["k"], max_bytes=limit)
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()) == bool(limit)
        results.append(sorted(map(tuple, joined.collect())))
    assert results[0] == results[1] and len(results[0]) == 500


def test_all_finite_equals_is_finite_of_every_column(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), -0.0, 0.0, 1.7e308, -1.7e308, 5e-324]
    rows = spark.createDataFrame([(a, b) for a in values for b in values], "a double, b double")
    got = rows.select(all_finite(["a", "b"]).alias("all"), (is_finite("a") & is_finite("b")).alias("each")).collect()
    assert [r["all"] for r in got] == [r["each"] for r in got] and sum(r["all"] for r in got) == 25
