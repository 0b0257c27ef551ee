"""CSV export-line jobs against reference SQL, plus the ingest's written tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from txnscore.plans import feed as FD
from txnscore.plans import feed_sql as SQL
from txnscore.sources.csv_feed import read_csv_files

CASES = [
    (FD.csv_feed_quarantine, SQL.CSV_FEED_QUARANTINE),
    (FD.feed_file_inventory, SQL.FEED_FILE_INVENTORY),
    (FD.csv_inferred_types, SQL.CSV_INFERRED_TYPES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_declared_ingest(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    out = FD.csv_ingest_declared(spark, base, str(tmp_path / "ingest"))
    assert_matches(out, base, SQL.CSV_INGEST_DECLARED)
    q = spark.read.parquet(str(tmp_path / "ingest" / "version=0")).where(F.col("outcome") == "rejected")
    assert q.count() == FD.csv_feed_quarantine(spark, base).count()


def test_inventory_adds_up(spark, sf001):
    for r in FD.feed_file_inventory(spark, sf001).collect():
        assert r.n_lines == r.n_blank + r.n_accepted + r.n_rejected + (1 if r.has_header else 0)


def test_csv_files_bind_by_their_own_header(spark, tmp_path):
    # made-up CSV files: three column orders, with a byte-order mark and quotes, and one without a header
    (tmp_path / "a.csv").write_text("a,b,Class\n1.5,2,0\n,3,1\n")
    (tmp_path / "b.csv").write_text("\ufeff\"Class\",a,b\r\n\"1\",2.5,4\r\n")
    (tmp_path / "c.csv").write_text("b,Class,a\n5,0,3.5\n\n6,1\n")
    whole = read_csv_files(spark, str(tmp_path), None, ["a", "b", "Class"])
    assert whole.dtypes == [("a", "double"), ("b", "int"), ("Class", "int")]
    want = [(None, 3, 1), (None, 6, 1), (1.5, 2, 0), (2.5, 4, 1), (3.5, 5, 0)]
    assert sorted(map(tuple, whole.collect()), key=lambda r: (r[0] or 0, r[1])) == want
    (tmp_path / "d.csv").write_text("9,9,9\n")
    with pytest.warns(UserWarning, match="d.csv"):
        assert read_csv_files(spark, str(tmp_path), None, ["a", "b", "Class"]).count() == len(want)


def test_csv_files_with_other_columns(spark, tmp_path):
    # made-up CSV files: one with a column more, one with a column less
    names = ["a", "b", "c", "Class"]
    (tmp_path / "a.csv").write_text("a,note,b,c,Class\n1,x,2,3,0\n4,y,5,6,1\n")
    (tmp_path / "b.csv").write_text("Class,c,a\n1,7,8\nClass,c,a\n0,9,10\n")
    with pytest.warns(UserWarning, match=r"b.csv has no column b$"):
        got = read_csv_files(spark, str(tmp_path), None, names)
    assert sorted(map(tuple, got.collect())) == [(1, 2, 3, 0), (4, 5, 6, 1), (8, None, 7, 1), (10, None, 9, 0)]
