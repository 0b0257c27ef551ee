"""Content fingerprints of tables and change detection between recorded states.

A fingerprint identifies the multiset of rows in a group: each row's column
names, NULL flags and values are hashed twice with Spark's built-in xxHash64
(two salts, 128 bits together), and the hashes are summed in
``decimal(38,0)``. Sums, unlike XOR, do not cancel copied rows, and they do
not depend on row order or partitioning; the hashing runs in generated code
without building any text per row. The digest detects accidental change, not
tampering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.columns import count_if


def _value_parts(name: str, dtype: T.DataType) -> list[Column]:
    """Hash inputs of one value: its name, a NULL flag and the value (or a text form of it).

    Spark's hash functions skip NULL inputs, so the explicit flag keeps NULL
    apart from any value; doubles hash by their bits, so NaN, 0.0 and NULL all
    differ, and strings hash with their length, so '' differs from NULL.
    Maps and other nested values are hashed through their JSON text.
    """
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.MapType, T.ArrayType, T.StructType)):
        value = F.to_json(F.struct(c.alias("v")))
    elif isinstance(dtype, T.TimestampType):
        value = F.unix_micros(c)
    else:
        value = c
    return [F.lit(name), c.isNull(), value]


def row_hashes(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's named values (xxHash64 with two salts)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else list(fields)
    parts = [p for c in cols for p in _value_parts(c, fields[c])]
    return F.xxhash64(F.lit("fingerprint-a"), *parts), F.xxhash64(F.lit("fingerprint-b"), *parts)


def _pieces(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[Column, Column]:
    h1, h2 = row_hashes(df, columns)
    return h1.cast("decimal(38,0)"), h2.cast("decimal(38,0)")


def _digest(n: Column, s1: Column, s2: Column) -> Column:
    return F.md5(F.concat_ws(":", n.cast("string"), s1.cast("string"), s2.cast("string")))


def fingerprint(df: DataFrame, by: Sequence[str] | Column | None = None,
                columns: Sequence[str] | None = None, by_name: str | None = None) -> DataFrame:
    """Per group (or for the whole table): n_rows and a content digest of the rows' multiset."""
    p1, p2 = _pieces(df, columns)
    hashed = df.select("*", p1.alias("_p1"), p2.alias("_p2"))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum("_p1").alias("_s1"), F.sum("_p2").alias("_s2")]
    if by is None:
        g = hashed.agg(*aggs)
        keys: list = []
    elif isinstance(by, Column):
        g = hashed.groupBy(by.alias(by_name or "group")).agg(*aggs)
        keys = [by_name or "group"]
    else:
        g = hashed.groupBy(*by).agg(*aggs)
        keys = list(by)
    return g.select(*keys, "n_rows", _digest(F.col("n_rows"), F.col("_s1"), F.col("_s2")).alias("digest"))


def total_digest() -> Column:
    """Aggregates the ``fingerprint_parts`` of a table's groups to the digest of all its rows."""
    return _digest(F.coalesce(F.sum("n_rows"), F.lit(0)), F.sum("sum_a"), F.sum("sum_b"))


def fingerprint_parts(df: DataFrame, by: Column, by_name: str) -> DataFrame:
    """``fingerprint`` per group with the sums behind it, from which ``total_digest`` tells that of the whole table."""
    p1, p2 = _pieces(df)
    sums = (df.select(by.alias(by_name), p1.alias("_p1"), p2.alias("_p2")).groupBy(by_name)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_p1").alias("sum_a"), F.sum("_p2").alias("sum_b")))
    return sums.withColumn("digest", _digest(F.col("n_rows"), F.col("sum_a"), F.col("sum_b")))


def store_fingerprints(days: DataFrame, path: str, run_id: int | None = None) -> None:
    """Appends fingerprints per load date, with the time and the run that read the data."""
    (days.withColumn("table", F.lit("card_txns")).withColumn("taken_at", F.current_timestamp())
     .withColumn("run_id", F.lit(run_id).cast("bigint")).write.mode("append").parquet(path))


def state_changes(df: DataFrame, by: Column, by_name: str, in_recorded: Column,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Per group, compares an earlier recorded state (rows where ``in_recorded``) with the current one.

    Both fingerprints come from one aggregation pass. status: added (only
    current has rows), removed (only recorded), changed (row multisets
    differ), unchanged.
    """
    p1, p2 = _pieces(df, columns)
    rec = F.coalesce(in_recorded, F.lit(False))
    zero = F.lit(0).cast("decimal(38,0)")
    g = (df.select(by.alias(by_name), rec.alias("_rec"), p1.alias("_p1"), p2.alias("_p2"))
         .groupBy(by_name)
         .agg(count_if(F.col("_rec")).alias("n_recorded"), F.count(F.lit(1)).alias("n_current"),
              F.sum(F.when(F.col("_rec"), F.col("_p1")).otherwise(zero)).alias("_r1"),
              F.sum(F.when(F.col("_rec"), F.col("_p2")).otherwise(zero)).alias("_r2"),
              F.sum("_p1").alias("_c1"), F.sum("_p2").alias("_c2")))
    return g.select(by_name, "n_recorded", "n_current",
                    _digest(F.col("n_recorded"), F.col("_r1"), F.col("_r2")).alias("recorded_digest"),
                    _digest(F.col("n_current"), F.col("_c1"), F.col("_c2")).alias("current_digest"))


def compare_fingerprints(recorded: DataFrame, current: DataFrame, by: Sequence[str]) -> DataFrame:
    """Full outer join of two fingerprint tables: added, removed, changed or unchanged per group."""
    r = recorded.select(*by, F.col("n_rows").alias("n_recorded"), F.col("digest").alias("recorded_digest"))
    c = current.select(*by, F.col("n_rows").alias("n_current"), F.col("digest").alias("current_digest"))
    j = r.join(c, list(by), "full_outer").fillna(0, subset=["n_recorded", "n_current"])
    return j.withColumn("status", change_status())


def change_status() -> Column:
    nr, nc = F.col("n_recorded"), F.col("n_current")
    return (F.when((nr == 0) & (nc > 0), F.lit("added"))
            .when((nc == 0) & (nr > 0), F.lit("removed"))
            .when(F.col("recorded_digest") != F.col("current_digest"), F.lit("changed"))
            .otherwise(F.lit("unchanged")))
