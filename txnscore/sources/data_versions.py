"""Versions of a table, each stored once and found again by the digest of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.versions import fingerprint
from txnscore.sources.versioned import store_once, stored_table


class VersionError(RuntimeError):
    pass


def keep_version(df: DataFrame, root: str) -> str:
    """Stores the table's present rows unless they are stored already, and returns their digest.

    Versions are complete copies in folders of their own, so newer data leaves them as they are.
    """
    digest = fingerprint(df).first()["digest"]
    store_once(df, root, digest)
    return digest


def restore_version(spark: SparkSession, root: str, digest: str) -> DataFrame:
    """The rows stored under the digest; refused when they are missing or no longer have it."""
    path = stored_table(spark, root, digest)
    if path is None:
        raise VersionError(f"no data version {digest} under {root}")
    rows = spark.read.parquet(path)
    found = fingerprint(rows).first()["digest"]
    if found != digest:
        raise VersionError(f"the rows in {path} have digest {found} instead of {digest}")
    return rows
