"""Reading the stored Parquet tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table, ``<base_dir>/<name>.parquet``.

    Parquet keeps the scan vectorised and lets Catalyst push filters and
    column pruning into it; callers select only the columns they use.
    """
    return spark.read.parquet(table_path(base_dir, name))
