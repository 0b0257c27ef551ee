"""Jobs over the raw CSV export lines (``feed_lines``): typed ingest, quarantine, types, inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.sources import csv_feed as C
from txnscore.sources.tables import read_table
from txnscore.sources.versioned import write_new_version
from txnscore.sources.workspace import dataset_path


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def ingest_lines(lines: DataFrame, target: str) -> str:
    """Parses lines with the declared schema and writes accepted rows and rejected lines in one pass.

    The output is one new version of a table partitioned by ``outcome``:
    ``outcome=accepted`` holds the typed rows, ``outcome=rejected`` the
    quarantined lines with their reason. Returns the version's folder.
    """
    classified = C.classify_lines(lines).where(F.col("outcome").isin("accepted", "rejected"))
    out = classified.select("file_name", "line_no", "outcome", "reason", "line", *C.DECLARED_SCHEMA.fieldNames())
    v = write_new_version(out, target, partition_by=["outcome"])
    return f"{target.rstrip('/')}/version={v}"


def csv_ingest_declared(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every accepted line, bound by header name; bad lines go to the quarantine table."""
    folder = ingest_lines(_lines(spark, base_dir), out_dir or dataset_path(spark, base_dir, "feed", "ingested"))
    return C.typed_rows(spark.read.parquet(folder))


def csv_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that cannot become a typed row, with the first reason and its original text."""
    return C.rejected_lines(C.classify_lines(_lines(spark, base_dir)))


def csv_inferred_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type header-based inference assigns to each column of each export file."""
    return C.inferred_types(_lines(spark, base_dir))


def feed_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: header layout and blank, accepted and rejected line counts."""
    return C.file_inventory(C.classify_lines(_lines(spark, base_dir)))


def csv_ingest_inferred(spark: SparkSession, csv_dir: str) -> DataFrame:
    """All export files of a folder with inferred types, narrowed to the 31 named columns.

    Fields bind by the names in each file's own header, so files with another
    column order mix freely.
    """
    return C.read_csv_files(spark, csv_dir)
