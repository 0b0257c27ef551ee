"""Versioned Parquet tables: every write adds a complete new version; readers take the newest.

A table that a job both reads and replaces (a ledger that is upserted) cannot
be overwritten in place while it is being read. Each write therefore goes to
``<root>/version=<n>`` and becomes visible only once Spark has committed it
(the ``_SUCCESS`` marker); older versions are left as they are, so a reader
never sees a half-written table and an interrupted write changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed."""
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            try:
                v = int(name.split("=", 1)[1])
            except ValueError:
                continue
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(v)
    return sorted(out)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when the table has none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/version={versions[-1]}")


def write_new_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> int:
    """Writes ``df`` as the next version and returns its number."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    fs, p = _fs_and_path(spark, root)
    nxt = (versions[-1] + 1) if versions else 0
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("version="):
                try:
                    nxt = max(nxt, int(name.split("=", 1)[1]) + 1)
                except ValueError:
                    pass
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/version={nxt}")
    return nxt


def upsert(df: DataFrame, root: str, key: list[str]) -> DataFrame:
    """Merges ``df`` into the table by ``key``: its rows replace older rows with the same key.

    Returns the merged table as written. Merging the same rows again gives the
    same rows, so a rerun adds none.
    """
    spark = df.sparkSession
    current = read_latest(spark, root)
    merged = df if current is None else (
        current.select(*df.columns).join(df.select(*key), key, "left_anti").unionByName(df))
    v = write_new_version(merged, root)
    return spark.read.parquet(f"{root.rstrip('/')}/version={v}")


def published_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each micro-batch that was written completely, by batch id."""
    fs, p = _fs_and_path(spark, f"{root.rstrip('/')}/_published")
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    found = (name.split(".") for name in names if not name.startswith((".", "_")))
    return {int(batch): f"{root.rstrip('/')}/batch_id={batch}/attempt={attempt}" for batch, attempt in found}


def stored_table(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the table stored under ``name``, or None when none was written completely."""
    fs, p = _fs_and_path(spark, f"{root.rstrip('/')}/{name}/_published")
    attempts = sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []
    return f"{root.rstrip('/')}/{name}/attempt={attempts[0]}" if attempts else None


def store_once(df: DataFrame, root: str, name: str) -> bool:
    """Writes the table under ``name`` unless it is there; tells whether it wrote one.

    The name stands for the content, such as a digest, so a stored table never
    changes. It is found once it is complete; of two writers at the same time
    both may write, and readers take either's equal copy.
    """
    spark = df.sparkSession
    if stored_table(spark, root, name):
        return False
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{root.rstrip('/')}/{name}/attempt={attempt}")
    fs, marker = _fs_and_path(spark, f"{root.rstrip('/')}/{name}/_published/{attempt}")
    fs.mkdirs(marker.getParent())
    fs.createNewFile(marker)
    return True


def publish_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes a micro-batch once, however often it is replayed.

    Every attempt has a folder of its own. It counts from the moment an empty
    file named after it exists, which the file system makes in one step, so
    files of an attempt that stopped before are never read.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    if batch_id in published_batches(spark, root):
        return
    attempt = uuid.uuid4().hex
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
    fs, marker = _fs_and_path(spark, f"{root}/_published/{batch_id}.{attempt}")
    fs.mkdirs(marker.getParent())
    fs.createNewFile(marker)


def read_batches(spark: SparkSession, root: str, batch_ids: list[int] | None = None) -> DataFrame:
    """The rows of the published batches (or the given ones of them), with their ``batch_id``."""
    folders = published_batches(spark, root)
    paths = [path for batch, path in folders.items() if batch_ids is None or batch in batch_ids]
    return spark.read.option("basePath", root).parquet(*paths).drop("attempt")
