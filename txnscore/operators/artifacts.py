"""Saved model folders as data: manifests, reconciliation with the ledger, metadata, diffs.

The input is a binary-file listing (path, modified_at, length, content), as
``spark.read.format("binaryFile")`` returns it. A file's folder is the first
two '/'-separated segments of its path; ``rel`` is the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.operators.joins import join_small

SUCCESS_MARKER = "metadata/_SUCCESS"
METADATA_PART = "metadata/part-00000"


def folder_of(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.concat_ws("/", F.slice(F.split(p, "/"), 1, 2))


def with_folder(files: DataFrame) -> DataFrame:
    """Adds ``folder`` and ``rel`` (path after folder and '/')."""
    f = folder_of("path")
    return (files.withColumn("folder", f)
            .withColumn("rel", F.expr("substring(path, length(folder) + 2)")))


def path_prefixes(path: str | Column = "path") -> Column:
    """Every proper '/'-prefix of a path (e.g. a/b/c -> [a, a/b]); bounded by the path depth."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda k: F.concat_ws("/", F.slice(parts, 1, k)))


def files_under(files: DataFrame, folders: DataFrame, folder_col: str = "model_path") -> DataFrame:
    """Files whose path starts with ``<folder>/``, as an equi-join on the paths' prefixes.

    Each file is expanded to its few path prefixes, so matching a folder is an
    equi-join rather than a comparison of every file with every folder.
    """
    expanded = files.select("*", F.explode(path_prefixes("path")).alias("_prefix"))
    f = folders.withColumnRenamed(folder_col, "_prefix")
    # a short prefix such as "models" is shared by every file: broadcasting the
    # (size-checked) folder list keeps that hot key out of a shuffle
    j = join_small(expanded, f, ["_prefix"])
    return (j.withColumn(folder_col, F.col("_prefix"))
            .withColumn("rel", F.expr("substring(path, length(_prefix) + 2)"))
            .drop("_prefix"))


def manifest(files: DataFrame) -> DataFrame:
    """Per folder: file count, bytes, latest modification and a content digest.

    digest = md5 over the folder's files, in byte order of rel, of
    ``rel:md5(content)\\n``, followed by '.dir'. File contents are hashed in
    parallel; only the (rel, hash) lines of one folder meet in one task.
    """
    f = with_folder(files).select("folder", "rel", "length", "modified_at",
                                  F.md5("content").alias("h"))
    line = F.concat(F.col("rel"), F.lit(":"), F.col("h"), F.lit("\n"))
    g = f.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes"),
        F.max("modified_at").alias("latest_modified"),
        F.sort_array(F.collect_list(F.struct(F.col("rel").cast("binary").alias("k"), line.alias("v")))).alias("_l"))
    digest = F.concat(F.md5(F.array_join(F.col("_l.v"), "")), F.lit(".dir"))
    return g.select("folder", "n_files", "n_bytes", "latest_modified", digest.alias("digest"))


def metadata_catalog(files: DataFrame) -> DataFrame:
    """The top-level metadata record of each model folder: class, uid, engine version, save time, params."""
    f = with_folder(files).where(F.col("rel") == METADATA_PART)
    text = F.col("content").cast("string")
    obj = F.when(F.get_json_object(text, "$").startswith("{"), text)
    keys = F.json_object_keys(F.get_json_object(obj, "$.paramMap"))
    ts = F.get_json_object(obj, "$.timestamp")
    return f.select(
        "folder",
        F.get_json_object(obj, "$.class").alias("model_class"),
        F.get_json_object(obj, "$.uid").alias("uid"),
        F.get_json_object(obj, "$.sparkVersion").alias("spark_version"),
        F.when(ts.rlike(r"^-?[0-9]+$"), F.timestamp_millis(ts.cast("long"))).alias("saved_at"),
        F.when(keys.isNotNull(), F.size(keys)).cast("int").alias("n_params"))


def reconcile(files: DataFrame, current: DataFrame, named: DataFrame) -> DataFrame:
    """Folders of the listing and of the ledger, matched: ok, incomplete, missing or orphan.

    ``current`` is one row per run with its current status; ``named`` has a
    (run_id, model_path) row per ledger record naming a folder.
    """
    wf = with_folder(files)
    per_folder = wf.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max((F.col("rel") == SUCCESS_MARKER).cast("int")).alias("_ok"))
    owners = (named.where(F.col("model_path").isNotNull())
              .groupBy(F.col("model_path").alias("folder")).agg(F.max("run_id").alias("run_id")))
    j = per_folder.join(owners, "folder", "full_outer")
    j = j.join(current.select("run_id", F.col("status").alias("run_status")), "run_id", "left")
    n = F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint")
    state = (F.when(F.col("run_id").isNull(), F.lit("orphan"))
             .when(n == 0, F.lit("missing"))
             .when(F.coalesce(F.col("_ok"), F.lit(0)) == 0, F.lit("incomplete"))
             .otherwise(F.lit("ok")))
    return j.select("folder", "run_id", "run_status", n.alias("n_files"), state.alias("state"))


def folder_diff(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """File-by-file comparison of two folder listings (keys + rel + content): added, removed, changed, same.

    Each file is reduced to its length and MD5 before the join, so only a few
    bytes per file are shuffled, not the file contents.
    """
    def digest(c):
        return F.concat_ws(":", F.length(c).cast("string"), F.md5(c))
    o = old.select(*keys, "rel", digest(F.col("content")).alias("_old"))
    n = new.select(*keys, "rel", digest(F.col("content")).alias("_new"))
    j = o.join(n, [*keys, "rel"], "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.col("_old") != F.col("_new"), F.lit("changed"))
              .otherwise(F.lit("same")))
    return j.select(*keys, "rel", change.alias("change"))
