"""Structured Streaming jobs over landing folders.

Every job reads a file-source stream and keeps its progress in a checkpoint
folder, so it can be stopped at any point and restarted with the same
checkpoint: files already committed are not read again, and files not yet
committed are read on restart.

Sinks written with ``foreachBatch`` are idempotent per micro-batch: every
attempt at a batch writes a folder of its own below ``batch_id=<n>`` and
publishes it when it is complete. A batch that is replayed after a failure finds
the published attempt and is skipped, and unpublished ones are never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.columns import FEATURES, LABEL, count_if, event_hour, is_finite, is_usable
from txnscore.operators import models as M
from txnscore.sources import csv_feed as C
from txnscore.sources.versioned import publish_batch, published_batches, read_batches

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType())])


def _batch_writer(out_dir: str, build: Callable[[DataFrame], DataFrame],
                  partition_by: list[str] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(build(batch), out_dir, batch_id, partition_by)
    return write


def _run(query_builder, checkpoint_dir: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    elif timeout_s is not None:
        q.awaitTermination(timeout_s)
        q.stop()
    return q


def ingest_feed_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1) -> None:
    """Parses export files as they arrive, exactly as the batch ingest does, one micro-batch per few files.

    Each landed Parquet file holds one whole export file's lines, so every
    micro-batch sees whole files and its header lines. Accepted rows and
    rejected lines go to ``outcome=accepted`` / ``outcome=rejected`` under the
    batch's folder.
    """
    stream = (spark.readStream.schema(FEED_LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def build(batch: DataFrame) -> DataFrame:
        classified = C.classify_lines(batch).where(F.col("outcome").isin("accepted", "rejected"))
        return classified.select("file_name", "line_no", "outcome", "reason", "line",
                                 *C.DECLARED_SCHEMA.fieldNames())

    _run(stream.writeStream.foreachBatch(_batch_writer(out_dir, build, ["outcome"])), checkpoint_dir)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted-row table of the streaming ingest."""
    return C.typed_rows(read_batches(spark, out_dir).where(F.col("outcome") == "accepted"))


def _txn() -> Column:
    return F.struct("txn_id").alias("txn")  # as a struct, so that a null txn_id equals itself


def _first_arrivals(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """One row per ``txn`` of the micro-batch that no earlier batch stored below ``seen`` has.

    The earlier ones are looked up in the stored tables, so no state is held in memory.
    """
    session = batch.sparkSession
    fresh, earlier = batch.dropDuplicates(["txn"]), [b for b in published_batches(session, seen) if b < batch_id]
    return fresh.join(read_batches(session, seen, earlier).select(_txn()), "txn", "left_anti") if earlier else fresh


def score_stream(spark: SparkSession, source_dir: str, schema: T.StructType, model_path: str, run_id: int | None,
                 out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Scores usable transactions as they land with a saved pipeline model and appends them to a prediction log.

    Transactions that the log has from earlier micro-batches are not scored again. Every
    micro-batch logs run_id, txn_id, score and time once. The features are packed into one vector
    before copies are dropped, as rows of 30 columns take longer to shuffle.
    """
    *preparing, classifier = PipelineModel.load(model_path).stages
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    usable = stream.where(is_usable()).select(_txn(), *FEATURES)

    def write(batch: DataFrame, batch_id: int) -> None:
        vectors = PipelineModel(preparing).transform(batch).select("txn", classifier.getFeaturesCol())
        scored = M.score(classifier, _first_arrivals(vectors, out_dir, batch_id), keep=["txn.txn_id"])
        publish_batch(scored.select(F.lit(run_id).cast("bigint").alias("run_id"), "*", F.current_timestamp().alias("scored_at")),
                      out_dir, batch_id)

    _run(usable.writeStream.outputMode("append").foreachBatch(write), checkpoint_dir)


def score_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the scoring stream logged: batch_id, run_id, txn_id, probability, prediction and scored_at."""
    return read_batches(spark, out_dir)


def score_latency_stream(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Follows the scoring stream's log and keeps the earliest time at which each batch scored each transaction.

    A scoring batch that was retried logs its rows again, possibly much later. The earliest time
    of a key in one micro-batch is a partial minimum, and ``score_latency`` takes the minimum of
    those, so no state has to be held for keys that may come again.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
              .select(F.col("batch_id").alias("scoring_batch"), "txn_id", "scored_at"))
    _run(stream.writeStream.outputMode("append").foreachBatch(_batch_writer(out_dir, _earliest)), checkpoint_dir)


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("scoring_batch", "txn_id").agg(F.min("scored_at").alias("scored_at"))


def score_latency(spark: SparkSession, out_dir: str, landed: DataFrame) -> DataFrame:
    """Per scoring batch: transactions scored, those ``landed`` (txn_id, loaded_at) does not know, the
    first score's time, and the least, mean and greatest delay from landing to score in seconds.
    """
    landed = landed.groupBy("txn_id").agg(F.min("loaded_at").alias("loaded_at"), F.lit(True).alias("known"))
    scored = _earliest(read_batches(spark, out_dir)).join(landed, "txn_id", "left")
    delay = (F.unix_micros("scored_at") - F.unix_micros("loaded_at")) / 1e6
    return scored.groupBy(F.col("scoring_batch").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n_scored"), count_if(F.col("known").isNull()).alias("n_unknown"), F.min("scored_at").alias("first_scored_at"),
        F.min(delay).alias("min_delay_s"), F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s"))


def event_hour_totals_stream(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Keeps per-event-hour totals current; late rows count in their hour, copies of a txn_id once.

    Every micro-batch stores the transactions that no earlier one had. The previous totals
    plus theirs are the batch's snapshot, the complete current table.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    rows = stream.select(_txn(), event_hour("Time").alias("event_hour"), LABEL, F.when(is_finite("Amount"), F.col("Amount")).alias("amount"))
    root = out_dir.rstrip("/")
    counted = f"{root}/counted"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id in published_batches(session, root):
            return
        publish_batch(_first_arrivals(batch, counted, batch_id).select("txn.txn_id", "event_hour", LABEL, "amount"), counted, batch_id)
        totals = (read_batches(session, counted, [batch_id]).groupBy("event_hour")
                  .agg(F.count(F.lit(1)).alias("n_txn"),
                       F.count(F.when(F.col(LABEL) == 1, 1)).alias("n_fraud"),
                       F.count(F.when(F.col(LABEL).isNull(), 1)).alias("n_unlabeled"),
                       F.sum("amount").alias("total_amount")))
        prev = _previous_snapshot(session, root, batch_id)
        if prev is not None:
            totals = (prev.select(*totals.columns).unionByName(totals).groupBy("event_hour")
                      .agg(*[F.sum(c).alias(c) for c in totals.columns[1:]]))
        publish_batch(totals, root, batch_id)

    _run(rows.writeStream.outputMode("append").foreachBatch(write), checkpoint_dir)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The snapshot written by the newest committed batch."""
    return read_batches(spark, out_dir, [max(published_batches(spark, out_dir))]).drop("batch_id")


def _latest_scorings(rows: DataFrame, name: str) -> DataFrame:
    """Each pair's latest scoring (ties: higher probability, then higher prediction; nulls are lowest)."""
    return rows.groupBy("pair").agg(F.max("scoring").alias(name))


def confusion_counts_stream(spark: SparkSession, source_dir: str, schema: T.StructType, labels: DataFrame,
                            out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Keeps each run's confusion counts current as prediction-log rows stream in.

    Every micro-batch stores the scorings that are newer than those its (run_id, txn_id)
    pairs had, each with the prediction it replaces. They become -1/+1 deltas of
    (run, label, prediction) cells, using the fixed label table (txn_id, Class), and the
    previous counts plus the deltas are the batch's snapshot. Earlier scorings are looked up
    only for the pairs of the batch, in the stored tables, so no state is held in memory.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    rows = stream.select(F.struct("run_id", "txn_id").alias("pair"),  # as a struct, so that a null run_id equals itself
                         F.struct("scored_at", "probability", "prediction").alias("scoring"))
    root = out_dir.rstrip("/")
    scorings = f"{root}/scorings"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id in published_batches(session, root):
            return
        latest, earlier = _latest_scorings(batch, "new"), [b for b in published_batches(session, scorings) if b < batch_id]
        if earlier:
            known = read_batches(session, scorings, earlier).select("pair", F.col("new").alias("scoring"))
            known = _latest_scorings(known.join(latest.select("pair"), "pair", "left_semi"), "old")
            changed = latest.join(known, "pair", "left").where("old is null or new > old")
        else:
            changed = latest.withColumn("old", F.lit(None).cast(latest.schema["new"].dataType))
        publish_batch(changed, scorings, batch_id)
        cells = F.array(F.struct(F.col("old.prediction").alias("prediction"), F.lit(-1).cast("long").alias("n")),
                        F.struct(F.col("new.prediction").alias("prediction"), F.lit(1).cast("long").alias("n")))
        deltas = (read_batches(session, scorings, [batch_id]).select("pair.*", F.explode(cells).alias("c"))
                  .where("c.prediction is not null").join(labels.where(F.col(LABEL).isNotNull()), "txn_id")
                  .select("run_id", F.col(LABEL).cast("int").alias("label"), "c.prediction", "c.n"))
        prev = _previous_snapshot(session, root, batch_id)
        merged = deltas if prev is None else prev.select("run_id", "label", "prediction", "n").unionByName(deltas)
        counts = (merged.groupBy("run_id", "label", "prediction").agg(F.sum("n").alias("n"))
                  .where(F.col("n") != 0))
        publish_batch(counts, root, batch_id)

    _run(rows.writeStream.outputMode("append").foreachBatch(write), checkpoint_dir)


def _previous_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    earlier = [b for b in published_batches(spark, root) if b < batch_id]
    return read_batches(spark, root, [max(earlier)]) if earlier else None


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The confusion counts as of the newest committed batch."""
    return latest_snapshot(spark, out_dir).select("run_id", "label", "prediction", "n")
