"""Calibration: fraud probabilities turned into observed fraud rates, in unchanged order.

Each run gets an isotonic regression of the label on its probability. The pairs are first reduced
to one row per distinct probability, weighted by its pairs. The fitted steps are saved as a
model folder per run, so later scores are converted without labels.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, is_finite

# Runs fitted at a time.
PARALLEL_FITS = 4


def fit_calibrations(pairs: DataFrame, folder: str, score: str = "probability") -> list[int]:
    """Fits every run that has pairs labelled 0 or 1, saves the models below ``folder`` and returns the runs' ids.

    The weighted probabilities are written by run beside the models, so that each fit reads only its own.
    """
    spark = pairs.sparkSession
    points = (pairs.where(F.col(LABEL).isin(0, 1) & is_finite(score)).groupBy("run_id", F.col(score).alias("score"))
              .agg(F.avg(LABEL).alias("rate"), F.count(F.lit(1)).cast("double").alias("weight")))
    points.write.partitionBy("run_id").parquet(f"{folder}/points")
    points = spark.read.schema("score double, rate double, weight double, run_id bigint").parquet(f"{folder}/points")
    runs = sorted(row["run_id"] for row in points.select("run_id").distinct().collect())

    def fit(run_id: int) -> None:
        regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight")
        regression.fit(points.where(F.col("run_id") == run_id)).save(f"{folder}/models/{run_id}")

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        list(pool.map(fit, runs))
    return runs


def calibrate(scores: DataFrame, folder: str, runs: Iterable[int], score: str = "probability") -> DataFrame:
    """``scores`` with ``calibrated``, by the saved model of each of these runs; NULL for rows of other runs.

    Values between two known probabilities lie on a straight line, those outside take the nearest one's. Scores stored
    by run are read once, as each run's filter prunes the others' folders.
    """
    runs = list(runs)
    others = scores.where(~F.col("run_id").isin(runs)) if runs else scores
    parts = [others.withColumn("calibrated", F.lit(None).cast("double"))]
    for run_id in runs:
        model = IsotonicRegressionModel.load(f"{folder}/models/{run_id}").setFeaturesCol(score).setPredictionCol("calibrated")
        parts.append(model.transform(scores.where(F.col("run_id") == run_id)))
    return reduce(DataFrame.unionByName, parts)
