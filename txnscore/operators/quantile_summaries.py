"""Quantile summaries of features per group of rows, small enough to keep, from which later questions are answered.

A summary is a KLL sketch: it holds every value of a small group and a sample with known weights of a
large one, and two of them merge into that of both groups. Every task summarises its own
rows. These summaries are merged in two levels, so no task receives those of all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES, is_finite
from txnscore.operators.profile import QUANTILES

# Sketch size for which ranks are off by 0.0004 of the rows at most in 99 of 100 cases, and by 0.001 practically never.
SKETCH_SIZE = 16384
# Partial summaries per group after the first level.
FIRST_LEVEL = 64


def summaries(rows: DataFrame, by: Column, by_name: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """(<by_name>, feature, n, sketch) per group and feature, over the feature's n finite values."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.when(is_finite(c), F.col(c).cast("double")).alias("x")) for c in features]))
    part = (F.spark_partition_id() % FIRST_LEVEL).alias("part")
    values = rows.select(by.alias(by_name), part, cells.alias("c")).select(by_name, "part", "c.*")
    first = (values.groupBy(by_name, "feature", "part")
             .agg(F.count("x").alias("n"), F.kll_sketch_agg_double("x", SKETCH_SIZE).alias("sketch")))
    return first.groupBy(by_name, "feature").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def quantiles_to_date(kept: DataFrame, by_name: str, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """(<by_name>, span, feature, q, n, value) from kept summaries alone: of each group ('day') and with all before it ('to_date').

    ``value`` is one of the feature's values, NULL where it has none.
    """
    upto = Window.partitionBy("feature").orderBy(by_name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = kept.select(by_name, "feature", F.sum("n").over(upto).alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(upto).alias("sketch"))
    spans = kept.withColumn("span", F.lit("day")).unionByName(whole.withColumn("span", F.lit("to_date")))
    qs = F.array(*map(F.lit, quantiles))
    values = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", qs))
    return (spans.select(by_name, "span", "feature", "n", values.alias("values"), F.posexplode(qs).alias("at", "q"))
            .select(by_name, "span", "feature", "q", "n", F.get("values", F.col("at")).alias("value")))
