"""How far the distribution of a feature has moved between two sets of rows.

The measure is the greatest difference between the two shares of values up to any
number. Values are counted in narrow buckets that keep their order. These counts add up
over tasks, so only they are shuffled. A bucket with a single value is a step of both distributions and costs
no accuracy, however many rows have that value. Where a bucket with several values holds too
large a share, its values are counted one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.columns import FEATURES, count_if, is_finite
from txnscore.operators.joins import join_small
from txnscore.operators.ranking import order_preserving_bucket
from txnscore.sources.workspace import ensure_checkpoint_dir


def signed_bucket(x: str, mantissa_bits: int = 12) -> Column:
    """A coarse copy of a finite value that keeps order, sign and zero."""
    return F.signum(x) * (order_preserving_bucket(F.abs(x), mantissa_bits) + 2000.0)


def feature_drift(rows: DataFrame, is_old: Column, features: Sequence[str] = FEATURES, max_error: float = 0.005) -> DataFrame:
    """(feature, n_old, n_new, distance) for each feature: its finite values on each side and how far apart they are.

    ``distance`` lies between 0 (equal distributions) and 1 and is within ``max_error`` of the exact one. It is NULL when
    a side has no values.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("x")) for i, c in enumerate(features)]))
    values = rows.select(F.coalesce(is_old, F.lit(False)).alias("old"), cells.alias("c")).select("old", "c.*").where(is_finite("x"))
    values = values.withColumn("bucket", signed_bucket("x"))
    sides = [count_if(F.col("old")).alias("n_old"), count_if(~F.col("old")).alias("n_new")]
    counts = (values.groupBy("position", "bucket").agg(*sides, F.min("x").alias("x"), (F.min("x") != F.max("x")).alias("mixed"))
              .checkpoint())

    whole = Window.partitionBy("position")
    shares = [F.try_divide(F.col(n).cast("double"), F.sum(n).over(whole)) for n in ("n_old", "n_new")]
    too_large = F.col("mixed") & F.coalesce(F.greatest(*shares) > max_error, F.lit(False))
    marked = counts.withColumn("too_large", too_large)
    loose = marked.where("too_large").select("position", "bucket")
    steps = marked.where("NOT too_large").select("position", "x", "n_old", "n_new")
    if loose.take(1):
        single = join_small(values, loose, ["position", "bucket"], "left_semi").groupBy("position", "x").agg(*sides)
        steps = steps.unionByName(single)

    upto = whole.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.abs(F.try_divide(F.sum("n_old").over(upto).cast("double"), F.sum("n_old").over(whole))
                  - F.try_divide(F.sum("n_new").over(upto).cast("double"), F.sum("n_new").over(whole)))
    found = (steps.withColumn("apart", apart).groupBy("position")
             .agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"), F.max("apart").alias("distance")))
    names = rows.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, features))).alias("position", "feature"))
    return names.join(F.broadcast(found), "position", "left").select(  # a row per feature
        "feature", F.coalesce("n_old", F.lit(0)).alias("n_old"), F.coalesce("n_new", F.lit(0)).alias("n_new"), "distance")
