"""Agreement between model runs on the transactions they both scored.

Rather than joining the log with itself (every run pair of every
transaction), each transaction is reduced to its signature: the sorted list
of (run_id, prediction) it received, plus whether it is fraud. Transactions
with equal signatures are counted together, and run pairs are expanded only
per distinct signature. The log is already partitioned on txn_id when the
signatures are built, so this adds no shuffle of the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL


def run_agreement(pairs: DataFrame) -> DataFrame:
    """Per run pair a < b sharing a transaction: common, agreeing, and frauds flagged by one run alone."""
    sig = (pairs.groupBy("txn_id")
           .agg(F.sort_array(F.collect_list(F.struct("run_id", "prediction"))).alias("sig"),
                F.coalesce(F.max(F.col(LABEL) == 1), F.lit(False)).alias("fraud")))
    groups = (sig.where(F.size("sig") > 1)
              .groupBy("sig", "fraud").agg(F.count(F.lit(1)).alias("w")))
    a = groups.select("sig", "fraud", "w", F.posexplode("sig").alias("ia", "a"))
    ab = (a.select("fraud", "w", "ia", "a", F.posexplode("sig").alias("ib", "b"))
          .where(F.col("ia") < F.col("ib")))
    a_flag = F.col("a.prediction") == 1.0
    b_flag = F.col("b.prediction") == 1.0
    w = F.col("w")
    out = (ab.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
           .agg(F.sum(w).cast("bigint").alias("n_common"),
                F.sum(F.when(F.col("a.prediction") == F.col("b.prediction"), w).otherwise(0))
                .cast("bigint").alias("n_agree"),
                F.sum(F.when(F.col("fraud") & a_flag & ~b_flag, w).otherwise(0)).cast("bigint").alias("only_a_fraud"),
                F.sum(F.when(F.col("fraud") & b_flag & ~a_flag, w).otherwise(0)).cast("bigint").alias("only_b_fraud")))
    return out.select("run_a", "run_b", "n_common", "n_agree",
                      (F.col("n_agree") / F.col("n_common")).alias("agreement"),
                      "only_a_fraud", "only_b_fraud")
