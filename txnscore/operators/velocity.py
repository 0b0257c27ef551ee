"""Recent activity of each card: how many payments, how much money, how long since the last one.

Payments of a card at one time are added up first. Every such time then gives three
events: itself, and a marker at the start of each period that looks back from it. One
running total over a card's events in order of time answers all of them, since a period's sum is the total at
its end less the total at its marker. The work grows with the events, not with how many
payments a period holds.

Most cards pay rarely and stay whole. The events of a busy card are cut by the hour, so that many
tasks share them, and each hour starts from the totals that the hours before it carry over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR, is_finite
from txnscore.operators.joins import join_small
from txnscore.sources.workspace import ensure_checkpoint_dir

# Payments from which on a card's events are cut by the hour.
BUSY_PAYMENTS = 100_000
HISTORY_COLUMNS = ("n_1h", "n_24h", "amount_24h")


def _events(payments: DataFrame) -> DataFrame:
    """(card_id, Time, kind, at, n, amount, seen): kind 2 is a time with payments, 0 and 1 mark a day and an hour before it."""
    # amounts are added as decimals, so that a difference of two totals has no rounding error
    amount = F.when(is_finite("Amount"), F.col("Amount").try_cast("decimal(28,6)"))
    cells = (payments.groupBy("card_id", "Time")
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,6)").alias("amount")))
    no_amount = F.lit(0).cast("decimal(38,6)")
    kinds = [F.struct(F.lit(k).alias("kind"), (F.col("Time") - back).alias("at"), F.lit(0).cast("bigint").alias("n"),
                      no_amount.alias("amount"), F.lit(None).cast("double").alias("seen"))
             for k, back in ((0, SECONDS_PER_DAY), (1, SECONDS_PER_HOUR))]
    kinds.append(F.struct(F.lit(2).alias("kind"), F.col("Time").alias("at"), "n", "amount", F.col("Time").alias("seen")))
    return cells.select("card_id", "Time", F.explode(F.array(*kinds)).alias("e")).select("card_id", "Time", "e.*")


def card_activity(payments: DataFrame, busy_payments: int = BUSY_PAYMENTS) -> DataFrame:
    """(txn_id, card_id, n_1h, n_24h, amount_24h, since_last_s) for every row of payments (txn_id, card_id, Time, Amount).

    A row's history is its card's rows with a smaller Time: n_1h and n_24h count those of
    the last hour and day, amount_24h adds up the day's finite amounts (to a millionth), and since_last_s is the
    time since the latest one, NULL without any. A row without a card or a finite
    Time has NULLs and is in no history.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    payments = payments.select("txn_id", "card_id", "Time", "Amount").checkpoint()
    known = F.col("card_id").isNotNull() & is_finite("Time")
    with_card = payments.where(known)
    busy = (with_card.groupBy("card_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= busy_payments)
            .select("card_id", F.lit(True).alias("busy")))
    hour = F.when(F.col("busy"), F.floor(F.col("at") / SECONDS_PER_HOUR)).otherwise(0)
    events = join_small(_events(with_card), busy, ["card_id"], "left").withColumn("hour", hour)

    hours = (events.where("busy").groupBy("card_id", "hour")
             .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("seen").alias("seen")))
    before = Window.partitionBy("card_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("card_id", "hour", F.sum("n").over(before).alias("n_carried"),
                           F.sum("amount").over(before).alias("amount_carried"), F.max("seen").over(before).alias("seen_carried"))

    earlier = (Window.partitionBy("card_id", "hour").orderBy("at", "kind")  # a marker comes before payments at its time
               .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0)
    totals = join_small(events, carried, ["card_id", "hour"], "left").select(
        "card_id", "Time", "kind",
        (F.coalesce("n_carried", zero) + F.coalesce(F.sum("n").over(earlier), zero)).alias("n"),
        (F.coalesce("amount_carried", zero) + F.coalesce(F.sum("amount").over(earlier), zero)).alias("amount"),
        F.greatest("seen_carried", F.max("seen").over(earlier)).alias("seen"))

    def at(kind: int, name: str):
        return F.max(F.when(F.col("kind") == kind, F.col(name)))

    activity = totals.groupBy("card_id", "Time").agg(
        (at(2, "n") - at(1, "n")).alias("n_1h"), (at(2, "n") - at(0, "n")).alias("n_24h"),
        (at(2, "amount") - at(0, "amount")).cast("double").alias("amount_24h"),
        (F.col("Time") - at(2, "seen")).alias("since_last_s"))
    # rows without history get keys that match nothing but differ, so no task receives them all
    keyed = payments.select("txn_id", "card_id", F.when(known, F.col("card_id")).otherwise(F.col("txn_id")).alias("_card"),
                            F.when(known, F.col("Time")).alias("_time"))
    activity = activity.withColumnsRenamed({"card_id": "_card", "Time": "_time"})
    return keyed.join(activity, ["_card", "_time"], "left").drop("_card", "_time")
