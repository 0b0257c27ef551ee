"""Merchants where cards paid before fraud first hit them: a place where card data may have been stolen.

Payments are reduced to one row per card and merchant first, so a busy card or merchant is never more than
its distinct partners, and counting them per merchant aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import LABEL, count_if, is_finite
from txnscore.sources.workspace import ensure_checkpoint_dir


def exposed_cards(payments: DataFrame) -> DataFrame:
    """(merchant_id, n_cards, n_hit, hit_share, lift) from payments (card_id, merchant_id, Time, Class).

    A hit card has a payment of class 1 anywhere. It counts at merchants where it paid strictly before its first one; other
    cards count wherever they paid. lift compares a merchant's share of hit cards with that among all cards that count
    anywhere, and is NULL when none of those is hit. Payments without a card or a finite time are left out.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    fraud_time = F.when(F.col(LABEL) == 1, F.col("Time"))
    visits = (payments.where(F.col("card_id").isNotNull() & is_finite("Time")).groupBy("card_id", "merchant_id")
              .agg(F.min("Time").alias("first_paid"), F.min(fraud_time).alias("fraud")).checkpoint())
    hit = visits.groupBy("card_id").agg(F.min("fraud").alias("first_fraud")).where("first_fraud IS NOT NULL")
    exposed = (visits.where("merchant_id IS NOT NULL").join(hit, "card_id", "left")
               .where("first_fraud IS NULL OR first_paid < first_fraud")
               .select("merchant_id", "card_id", F.col("first_fraud").isNotNull().alias("hit")).checkpoint())
    overall = exposed.groupBy("card_id").agg(F.first("hit").alias("hit")).agg(F.avg(F.col("hit").cast("int")).alias("overall"))
    merchants = exposed.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n_cards"), count_if(F.col("hit")).alias("n_hit"))
    share = F.col("n_hit") / F.col("n_cards")
    return (merchants.join(F.broadcast(overall))  # one row
            .select("merchant_id", "n_cards", "n_hit", share.alias("hit_share"), F.when(F.col("overall") > 0, share / F.col("overall")).alias("lift")))
