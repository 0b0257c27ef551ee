"""Reference SQL (DuckDB) for the card jobs."""

CARD_VELOCITY_FEATURES = """
WITH t AS (SELECT txn_id, card_id, "Time", "Amount"
           FROM (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
           LEFT JOIN (SELECT DISTINCT txn_id, card_id FROM txn_cards) USING (txn_id)),
     k AS (SELECT * FROM t WHERE card_id IS NOT NULL AND isfinite("Time")),
     h AS (SELECT a.txn_id, count(b.txn_id) FILTER (WHERE b."Time" >= a."Time" - 3600) AS n_1h,
                  count(b.txn_id) FILTER (WHERE b."Time" >= a."Time" - 86400) AS n_24h,
                  coalesce(sum(b."Amount") FILTER (WHERE b."Time" >= a."Time" - 86400 AND isfinite(b."Amount")), 0.0) AS amount_24h,
                  min(a."Time") - max(b."Time") AS since_last_s
           FROM k a LEFT JOIN k b ON a.card_id = b.card_id AND b."Time" < a."Time" GROUP BY a.txn_id)
SELECT t.txn_id, t.card_id, n_1h, n_24h, amount_24h, since_last_s FROM t LEFT JOIN h USING (txn_id)
"""

COMPROMISED_MERCHANTS = """
WITH t AS (SELECT card_id, merchant_id, "Time", "Class"
           FROM (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
           JOIN (SELECT DISTINCT txn_id, card_id FROM txn_cards) USING (txn_id)
           WHERE card_id IS NOT NULL AND isfinite("Time")),
     f AS (SELECT *, min("Time") FILTER (WHERE "Class" = 1) OVER (PARTITION BY card_id) AS first_fraud FROM t),
     e AS (SELECT DISTINCT merchant_id, card_id, first_fraud IS NOT NULL AS hit FROM f
           WHERE merchant_id IS NOT NULL AND (first_fraud IS NULL OR "Time" < first_fraud)),
     o AS (SELECT count(DISTINCT card_id) FILTER (WHERE hit) / count(DISTINCT card_id) AS share FROM e)
SELECT merchant_id, count(*) AS n_cards, count(*) FILTER (WHERE hit) AS n_hit, n_hit / n_cards AS hit_share,
       CASE WHEN any_value(share) > 0 THEN hit_share / any_value(share) END AS lift
FROM e, o GROUP BY merchant_id
"""
