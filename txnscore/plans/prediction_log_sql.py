"""Reference SQL (DuckDB dialect) for the prediction-log jobs, over tables named as stored.

Each constant states what the matching job in ``prediction_log`` returns, in
plain SQL with whole-table windows; the tests run both and compare.
"""

# Each (run_id, txn_id) pair at its latest scoring, labelled from card_txns.
LABELLED_PAIRS = """
WITH ranked AS (
  SELECT run_id, txn_id, probability, prediction, scored_at,
         count(*) OVER (PARTITION BY run_id, txn_id) AS n_logged,
         row_number() OVER (PARTITION BY run_id, txn_id
                            ORDER BY scored_at DESC, probability DESC NULLS LAST,
                                     prediction DESC NULLS LAST) AS rn
  FROM txn_scores
), facts AS (
  SELECT txn_id, any_value("Class") AS "Class", any_value("Time") AS "Time",
         any_value(merchant_id) AS merchant_id, any_value("Amount") AS "Amount"
  FROM card_txns GROUP BY txn_id
), pairs AS (
  SELECT r.run_id, r.txn_id, r.probability, r.prediction, r.scored_at, r.n_logged,
         f.txn_id IS NOT NULL AS known, f."Class", f."Time", f.merchant_id, f."Amount"
  FROM ranked r LEFT JOIN facts f USING (txn_id)
  WHERE r.rn = 1
), evaluable AS (
  SELECT * FROM pairs WHERE known AND "Class" IS NOT NULL AND prediction IS NOT NULL
), scored AS (
  SELECT * FROM pairs WHERE known AND "Class" IS NOT NULL AND probability IS NOT NULL
)
"""

PREDICTION_LOG_COVERAGE = LABELLED_PAIRS + """
SELECT run_id,
       CAST(sum(n_logged) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE n_logged > 1) AS BIGINT) AS n_rescored,
       CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS n_orphan,
       CAST(count(*) FILTER (WHERE known AND "Class" IS NULL) AS BIGINT) AS n_unlabeled,
       CAST(count(*) FILTER (WHERE prediction IS NULL) AS BIGINT) AS n_null_prediction,
       CAST(count(*) FILTER (WHERE probability IS NULL) AS BIGINT) AS n_null_probability,
       CAST(count(*) FILTER (WHERE known AND "Class" IN (0, 1) AND prediction IS NOT NULL) AS BIGINT)
         AS n_evaluable
FROM pairs GROUP BY run_id
"""

RUN_CONFUSION_COUNTS = LABELLED_PAIRS + """
SELECT run_id, CAST("Class" AS INTEGER) AS label, CAST(prediction AS DOUBLE) AS prediction,
       CAST(count(*) AS BIGINT) AS n
FROM evaluable GROUP BY 1, 2, 3
"""

RUN_WEIGHTED_METRICS = LABELLED_PAIRS + """
, cm AS (SELECT run_id, "Class" AS label, prediction, count(*) AS n FROM evaluable GROUP BY 1, 2, 3)
, s AS (SELECT run_id, label AS k, sum(n) AS s FROM cm GROUP BY 1, 2)
, p AS (SELECT run_id, CAST(prediction AS INTEGER) AS k, sum(n) AS p FROM cm
        WHERE prediction = floor(prediction) GROUP BY 1, 2)
, t AS (SELECT run_id, label AS k, sum(n) AS tp FROM cm WHERE CAST(label AS DOUBLE) = prediction GROUP BY 1, 2)
, pc AS (
  SELECT s.run_id, s.k, s.s, coalesce(p.p, 0) AS p, coalesce(t.tp, 0) AS tp,
         sum(s.s) OVER (PARTITION BY s.run_id) AS n
  FROM s LEFT JOIN p USING (run_id, k) LEFT JOIN t USING (run_id, k)
)
SELECT run_id, CAST(any_value(n) AS BIGINT) AS n,
       sum(tp) / any_value(n) AS accuracy,
       sum(CASE WHEN p > 0 THEN (s / n) * tp / p ELSE 0 END) AS "precision",
       sum((s / n) * tp / s) AS recall,
       sum((s / n) * 2 * tp / (s + p)) AS f1
FROM pc GROUP BY run_id
"""

RUN_CLASS_METRICS = LABELLED_PAIRS + """
, cm AS (SELECT run_id, "Class" AS label, prediction, count(*) AS n FROM evaluable GROUP BY 1, 2, 3)
, classes AS (SELECT run_id, label AS class FROM cm UNION SELECT run_id, CAST(prediction AS INTEGER) FROM cm)
SELECT c.run_id, CAST(c.class AS INTEGER) AS class,
       CAST(coalesce(sum(n) FILTER (WHERE label = c.class), 0) AS BIGINT) AS support,
       CAST(coalesce(sum(n) FILTER (WHERE CAST(prediction AS INTEGER) = c.class), 0) AS BIGINT) AS predicted,
       CAST(coalesce(sum(n) FILTER (WHERE label = c.class AND prediction = c.class), 0) AS BIGINT) AS tp,
       CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS "precision",
       CASE WHEN support > 0 THEN tp / support END AS recall,
       2 * tp / (support + predicted) AS f1
FROM classes c JOIN cm USING (run_id)
GROUP BY c.run_id, c.class
"""

RUN_METRICS_BY_EVENT_DAY = LABELLED_PAIRS + """
SELECT run_id,
       CAST(TIMESTAMP '2026-03-02 00:00:00' + to_microseconds(CAST(round("Time" * 1000000) AS BIGINT)) AS DATE)
         AS event_date,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE "Class" = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE "Class" <> 1 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE "Class" = 1 AND prediction <> 1) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE "Class" <> 1 AND prediction <> 1) AS BIGINT) AS tn
FROM evaluable GROUP BY 1, 2
"""

RUN_METRICS_BY_MERCHANT = LABELLED_PAIRS + """
SELECT run_id, merchant_id,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE "Class" = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE "Class" <> 1 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE "Class" = 1 AND prediction <> 1) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE "Class" <> 1 AND prediction <> 1) AS BIGINT) AS tn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS fraud_recall
FROM evaluable GROUP BY 1, 2
"""

THRESHOLD_SWEEP = LABELLED_PAIRS + """
, grid AS (SELECT j / 20.0 AS threshold FROM range(1, 20) t(j))
, c AS (
  SELECT run_id, threshold,
         CAST(count(*) FILTER (WHERE "Class" = 1 AND probability > threshold) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE "Class" <> 1 AND probability > threshold) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE "Class" = 1 AND NOT probability > threshold) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE "Class" <> 1 AND NOT probability > threshold) AS BIGINT) AS tn
  FROM scored, grid GROUP BY 1, 2
)
SELECT run_id, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS "precision",
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""

RUN_COST_CURVE = LABELLED_PAIRS + """
, grid AS (SELECT j / 20.0 AS threshold FROM range(1, 20) t(j))
SELECT run_id, threshold,
       CAST(count(*) FILTER (WHERE probability > threshold) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE "Class" = 1 AND NOT probability > threshold) AS BIGINT) AS n_missed,
       coalesce(sum("Amount") FILTER (WHERE "Class" = 1 AND NOT probability > threshold AND isfinite("Amount")), 0)
         AS missed_amount
FROM pairs, grid WHERE probability IS NOT NULL AND NOT isnan(probability) GROUP BY 1, 2
"""

ROC_AUC_EXACT = LABELLED_PAIRS + """
, pos AS (SELECT run_id, probability FROM scored WHERE "Class" = 1)
, neg AS (SELECT run_id, probability FROM scored WHERE "Class" = 0)
, u AS (
  SELECT p.run_id, sum(CASE WHEN p.probability > n.probability THEN 1.0
                            WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS u
  FROM pos p JOIN neg n USING (run_id) GROUP BY 1
)
, cnt AS (
  SELECT run_id, CAST(count(*) FILTER (WHERE "Class" = 1) AS BIGINT) AS n_pos,
         CAST(count(*) FILTER (WHERE "Class" = 0) AS BIGINT) AS n_neg
  FROM scored GROUP BY 1
)
SELECT run_id, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc
FROM cnt LEFT JOIN u USING (run_id)
"""

AVERAGE_PRECISION = LABELLED_PAIRS + """
, t AS (
  SELECT run_id, probability,
         count(*) FILTER (WHERE "Class" = 1) AS pos, count(*) FILTER (WHERE "Class" <> 1) AS nonpos
  FROM scored GROUP BY 1, 2
)
, c AS (
  SELECT run_id, pos,
         sum(pos) OVER (PARTITION BY run_id ORDER BY probability DESC) AS tp_at,
         sum(nonpos) OVER (PARTITION BY run_id ORDER BY probability DESC) AS fp_at
  FROM t
)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS n_pos,
       CASE WHEN sum(pos) > 0 THEN sum(pos * tp_at / (tp_at + fp_at)) / sum(pos) END AS average_precision
FROM c GROUP BY run_id
"""

CALIBRATION_BINS = LABELLED_PAIRS + """
SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n, avg(probability) AS mean_probability,
       count(*) FILTER (WHERE "Class" = 1) / count(*) AS fraud_rate
FROM scored GROUP BY 1, 2
"""

LIFT_BY_DECILE = LABELLED_PAIRS + """
, r AS (
  SELECT run_id, txn_id, probability, CASE WHEN "Class" = 1 THEN 1 ELSE 0 END AS fraud,
         row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, txn_id ASC) AS rnk,
         count(*) OVER (PARTITION BY run_id) AS n_run,
         sum(CASE WHEN "Class" = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id) AS fraud_run
  FROM scored
)
, d AS (
  SELECT run_id, CAST(floor((rnk - 1) * 10 / n_run) + 1 AS INTEGER) AS decile,
         count(*) AS n, sum(fraud) AS n_fraud, min(probability) AS min_probability,
         max(probability) AS max_probability, any_value(n_run) AS n_run, any_value(fraud_run) AS fraud_run
  FROM r GROUP BY 1, 2
)
SELECT run_id, decile, CAST(n AS BIGINT) AS n, CAST(n_fraud AS BIGINT) AS n_fraud,
       n_fraud / n AS fraud_rate,
       CASE WHEN fraud_run > 0 THEN (n_fraud / n) / (fraud_run / n_run) END AS lift,
       min_probability, max_probability,
       CASE WHEN fraud_run > 0 THEN sum(n_fraud) OVER (PARTITION BY run_id ORDER BY decile) / fraud_run END
         AS cum_fraud_share
FROM d
"""

TOP_SCORED_TRANSACTIONS = LABELLED_PAIRS + """
SELECT run_id, CAST(rnk AS INTEGER) AS rank, txn_id, probability, "Class", "Amount", merchant_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, txn_id ASC) AS rnk
  FROM pairs WHERE probability IS NOT NULL
) WHERE rnk <= 100
"""

RUN_AGREEMENT = LABELLED_PAIRS + """
, p AS (SELECT * FROM pairs WHERE prediction IS NOT NULL)
SELECT a.run_id AS run_a, b.run_id AS run_b,
       CAST(count(*) AS BIGINT) AS n_common,
       CAST(count(*) FILTER (WHERE a.prediction = b.prediction) AS BIGINT) AS n_agree,
       count(*) FILTER (WHERE a.prediction = b.prediction) / count(*) AS agreement,
       CAST(count(*) FILTER (WHERE a."Class" = 1 AND a.prediction = 1 AND b.prediction <> 1) AS BIGINT)
         AS only_a_fraud,
       CAST(count(*) FILTER (WHERE a."Class" = 1 AND b.prediction = 1 AND a.prediction <> 1) AS BIGINT)
         AS only_b_fraud
FROM p a JOIN p b ON a.txn_id = b.txn_id AND a.run_id < b.run_id
GROUP BY 1, 2
"""

PREDICTION_LOG_COMPACTION = LABELLED_PAIRS + """
SELECT run_id, txn_id, probability, prediction, scored_at, CAST(n_logged AS BIGINT) AS n_logged FROM pairs
"""

RUN_RANKING_DIFFERENCE = LABELLED_PAIRS + """
, s AS (SELECT run_id, txn_id, probability AS p, "Class" AS c FROM scored WHERE "Class" IN (0, 1) AND NOT isnan(probability))
, j AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.c, a.p AS pa, b.p AS pb
        FROM s a JOIN s b ON a.txn_id = b.txn_id AND a.run_id < b.run_id)
, n AS (SELECT *, sum(c) OVER r AS n_pos, sum(1 - c) OVER r AS n_neg,
               sum(1 - c) OVER a AS neg_a, sum(1 - c) OVER ea AS same_neg_a, sum(c) OVER a AS pos_a, sum(c) OVER ea AS same_pos_a,
               sum(1 - c) OVER b AS neg_b, sum(1 - c) OVER eb AS same_neg_b, sum(c) OVER b AS pos_b, sum(c) OVER eb AS same_pos_b
        FROM j WINDOW r AS (PARTITION BY run_a, run_b),
                      a AS (PARTITION BY run_a, run_b ORDER BY pa), ea AS (PARTITION BY run_a, run_b, pa),
                      b AS (PARTITION BY run_a, run_b ORDER BY pb), eb AS (PARTITION BY run_a, run_b, pb))
, w AS (SELECT run_a, run_b, c, n_pos, n_neg,
               CASE WHEN c = 1 THEN (neg_a - same_neg_a / 2) / nullif(n_neg, 0) ELSE (n_pos - pos_a + same_pos_a / 2) / nullif(n_pos, 0) END AS wa,
               CASE WHEN c = 1 THEN (neg_b - same_neg_b / 2) / nullif(n_neg, 0) ELSE (n_pos - pos_b + same_pos_b / 2) / nullif(n_pos, 0) END AS wb
        FROM n)
SELECT run_a, run_b, CAST(any_value(n_pos) AS BIGINT) AS n_pos, CAST(any_value(n_neg) AS BIGINT) AS n_neg,
       avg(wa) FILTER (WHERE c = 1) AS auc_a, avg(wb) FILTER (WHERE c = 1) AS auc_b,
       sqrt(var_samp(wa - wb) FILTER (WHERE c = 1) / any_value(n_pos) + var_samp(wa - wb) FILTER (WHERE c = 0) / any_value(n_neg)) AS std_error
FROM w GROUP BY run_a, run_b
"""
