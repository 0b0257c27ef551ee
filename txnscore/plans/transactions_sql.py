"""Reference SQL (DuckDB dialect) for the transaction jobs, over tables named as stored."""

from txnscore.functions.columns import FEATURES, CARD_COLUMNS

_Q = [f'"{c}"' for c in FEATURES]
_ALL_FINITE = " AND ".join(f"coalesce(isfinite({c}), false)" for c in _Q)
_USABLE = f'"Class" IN (0, 1) AND {_ALL_FINITE}'
_EVENT_TS = """(TIMESTAMP '2026-03-02 00:00:00' + to_microseconds(CAST(round("Time" * 1000000) AS BIGINT)))"""
_IS_TRAIN = "(CAST('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 8000)"
_DISTINCT = "(SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"
_REF = ", ".join(f'"{c}"' for c in CARD_COLUMNS)

PROJECT_CARD_COLUMNS = f"SELECT {_REF} FROM card_txns"

FEATURE_COLUMN_ORDER = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS name" for i, c in enumerate(FEATURES))

LABELED_FEATURE_VECTORS = f"""
SELECT txn_id, CAST([{", ".join(_Q)}] AS DOUBLE[]) AS features, CAST("Class" AS INTEGER) AS label
FROM card_txns WHERE {_USABLE}
"""

HASH_TRAIN_TEST_SPLIT = f"SELECT DISTINCT txn_id, {_IS_TRAIN} AS is_train FROM card_txns"

SPLIT_CLASS_COUNTS = f"""
SELECT CASE WHEN {_IS_TRAIN} THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT txn_id) AS BIGINT) AS n_txn,
       CAST(count(*) FILTER (WHERE {_USABLE}) AS BIGINT) AS n_usable,
       CAST(count(*) FILTER (WHERE {_USABLE} AND "Class" = 1) AS BIGINT) AS n_usable_fraud,
       CASE WHEN n_usable > 0 THEN n_usable_fraud / n_usable END AS fraud_rate
FROM card_txns GROUP BY 1
"""

PREVIEW_ROWS = f"SELECT txn_id, {_REF} FROM card_txns ORDER BY txn_id LIMIT 5"

FEATURE_PROFILE = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, CAST({i} AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE NOT isfinite("{c}") AND NOT isinf("{c}")) AS BIGINT) AS n_nan,
       CAST(count(*) FILTER (WHERE isinf("{c}")) AS BIGINT) AS n_inf,
       CAST(count(*) FILTER (WHERE isfinite("{c}")) AS BIGINT) AS n_finite,
       min("{c}") FILTER (WHERE isfinite("{c}")) AS min,
       max("{c}") FILTER (WHERE isfinite("{c}")) AS max,
       avg("{c}") FILTER (WHERE isfinite("{c}")) AS mean,
       stddev_samp("{c}") FILTER (WHERE isfinite("{c}")) AS stddev
FROM card_txns""" for i, c in enumerate(FEATURES))

CLASS_BALANCE = """
SELECT CAST("Class" AS INTEGER) AS "Class", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS n_txn, count(*) / sum(count(*)) OVER () AS share
FROM card_txns GROUP BY 1
"""

AMOUNT_BY_CLASS = f"""
SELECT CAST("Class" AS INTEGER) AS "Class", CAST(count(*) AS BIGINT) AS n_txn,
       CAST(count(*) FILTER (WHERE isfinite("Amount")) AS BIGINT) AS n_amount,
       sum("Amount") FILTER (WHERE isfinite("Amount")) AS total_amount,
       avg("Amount") FILTER (WHERE isfinite("Amount")) AS mean_amount,
       min("Amount") FILTER (WHERE isfinite("Amount")) AS min_amount,
       max("Amount") FILTER (WHERE isfinite("Amount")) AS max_amount,
       CAST(count(*) FILTER (WHERE "Amount" = 0) AS BIGINT) AS n_zero
FROM {_DISTINCT} WHERE "Class" IN (0, 1) GROUP BY 1
"""

FEATURE_LABEL_CORRELATION = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, CAST({i} AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_samp("{c}") > 0 AND var_samp(CAST("Class" AS DOUBLE)) > 0
            THEN corr("{c}", CAST("Class" AS DOUBLE)) END AS correlation
FROM {_DISTINCT} WHERE {_USABLE}""" for i, c in enumerate(FEATURES))

FEATURE_CORRELATION_MATRIX = f"""
WITH d AS (SELECT * FROM {_DISTINCT} WHERE {_USABLE}),
wide AS (SELECT {", ".join(f'var_samp("{a}") AS "v_{a}"' for a in FEATURES)},
  {", ".join(f'corr("{a}", "{b}") AS "c_{a}_{b}"' for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:])}
  FROM d)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, """
    + (f"""CASE WHEN "v_{a}" > 0 THEN 1.0 END""" if a == b else
       f"""CASE WHEN "v_{a}" > 0 AND "v_{b}" > 0 THEN "c_{min(a, b, key=FEATURES.index)}_{max(a, b, key=FEATURES.index)}" END""")
    + " AS correlation FROM wide"
    for a in FEATURES for b in FEATURES)

CLASS_CONDITIONAL_FEATURE_STATS = " UNION ALL ".join(f"""
SELECT CAST("Class" AS INTEGER) AS "Class", '{c}' AS feature, CAST(count(*) AS BIGINT) AS n,
       avg("{c}") AS mean, stddev_samp("{c}") AS stddev
FROM {_DISTINCT} WHERE {_USABLE} GROUP BY 1""" for c in FEATURES)

HOURLY_FRAUD_RATE = f"""
SELECT CAST(floor(("Time" % 86400) / 3600) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_txn,
       CAST(count(*) FILTER (WHERE "Class" IN (0, 1)) AS BIGINT) AS n_labeled,
       CAST(count(*) FILTER (WHERE "Class" = 1) AS BIGINT) AS n_fraud,
       CASE WHEN n_labeled > 0 THEN n_fraud / n_labeled END AS fraud_rate,
       avg("Amount") FILTER (WHERE isfinite("Amount")) AS mean_amount
FROM {_DISTINCT} GROUP BY 1
"""

MERCHANT_FRAUD_RATES = f"""
SELECT merchant_id, CAST(count(*) AS BIGINT) AS n_txn,
       CAST(count(*) FILTER (WHERE "Class" IN (0, 1)) AS BIGINT) AS n_labeled,
       CAST(count(*) FILTER (WHERE "Class" = 1) AS BIGINT) AS n_fraud,
       CASE WHEN n_labeled > 0 THEN n_fraud / n_labeled END AS fraud_rate,
       coalesce(sum("Amount") FILTER (WHERE "Class" = 1 AND isfinite("Amount")), 0.0) AS fraud_amount
FROM {_DISTINCT} GROUP BY 1
"""

TXN_LOAD_QUALITY_BY_DAY = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS n_txn, n_rows - n_txn AS n_copies,
       CAST(count(*) FILTER (WHERE "Class" IS NULL) AS BIGINT) AS n_unlabeled,
       CAST(count(*) FILTER (WHERE "Class" NOT IN (0, 1)) AS BIGINT) AS n_bad_label,
       CAST(count(*) FILTER (WHERE NOT ({_ALL_FINITE})) AS BIGINT) AS n_bad_features,
       CAST(count(*) FILTER (WHERE "Amount" < 0) AS BIGINT) AS n_negative_amount,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) / 1000000.0 - (1772409600 + "Time") > 3600) AS BIGINT)
         AS n_late
FROM card_txns GROUP BY 1
"""


def _first(pred: str) -> str:
    return "CASE " + " ".join(f"WHEN {pred.format(c=c)} THEN '{n}'" for c, n in zip(_Q, FEATURES)) + " END"


UNUSABLE_TXN_QUARANTINE = f"""
WITH r AS (
  SELECT txn_id,
         CASE WHEN "Class" IS NULL THEN 'no_label' WHEN "Class" NOT IN (0, 1) THEN 'bad_label'
              WHEN {_first("{c} IS NULL")} IS NOT NULL THEN 'null_feature'
              WHEN {_first("(NOT isfinite({c}) AND NOT isinf({c}))")} IS NOT NULL THEN 'nan_feature'
              WHEN {_first("isinf({c})")} IS NOT NULL THEN 'infinite_feature' END AS reason,
         {_first("{c} IS NULL")} AS fn, {_first("(NOT isfinite({c}) AND NOT isinf({c}))")} AS fa, {_first("isinf({c})")} AS fi
  FROM card_txns
)
SELECT txn_id, reason,
       CASE reason WHEN 'null_feature' THEN fn WHEN 'nan_feature' THEN fa WHEN 'infinite_feature' THEN fi END
         AS bad_column
FROM r WHERE reason IS NOT NULL
"""

REPEATED_TXN_REPORT = """
SELECT txn_id, CAST(count(*) AS BIGINT) AS n_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, any_value(merchant_id) AS merchant_id
FROM card_txns GROUP BY txn_id HAVING count(*) > 1
"""

LATE_ARRIVAL_BY_HOUR = f"""
SELECT timezone('UTC', date_trunc('hour', {_EVENT_TS})) AS event_hour, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) / 1000000.0 - (1772409600 + "Time") > 3600) AS BIGINT)
         AS n_late,
       max(epoch_us(loaded_at) / 1000000.0 - (1772409600 + "Time")) AS max_delay_s,
       CAST(count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2026-03-04 00:00:00+00') AS BIGINT) AS n_after_window
FROM card_txns GROUP BY 1
"""

CURATED_TXN_SNAPSHOT = f"""
SELECT txn_id, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, {_REF} FROM card_txns
"""

# The recorded state is a subset of the current rows, so an hour's multisets
# differ exactly when its counts differ.
INPUT_CHANGES = f"""
WITH h AS (
  SELECT timezone('UTC', date_trunc('hour', {_EVENT_TS})) AS event_hour,
         CAST(count(*) FILTER (WHERE loaded_at < TIMESTAMPTZ '2026-03-03 12:00:00+00') AS BIGINT) AS n_recorded,
         CAST(count(*) AS BIGINT) AS n_current
  FROM card_txns GROUP BY 1
)
SELECT event_hour, n_recorded, n_current,
       CASE WHEN n_recorded = 0 THEN 'added' WHEN n_current = 0 THEN 'removed'
            WHEN n_recorded <> n_current THEN 'changed' ELSE 'unchanged' END AS status
FROM h
"""
