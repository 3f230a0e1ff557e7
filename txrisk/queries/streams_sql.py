"""DuckDB reference SQL for the final output of streaming queries with no batch equivalent."""

from txrisk.queries.cleaning_sql import CLEANED_TRANSFERS
from txrisk.queries.features_sql import (
    ACCOUNT_PROFILES,
    IS_NIGHT,
    CALENDAR_COLUMNS,
    EPOCH_HOUR,
    HIGH_VALUE_THRESHOLD,
    SIGNAL_COUNT,
    network_features_sql,
)
from txrisk.queries.scoring_sql import predictions

ARRIVAL_VELOCITY = f"""
SELECT transaction_id,
       if(gap < 0, 0, coalesce(gap, 999))::DOUBLE AS hours_since_last_txn,
       coalesce(gap = 0, false)::INT AS is_rapid_succession, txns_same_day,
       coalesce(gap < 0, false) AS is_late
FROM (SELECT transaction_id, {EPOCH_HOUR} - max({EPOCH_HOUR}) OVER (
                 PARTITION BY from_account ORDER BY transaction_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap,
             row_number() OVER (PARTITION BY from_account, transaction_date
                                ORDER BY transaction_id) AS txns_same_day
      FROM processed_transactions)
"""

DAILY_VOLUME = f"""
SELECT from_account, transaction_date, count(*) AS transactions, sum(amount_usd) AS volume_usd,
       max(amount_usd) AS max_amount_usd,
       count(*) FILTER (is_cross_border) AS cross_border_transactions,
       count(*) FILTER {IS_NIGHT} AS unusual_hour_transactions
FROM processed_transactions GROUP BY ALL
"""

ALERT_COUNTS = """
WITH alerts AS (
    SELECT transaction_id, from_account, amount_usd, prediction_timestamp::DATE AS alert_date,
           max(fraud_probability) AS score
    FROM prediction_log JOIN processed_transactions USING (transaction_id)
    WHERE fraud_probability BETWEEN 0.5 AND 1 AND prediction_timestamp IS NOT NULL GROUP BY ALL
)
SELECT from_account, alert_date, count(*) AS alerted_transactions, sum(amount_usd) AS alerted_usd,
       count(*) FILTER (score >= 0.6) AS high_risk_transactions, max(score) AS max_probability
FROM alerts GROUP BY ALL
"""

TRANSFER_LATENESS = """
SELECT txn_timestamp, from_account, to_account, amount_received, list(id) AS raw_ids,
       bool_or(latest < txn_timestamp + INTERVAL 72 HOURS) AS is_on_time
FROM (SELECT *, max(txn_timestamp) OVER (ORDER BY id) AS latest FROM raw_transactions
      WHERE txn_timestamp IS NOT NULL)
GROUP BY ALL
"""

_FROM_SENDER_HISTORY = (
    "FROM past WHERE past.from_account IS NOT DISTINCT FROM a.from_account"
)
SNAPSHOT_FEATURES = f"""
WITH arrivals AS MATERIALIZED (
    SELECT raw_id AS transaction_id, {EPOCH_HOUR} AS clock, * FROM ({CLEANED_TRANSFERS})
), past AS MATERIALIZED (
    SELECT {EPOCH_HOUR} AS clock, * FROM processed_transactions
), profiled AS (
    SELECT a.*, coalesce(COLUMNS('^(account_.*|unique_counterparties)'), 0) AS 'from_\\1',
           coalesce((SELECT 100 * avg((past.amount_usd <= a.amount_usd)::INT) {_FROM_SENDER_HISTORY}), 100)
               AS amount_percentile,
           a.clock - (SELECT max(past.clock) {_FROM_SENDER_HISTORY}) AS gap,
           (SELECT 1 + count(*) {_FROM_SENDER_HISTORY} AND past.transaction_date = a.transaction_date)
               AS txns_same_day,
           (a.amount_usd >= (SELECT coalesce({HIGH_VALUE_THRESHOLD}, 0) FROM past))::INT AS is_high_value
    FROM arrivals a LEFT JOIN ({ACCOUNT_PROFILES}) p
        ON a.from_account IS NOT DISTINCT FROM p.from_account
)
SELECT *, {CALENDAR_COLUMNS},
       if(from_account_min_amount < from_account_max_amount,
          (amount_usd - from_account_avg_amount) / (from_account_std_amount + 1e-6), 0)
           AS amount_z_score,
       (amount_usd % 1000 = 0)::INT AS is_round_amount,
       if(gap < 0, 0, coalesce(gap, 999)) AS hours_since_last_txn,
       (hours_since_last_txn < 1)::INT AS is_rapid_succession, {SIGNAL_COUNT}
FROM profiled
JOIN ({network_features_sql("arrivals", "processed_transactions")}) USING (transaction_id)
"""

SNAPSHOT_PREDICTIONS = f"""
SELECT transaction_id AS raw_id, * EXCLUDE (transaction_id) FROM ({predictions(SNAPSHOT_FEATURES)})
"""
