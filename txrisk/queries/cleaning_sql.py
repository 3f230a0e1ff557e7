"""DuckDB reference SQL for the cleaning queries."""

from txrisk.queries.ingestion_sql import PURGED_BATCHES

CLASSIFIED_BRONZE = """
SELECT r.*, currency IS NOT NULL AS currency_known,
       coalesce(e.usd_rate, 1)::DECIMAL(18, 6) AS rate,
       try_cast(round(amount_received::DECIMAL(20, 2) * rate, 2) AS DECIMAL(18, 2)) AS amount_usd,
       CASE WHEN id > min(id) OVER (
                PARTITION BY txn_timestamp, from_account, to_account, amount_received)
                THEN 'duplicate'
            WHEN coalesce(amount_received, 0) <= 0 THEN 'invalid'
            WHEN txn_timestamp IS NULL OR amount_usd IS NULL THEN 'error'
            ELSE 'kept' END AS outcome
FROM raw_transactions r LEFT JOIN exchange_rates e ON currency = receiving_currency
"""

_VALID_TRANSFERS = f"""
SELECT id AS raw_id, row_number() OVER (ORDER BY txn_timestamp, id) AS transaction_id,
       txn_timestamp::DATE AS transaction_date, hour(txn_timestamp)::INT AS transaction_hour,
       from_bank, from_account, to_bank, to_account, amount_usd,
       amount_received AS original_amount, receiving_currency AS original_currency, payment_format,
       coalesce(from_bank <> to_bank, true) AS is_cross_border,
       coalesce(payment_currency <> receiving_currency, true) AS currency_mismatch, is_laundering
FROM ({CLASSIFIED_BRONZE}) WHERE outcome = 'kept'
"""

NUMBERED_TRANSFERS = f"SELECT * EXCLUDE (raw_id) FROM ({_VALID_TRANSFERS})"

CLEANED_TRANSFERS = f"SELECT * EXCLUDE (transaction_id) FROM ({_VALID_TRANSFERS})"

EXTENDED_SILVER = f"""
SELECT * FROM processed_transactions
UNION ALL BY NAME
SELECT * REPLACE (
    transaction_id + (SELECT coalesce(max(transaction_id), 0) FROM processed_transactions)
    AS transaction_id)
FROM ({_VALID_TRANSFERS})
"""

# Restored rows have no guaranteed ID, so post-purge IDs are excluded.
SILVER_CHANGES_BY_PURGE = f"""
WITH remaining AS (
    FROM raw_transactions ANTI JOIN (FROM ({PURGED_BATCHES}) WHERE purged) USING (batch_id)
), earlier AS ({_VALID_TRANSFERS}), later AS ({_VALID_TRANSFERS.replace("FROM raw_transactions", "FROM remaining")})
SELECT raw_id, if(raw_id IN (SELECT raw_id FROM later), 'kept', 'removed') AS change_kind,
       transaction_id AS old_transaction_id, * EXCLUDE (raw_id, transaction_id)
FROM earlier
UNION ALL
SELECT raw_id, 'restored', NULL, * EXCLUDE (raw_id, transaction_id)
FROM later ANTI JOIN earlier USING (raw_id)
"""

SILVER_PAGES = """
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY transaction_id) - 1 AS skipped FROM processed_transactions
)
SELECT skipped // 500000 * 500000 AS page_offset, skipped % 500000 + 1 AS row_in_page,
       count(*) OVER (PARTITION BY skipped // 500000) AS page_rows, * EXCLUDE (skipped)
FROM numbered
"""

DUPLICATE_GROUPS = """
SELECT min(id) AS survivor_id, txn_timestamp, from_account, to_account, amount_received,
       count(*) AS copies, count(DISTINCT batch_id) AS batches,
       count(DISTINCT (from_bank, to_bank, receiving_currency, amount_paid, payment_currency,
                       payment_format, is_laundering)) > 1 AS has_conflict,
       count(DISTINCT is_laundering) = 2 AS label_conflict
FROM raw_transactions GROUP BY ALL HAVING count(*) > 1
"""

STEP_COUNTS = f"""
SELECT batch_id, count(*) AS raw_rows,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
       count(*) FILTER (outcome = 'invalid') AS invalid_amount_rows,
       count(*) FILTER (outcome = 'error') AS error_rows,
       count(*) FILTER (outcome = 'kept') AS kept_rows,
       count(*) FILTER (outcome = 'kept' AND NOT currency_known) AS unknown_currency_rows
FROM ({CLASSIFIED_BRONZE}) GROUP BY batch_id
"""

UNKNOWN_CURRENCIES = f"""
WITH counted AS (
    SELECT receiving_currency, count(*) AS transactions,
           (sum(count(*)) OVER ())::BIGINT AS total_unknown
    FROM ({CLASSIFIED_BRONZE}) WHERE outcome IN ('kept', 'error') AND NOT currency_known GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY transactions DESC, receiving_currency))::INT AS currency_rank, *
FROM counted WHERE receiving_currency IS NOT NULL QUALIFY currency_rank <= 5
"""

VOLUME_BY_CURRENCY = f"""
SELECT receiving_currency, currency_known, rate AS usd_rate, count(*) AS transactions,
       sum(amount_received) AS original_volume, sum(amount_usd) AS usd_volume,
       count(*) FILTER (amount_usd = 0) AS zero_usd_transactions
FROM ({CLASSIFIED_BRONZE}) WHERE outcome = 'kept' GROUP BY ALL
"""

TOP_SENDERS = f"""
SELECT (row_number() OVER (ORDER BY sum(amount_usd) DESC, from_account))::INT AS sender_rank,
       from_account, sum(amount_usd) AS total_volume_usd, count(*) AS transactions,
       count(DISTINCT to_account) AS unique_counterparties,
       count(*) FILTER (is_laundering) AS laundering_transactions,
       100 * avg(is_cross_border::INT) AS cross_border_pct
FROM ({_VALID_TRANSFERS}) WHERE from_account IS NOT NULL GROUP BY from_account QUALIFY sender_rank <= 20
"""

SILVER_QUALITY = """
SELECT count(*) AS total_rows, count(*) FILTER (is_laundering) AS laundering_rows,
       count(*) - count(is_laundering) AS unlabelled_rows,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) FILTER (from_account IS NULL OR to_account IS NULL) AS missing_account_rows,
       count(*) - (SELECT count(*) FROM (
           SELECT DISTINCT * EXCLUDE (transaction_id, processed_timestamp)
           FROM processed_transactions)) AS repeated_rows,
       count(*) = 0 AS is_empty
FROM processed_transactions
"""

LATEST_ACCOUNTS = """
SELECT account_number AS account_id, bank_name, bank_id, entity_id, entity_name FROM raw_accounts
WHERE account_number IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY account_number)
"""

ACCOUNTS_WITH_TOTALS = f"""
SELECT a.*, count(transaction_id) AS total_transactions,
       coalesce(sum(amount_usd), 0) AS total_volume_usd
FROM ({LATEST_ACCOUNTS}) a LEFT JOIN processed_transactions ON from_account = account_id
GROUP BY ALL
"""

UNREGISTERED_ACCOUNTS = """
SELECT account_id, count(sent) AS sent_transactions, coalesce(sum(sent), 0) AS sent_usd,
       count(received) AS received_transactions, coalesce(sum(received), 0) AS received_usd,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (SELECT from_account AS account_id, amount_usd AS sent, * FROM processed_transactions
      UNION ALL BY NAME
      SELECT to_account AS account_id, amount_usd AS received, * FROM processed_transactions)
ANTI JOIN raw_accounts ON account_id = account_number
WHERE account_id IS NOT NULL GROUP BY account_id
"""

BANK_FLOWS = """
WITH banks AS (
    SELECT bank_id, arg_max(bank_name, id) AS name FROM raw_accounts
    WHERE bank_name IS NOT NULL GROUP BY bank_id
)
SELECT from_bank, to_bank, payer.name AS from_bank_name, payee.name AS to_bank_name,
       count(*) AS transactions, sum(amount_usd) AS volume_usd,
       count(*) FILTER (currency_mismatch) AS mismatch_transactions,
       count(*) FILTER (is_laundering) AS laundering_transactions,
       coalesce(sum(amount_usd) FILTER (is_laundering), 0) AS laundering_usd
FROM processed_transactions
LEFT JOIN banks payer ON payer.bank_id = from_bank LEFT JOIN banks payee ON payee.bank_id = to_bank
GROUP BY ALL
"""
