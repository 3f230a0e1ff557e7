"""DuckDB reference SQL for the ingestion queries."""

TRANSFER_HEADERS = """['Timestamp', 'From Bank', 'From Account', 'To Bank', 'To Account',
    'Amount Received', 'Receiving Currency', 'Amount Paid', 'Payment Currency', 'Payment Format',
    'Is Laundering']"""
ACCOUNT_HEADERS = (
    "['Bank Name', 'Bank ID', 'Account Number', 'Entity ID', 'Entity Name']"
)


def _parse_csv_sql(table: str, required_cols: str, repairs: bool) -> str:
    """Return CTEs for ``headers`` and ``data_lines``, with ``cells`` in ``required_cols`` order."""
    return f"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: if(f[1] = '"', regexp_replace(f[2:], '"("?)', '\\1', 'g'), f)) AS fields
    FROM {table}
), first_lines AS (
    SELECT file_name, line_no AS header_no, fields,
           list_filter(range(1, len(fields) + 1), lambda i: fields[i] = 'Account') AS doubled,
           coalesce(doubled[2], list_position(fields, 'Account.1')) AS receiver,
           {repairs} AND doubled[1] IS NOT NULL AND receiver IS NOT NULL AS header_repaired
    FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
), repaired AS (
    SELECT file_name, header_no, header_repaired, list_transform(fields, lambda f, i: CASE
               WHEN header_repaired AND i = doubled[1] THEN 'From Account'
               WHEN header_repaired AND i = receiver THEN 'To Account' ELSE f END) AS names
    FROM first_lines
), headers AS (
    SELECT *, list_filter({required_cols}, lambda n: NOT list_contains(names, n)) AS missing,
           len(missing) = 0 AS accepted
    FROM repaired
), data_lines AS (
    SELECT file_name, line_no, line_text, accepted, len(fields) = len(names) AS is_whole,
           list_transform({required_cols}, lambda n: nullif(fields[list_position(names, n)], '')) AS cells
    FROM split JOIN headers USING (file_name)
    WHERE line_no > header_no AND replace(line_text, ' ', '') <> ''
)"""


def _parse_amount_sql(field_expr: str) -> str:
    is_plain_decimal = f"regexp_full_match({field_expr}, '-?[0-9]+([.][0-9]+)?')"
    return f"if({is_plain_decimal}, try_cast({field_expr} AS DECIMAL(18, 2)), NULL)"


def _parse_timestamp_sql(pattern: str) -> str:
    parsed = f"try_strptime(cells[1], '{pattern}')"
    return f"if(strftime({parsed}, '{pattern}') = cells[1] AND year({parsed}) > 0, {parsed}, NULL)"


ACCOUNT_LINE_CTES = _parse_csv_sql("account_csv", ACCOUNT_HEADERS, repairs=False)
TRANSFER_LINE_CTES = f"""{_parse_csv_sql("transaction_csv", TRANSFER_HEADERS, repairs=True)}, judged AS (
    SELECT file_name, line_no, line_text,
           coalesce({_parse_timestamp_sql("%Y/%m/%d %H:%M")}, {_parse_timestamp_sql("%Y-%m-%d %H:%M:%S")}) AS txn_timestamp,
           cells[2] AS from_bank, cells[3] AS from_account,
           cells[4] AS to_bank, cells[5] AS to_account,
           {_parse_amount_sql("cells[6]")} AS amount_received, cells[7] AS receiving_currency,
           {_parse_amount_sql("cells[8]")} AS amount_paid, cells[9] AS payment_currency,
           cells[10] AS payment_format, cells[11] = '1' AS is_laundering,
           CASE WHEN NOT is_whole THEN 'field_count'
                WHEN txn_timestamp IS NULL THEN 'bad_timestamp'
                WHEN cells[6] IS NOT NULL AND amount_received IS NULL THEN 'bad_amount'
                WHEN cells[8] IS NOT NULL AND amount_paid IS NULL THEN 'bad_amount'
                WHEN coalesce(cells[11], '') NOT IN ('0', '1') THEN 'bad_label' END AS reason
    FROM data_lines WHERE accepted
)"""

LOADED_TRANSFERS = f"""
WITH {TRANSFER_LINE_CTES}
SELECT * EXCLUDE (line_no, line_text, reason) FROM judged WHERE reason IS NULL
"""

LOADED_ACCOUNTS = f"""
WITH {ACCOUNT_LINE_CTES}
SELECT file_name, cells[1] AS bank_name, cells[2] AS bank_id, cells[3] AS account_number,
       cells[4] AS entity_id, cells[5] AS entity_name
FROM data_lines WHERE accepted AND is_whole
"""

HEADER_CHECKS = f"""
SELECT feed, file_name, header_repaired,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, accepted
FROM ((WITH {TRANSFER_LINE_CTES} SELECT 'transactions' AS feed, * FROM headers)
      UNION ALL (WITH {ACCOUNT_LINE_CTES} SELECT 'accounts' AS feed, * FROM headers))
"""

QUARANTINED_LINES = f"""
WITH {TRANSFER_LINE_CTES}
SELECT file_name, line_text, reason FROM judged WHERE reason IS NOT NULL
"""

LINE_RECONCILIATION = f"""
WITH {TRANSFER_LINE_CTES}, counted AS (
    SELECT file_name, count(d.line_no) AS source_rows,
           count(j.line_no) FILTER (reason IS NULL) AS stored_rows,
           count(reason) AS quarantined_rows,
           count(d.line_no) FILTER (NOT h.accepted) AS rejected_rows
    FROM headers h LEFT JOIN data_lines d USING (file_name)
    LEFT JOIN judged j USING (file_name, line_no)
    GROUP BY file_name
)
SELECT *, stored_rows = source_rows AS counts_match FROM counted
"""

RELOAD_STAGES = f"""
WITH {TRANSFER_LINE_CTES}, files AS (
    SELECT file_name, accepted, count(line_no) AS stored,
           coalesce(sum(amount_received), 0)::DECIMAL(38, 2) AS total
    FROM headers
    LEFT JOIN (SELECT file_name, line_no, amount_received FROM judged WHERE reason IS NULL)
        USING (file_name)
    GROUP BY file_name, accepted
), chosen AS (
    SELECT *, accepted AND row_number() OVER (
        ORDER BY accepted DESC, stored DESC, file_name) = 1 AS purged
    FROM files
)
SELECT file_name, purged, stored AS rows_before, if(purged, 0, stored) AS rows_after_purge,
       stored AS rows_after_reload, total AS total_amount_received,
       accepted::BIGINT + purged::BIGINT AS successful_runs
FROM chosen
"""

BATCH_SIZES = """
SELECT batch_id, count(*) AS stored_rows, min(ingestion_timestamp) AS loaded_at
FROM raw_transactions GROUP BY batch_id
"""

PURGED_BATCHES = """
WITH outcomes AS (
    SELECT batch_id, bool_and(run_status <> 'SUCCESS') AS is_partial FROM run_events GROUP BY 1
)
SELECT batch_id, count(*) AS rows_before, coalesce(is_partial, false) AS purged,
       if(is_partial, 0, count(*)) AS rows_after
FROM raw_transactions LEFT JOIN outcomes USING (batch_id) GROUP BY batch_id, is_partial
"""

ACCOUNT_TABLE_STAGES = f"""
SELECT *, 'id,bank_name,bank_id,account_number,entity_id,entity_name,batch_id,ingestion_timestamp'
    AS column_names
FROM (SELECT 'before' AS stage, count(*) AS row_count,
             count(DISTINCT account_number) AS distinct_accounts FROM raw_accounts
      UNION ALL SELECT 'recreated', 0, 0
      UNION ALL SELECT 'reloaded', count(*), count(DISTINCT account_number)
      FROM ({LOADED_ACCOUNTS}))
"""


def _current_events_sql(partition_key: str) -> str:
    return f"""(
    SELECT *, date_sub('second', started_at, finished_at) AS duration_seconds FROM run_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {partition_key} ORDER BY run_status IN ('SUCCESS', 'FAILED') DESC, event_id DESC))"""


BATCH_RECONCILIATION = f"""
WITH batches AS (
    SELECT table_name, batch_id, count(*) AS stored_rows, min(ingestion_timestamp) AS loaded_at
    FROM (SELECT 'raw_transactions' AS table_name, * FROM raw_transactions
          UNION ALL BY NAME SELECT 'raw_accounts' AS table_name, * FROM raw_accounts)
    GROUP BY ALL
)
SELECT batches.*, coalesce(e.run_status, 'UNLOGGED') AS run_status,
       rows_processed - coalesce(rows_failed, 0) AS claimed_rows,
       coalesce(e.run_status = 'SUCCESS' AND claimed_rows = stored_rows, false) AS is_complete
FROM batches LEFT JOIN {_current_events_sql("batch_id")} e USING (batch_id)
"""

CURRENT_RUNS = f"""
SELECT run_id, job_name, run_status, started_at, finished_at, duration_seconds, rows_processed,
       rows_failed, error_message, batch_id
FROM {_current_events_sql("run_id")}
"""

DAILY_RUN_HEALTH = f"""
SELECT job_name, started_at::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (run_status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (run_status = 'FAILED') AS failed_runs,
       runs - successful_runs - failed_runs AS unfinished_runs,
       coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
       coalesce(sum(rows_failed), 0)::BIGINT AS rows_failed,
       max(duration_seconds) AS max_duration_seconds
FROM ({CURRENT_RUNS}) GROUP BY 1, 2
"""
