"""DuckDB reference SQL for the ML queries that do not train a model."""

from txrisk.queries.features_sql import FLAGGED_TRANSFERS

SIGNAL_RATES = f"""
WITH counted AS (
    SELECT suspicious_signal_count, count(*) AS transactions,
           count(is_laundering) AS labelled_transactions,
           count(*) FILTER (is_laundering) AS laundering_transactions
    FROM ({FLAGGED_TRANSFERS}) GROUP BY 1
)
SELECT *,
       coalesce(laundering_transactions / nullif(labelled_transactions, 0), 0) AS laundering_rate,
       coalesce(sum(laundering_transactions) OVER flagged
                / nullif(sum(labelled_transactions) OVER flagged, 0), 0) AS rule_precision,
       coalesce(sum(laundering_transactions) OVER flagged
                / nullif(sum(laundering_transactions) OVER (), 0), 0) AS rule_recall
FROM counted WINDOW flagged AS (ORDER BY suspicious_signal_count DESC)
"""

CLASS_BALANCE = """
WITH classes AS (
    SELECT is_laundering, count(*) AS class_rows,
           class_rows - round(0.2 * class_rows)::BIGINT AS train_rows,
           class_rows - train_rows AS test_rows
    FROM processed_transactions WHERE is_laundering IS NOT NULL GROUP BY 1
)
SELECT *, class_rows / sum(class_rows) OVER () AS class_share,
       sum(train_rows) OVER () / (2 * train_rows) AS balanced_weight,
       if(is_laundering, (sum(train_rows) OVER () - train_rows) / train_rows, 1) AS boosting_weight
FROM classes
"""
