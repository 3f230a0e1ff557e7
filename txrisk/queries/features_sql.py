"""DuckDB reference SQL for the feature and graph queries."""

from txrisk.queries.cleaning_sql import EXTENDED_SILVER
from txrisk.schemas import MODEL_FEATURES

SILVER = "processed_transactions"
EPOCH_HOUR = "((transaction_date - DATE '1970-01-01') * 24 + transaction_hour)"
IS_NIGHT = "(transaction_hour < 6 OR transaction_hour > 22)"
CALENDAR_COLUMNS = f"""
    sin(2 * pi() * transaction_hour / 24) AS hour_sin,
    cos(2 * pi() * transaction_hour / 24) AS hour_cos,
    (isodow(transaction_date) - 1)::INT AS day_of_week,
    sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
    (day_of_week IN (5, 6))::INT AS is_weekend,
    (transaction_hour BETWEEN 9 AND 17)::INT AS is_business_hours,
    {IS_NIGHT}::INT AS is_unusual_hour"""
SIGNAL_COUNT = """is_unusual_hour + is_high_value + is_cross_border::INT + currency_mismatch::INT
    + is_round_amount + is_rapid_succession AS suspicious_signal_count"""
# Widen the decimal scale so the interpolated quantile is not truncated to cents.
HIGH_VALUE_THRESHOLD = "quantile_cont(amount_usd::DECIMAL(30, 10), 0.95)"
MODEL_FEATURE_COLUMNS = ", ".join(
    f"{name}::{dtype} AS {name}" for name, dtype in MODEL_FEATURES.items()
)


def _profiles_sql(table: str) -> str:
    return f"""
SELECT from_account, count(*) AS account_total_transactions,
       sum(amount_usd) AS account_total_volume, avg(amount_usd) AS account_avg_amount,
       coalesce(stddev_samp(amount_usd), 0) AS account_std_amount,
       min(amount_usd) AS account_min_amount, max(amount_usd) AS account_max_amount,
       count(DISTINCT to_account) AS unique_counterparties,
       100 * avg(is_cross_border::INT) AS account_cross_border_pct,
       100 * avg({IS_NIGHT}::INT) AS account_unusual_hour_pct
FROM {table} GROUP BY from_account"""


def _amount_features_sql(table: str, page_expr: str = "0") -> str:
    return f"""
SELECT transaction_id, avg(amount_usd) OVER sender AS from_account_avg_amount,
       coalesce(stddev_samp(amount_usd) OVER sender, 0) AS from_account_std_amount,
       (min(amount_usd) OVER sender)::DOUBLE AS from_account_min_amount,
       (max(amount_usd) OVER sender)::DOUBLE AS from_account_max_amount,
       count(*) OVER sender AS from_account_total_transactions,
       (sum(amount_usd) OVER sender)::DOUBLE AS from_account_total_volume,
       count(DISTINCT to_account) OVER sender AS from_unique_counterparties,
       100 * avg(is_cross_border::INT) OVER sender AS from_account_cross_border_pct,
       100 * avg({IS_NIGHT}::INT) OVER sender AS from_account_unusual_hour_pct,
       (amount_usd * count(*) OVER sender - sum(amount_usd) OVER sender)::DOUBLE
           / count(*) OVER sender / (from_account_std_amount + 1e-6) AS amount_z_score,
       50 * (rank() OVER rising + count(*) OVER rising) / count(*) OVER sender AS amount_percentile,
       (amount_usd % 1000 = 0)::INT AS is_round_amount,
       (amount_usd >= {HIGH_VALUE_THRESHOLD} OVER (PARTITION BY {page_expr}))::INT AS is_high_value
FROM {table}
WINDOW sender AS (PARTITION BY {page_expr}, from_account),
       rising AS (PARTITION BY {page_expr}, from_account ORDER BY amount_usd)"""


def _velocity_features_sql(
    table: str, page_expr: str = "0", tie_break: str = "transaction_id"
) -> str:
    return f"""
SELECT transaction_id,
       coalesce({EPOCH_HOUR} - lag({EPOCH_HOUR}) OVER (
           PARTITION BY {page_expr}, from_account
           ORDER BY transaction_date, transaction_hour, {tie_break}), 999)::DOUBLE
           AS hours_since_last_txn,
       (hours_since_last_txn < 1)::INT AS is_rapid_succession,
       row_number() OVER (PARTITION BY {page_expr}, from_account, transaction_date
                          ORDER BY transaction_hour, {tie_break}) AS txns_same_day
FROM {table}"""


def _edges_sql(table: str) -> str:
    return f"""
SELECT from_account, to_account, sum(amount_usd) AS total_amount, count(*) AS transactions
FROM {table} WHERE from_account IS NOT NULL AND to_account IS NOT NULL GROUP BY ALL"""


def _nodes_sql(table: str) -> str:
    return f"""
SELECT account_id, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree,
       coalesce(in_edges, 0) AS in_edges, coalesce(out_edges, 0) AS out_edges, out_weight
FROM (SELECT from_account AS account_id, sum(total_amount) AS out_degree, count(*) AS out_edges,
             sum(total_amount) FILTER (total_amount > 0) AS out_weight
      FROM ({_edges_sql(table)}) GROUP BY 1)
FULL JOIN (SELECT to_account AS account_id, sum(total_amount) AS in_degree, count(*) AS in_edges
           FROM ({_edges_sql(table)}) GROUP BY 1) USING (account_id)"""


def _pagerank_sql(table: str, settled_change: str = "n * 1e-6") -> str:
    return f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n FROM ({_nodes_sql(table)})
), links AS MATERIALIZED (
    SELECT from_account, to_account, total_amount::DOUBLE / out_weight::DOUBLE AS portion
    FROM ({_edges_sql(table)}) JOIN nodes ON account_id = from_account WHERE total_amount > 0
), walk(rounds, account_id, pagerank, change) AS (
    SELECT 0, account_id, 1 / n, 'infinity'::DOUBLE FROM nodes
    UNION ALL
    SELECT rounds + 1, account_id, next_rank, sum(abs(next_rank - pagerank)) OVER ()
    FROM (SELECT *, 0.15 / n + 0.85 * (coalesce(received, 0)
                 + sum(if(out_weight IS NULL, pagerank, 0)) OVER () / n) AS next_rank
          FROM walk JOIN nodes USING (account_id)
          LEFT JOIN (SELECT to_account, sum(pagerank * portion) AS received
                     FROM walk JOIN links ON account_id = from_account GROUP BY 1)
              ON account_id = to_account
          WHERE change >= {settled_change})
)
SELECT * FROM walk JOIN nodes USING (account_id) QUALIFY rounds = max(rounds) OVER ()"""


def network_features_sql(table: str, graph_table: str) -> str:
    """Return SQL for the network features of ``table``, using a graph built on ``graph_table``."""
    return f"""
WITH ranks AS MATERIALIZED ({_pagerank_sql(graph_table)})
SELECT transaction_id, coalesce(payer.pagerank, 0) AS from_pagerank,
       coalesce(payee.pagerank, 0) AS to_pagerank,
       coalesce(payer.out_degree, 0)::DOUBLE AS from_out_degree,
       coalesce(payee.in_degree, 0)::DOUBLE AS to_in_degree,
       from_pagerank / (to_pagerank + 1e-8) AS pagerank_ratio
FROM {table} LEFT JOIN ranks payer ON payer.account_id = from_account
LEFT JOIN ranks payee ON payee.account_id = to_account"""


def _flagged_transfers_sql(table: str) -> str:
    return f"""
SELECT *, {CALENDAR_COLUMNS}, {SIGNAL_COUNT} FROM {table}
JOIN ({_amount_features_sql(table)}) USING (transaction_id)
JOIN ({_velocity_features_sql(table)}) USING (transaction_id)"""


def gold_features(table: str) -> str:
    """Return SQL for the label and all model features of each transfer in ``table``."""
    return f"""
SELECT transaction_id, is_laundering, {MODEL_FEATURE_COLUMNS}
FROM ({_flagged_transfers_sql(table)})
JOIN ({network_features_sql(table, table)}) USING (transaction_id)"""


GOLD_FEATURES = gold_features(SILVER)
FLAGGED_TRANSFERS = _flagged_transfers_sql(SILVER)
ACCOUNT_PROFILES = _profiles_sql(SILVER)
TEMPORAL_FEATURES = f"SELECT transaction_id, {CALENDAR_COLUMNS} FROM {SILVER}"
AMOUNT_FEATURES = _amount_features_sql(SILVER)
VELOCITY_FEATURES = _velocity_features_sql(SILVER)
NETWORK_FEATURES = network_features_sql(SILVER, SILVER)
TRANSFER_EDGES = _edges_sql(SILVER)
NODE_DEGREES = f"SELECT * EXCLUDE (out_weight) FROM ({_nodes_sql(SILVER)})"
ACCOUNT_RANKS = f"SELECT account_id, pagerank, rounds FROM ({_pagerank_sql(SILVER)})"

FIXED_POINT_RANKS = f"""
WITH extended AS MATERIALIZED ({EXTENDED_SILVER})
SELECT account_id, pagerank, account_id NOT IN (SELECT account_id FROM ({NODE_DEGREES})) AS is_new
FROM ({_pagerank_sql("extended", settled_change="1e-7 / n")})
"""

GRAPH_SUMMARY = f"""
WITH edges AS ({TRANSFER_EDGES})
SELECT count(*) AS node_count, (SELECT count(*) FROM edges) AS edge_count,
       (SELECT count(*) FROM edges WHERE from_account = to_account) AS self_loop_count,
       count(*) - count(out_weight) AS dangling_count,
       (SELECT coalesce(sum(total_amount), 0) FROM edges) AS total_weight,
       (SELECT count(*) - count(from_account || to_account) FROM {SILVER}) AS skipped_rows
FROM ({_nodes_sql(SILVER)})
"""

UPDATED_PROFILES = f"""
WITH extended AS ({EXTENDED_SILVER}), kinds AS (
    SELECT from_account AS sender, CASE count(raw_id)
        WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM extended GROUP BY 1
)
SELECT * EXCLUDE (sender) FROM ({_profiles_sql("extended")})
JOIN kinds ON sender IS NOT DISTINCT FROM from_account
"""

CHANGED_VELOCITY = f"""
WITH extended AS MATERIALIZED ({EXTENDED_SILVER}), changed AS (
    {_velocity_features_sql("extended", tie_break="raw_id NULLS FIRST, transaction_id")}
    EXCEPT {VELOCITY_FEATURES}
)
SELECT if(raw_id IS NULL, 'history', 'new') AS origin, coalesce(raw_id, transaction_id) AS row_id,
       hours_since_last_txn, is_rapid_succession, txns_same_day
FROM changed JOIN extended USING (transaction_id)
"""

SUSPICIOUS_SIGNALS = f"""
SELECT transaction_id, is_unusual_hour, is_high_value, is_cross_border::INT AS is_cross_border,
       currency_mismatch::INT AS currency_mismatch, is_round_amount, is_rapid_succession,
       suspicious_signal_count
FROM ({FLAGGED_TRANSFERS})
"""

HIGH_VALUE_SUMMARY = f"""
SELECT count(*) AS transactions, any_value(threshold)::DOUBLE AS threshold_usd,
       count(*) FILTER (amount_usd >= threshold) AS high_value_transactions,
       coalesce(sum(amount_usd) FILTER (amount_usd >= threshold), 0) AS high_value_usd
FROM (SELECT amount_usd, {HIGH_VALUE_THRESHOLD} OVER () AS threshold FROM {SILVER})
"""


def paged_features_sql(page_size: int) -> str:
    """Return SQL that computes features within each page of ``page_size`` rows."""
    return f"""
WITH paged AS (
    SELECT *, row_number() OVER (ORDER BY transaction_id) AS row_position,
           (row_position - 1) // {page_size} AS page_no
    FROM {SILVER}
)
SELECT transaction_id, row_position, page_no, amount_percentile, is_high_value,
       hours_since_last_txn, is_rapid_succession, txns_same_day
FROM paged JOIN ({_amount_features_sql("paged", "page_no")}) USING (transaction_id)
JOIN ({_velocity_features_sql("paged", "page_no")}) USING (transaction_id)"""


PAGED_FEATURES = paged_features_sql(500_000)

PRIOR_FEATURES = f"""
SELECT transaction_id, count(*) OVER past AS prior_transactions,
       coalesce(sum(amount_usd) OVER past, 0) AS prior_volume,
       coalesce(avg(amount_usd) OVER past, 0) AS prior_avg_amount,
       if(min(amount_usd) OVER past < max(amount_usd) OVER past,
          stddev_samp(amount_usd) OVER past, 0) AS prior_std_amount,
       count(DISTINCT to_account) OVER past AS prior_counterparties,
       coalesce(100 * avg(is_cross_border::INT) OVER past, 0) AS prior_cross_border_pct,
       coalesce(100 * avg({IS_NIGHT}::INT) OVER past, 0) AS prior_unusual_hour_pct,
       if(prior_std_amount > 0, (amount_usd - prior_avg_amount) / (prior_std_amount + 1e-6), 0)
           AS prior_z_score
FROM {SILVER}
WINDOW past AS (PARTITION BY from_account
                ORDER BY transaction_date, transaction_hour, transaction_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
