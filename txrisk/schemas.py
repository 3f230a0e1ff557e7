"""Schemas of the jobs' input and output tables, as ordered mappings of column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
LOGGED_SCORE_TYPE = "decimal(7,6)"
LABEL = "is_laundering"
LAST_INCREMENT = "last_increment"


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


RAW_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

INGESTION_METADATA = {"batch_id": "string", "ingestion_timestamp": "timestamp_ntz"}

TRANSFER_FIELDS = {
    "txn_timestamp": "timestamp_ntz",
    "from_bank": "string",
    "from_account": "string",
    "to_bank": "string",
    "to_account": "string",
    "amount_received": MONEY_TYPE,
    "receiving_currency": "string",
    "amount_paid": MONEY_TYPE,
    "payment_currency": "string",
    "payment_format": "string",
    "is_laundering": "boolean",
}
RAW_TRANSACTIONS = {"id": "bigint", **TRANSFER_FIELDS, **INGESTION_METADATA}

ACCOUNT_FIELDS = {
    "bank_name": "string",
    "bank_id": "string",
    "account_number": "string",
    "entity_id": "string",
    "entity_name": "string",
}
RAW_ACCOUNTS = {"id": "bigint", **ACCOUNT_FIELDS, **INGESTION_METADATA}

EXCHANGE_RATES = {"currency": "string", "usd_rate": "decimal(18,6)"}

CLEANED_FIELDS = {
    "transaction_date": "date",
    "transaction_hour": "int",
    "from_bank": "string",
    "from_account": "string",
    "to_bank": "string",
    "to_account": "string",
    "amount_usd": MONEY_TYPE,
    "original_amount": MONEY_TYPE,
    "original_currency": "string",
    "payment_format": "string",
    "is_cross_border": "boolean",
    "currency_mismatch": "boolean",
    "is_laundering": "boolean",
}

# Legacy silver schema that predates the original amount and currency columns.
PROCESSED_TRANSACTIONS = {
    "transaction_id": "bigint",
    **{
        name: sql_type
        for name, sql_type in CLEANED_FIELDS.items()
        if not name.startswith("original_")
    },
    "processed_timestamp": "timestamp_ntz",
}

# The bronze ID and exact timestamp let later loads deduplicate against existing silver rows.
SILVER_TRANSACTIONS = {
    "transaction_id": "bigint",
    **CLEANED_FIELDS,
    "processed_timestamp": "timestamp_ntz",
    "raw_id": "bigint",
    "txn_timestamp": "timestamp_ntz",
    "load_no": "bigint",
}

PROCESSED_ACCOUNTS = {
    "account_id": "string",
    "bank_name": "string",
    "bank_id": "string",
    "entity_id": "string",
    "entity_name": "string",
    "total_transactions": "bigint",
    "total_volume_usd": MONEY_TOTAL_TYPE,
    "processed_timestamp": "timestamp_ntz",
}

# Input features for all models, in feature vector order.
MODEL_FEATURES = {
    "amount_usd": "double",
    "is_cross_border": "int",
    "currency_mismatch": "int",
    "hour_sin": "double",
    "hour_cos": "double",
    "day_of_week": "int",
    "dow_sin": "double",
    "dow_cos": "double",
    "is_weekend": "int",
    "is_business_hours": "int",
    "is_unusual_hour": "int",
    "from_account_avg_amount": "double",
    "from_account_std_amount": "double",
    "from_account_min_amount": "double",
    "from_account_max_amount": "double",
    "from_account_total_transactions": "bigint",
    "from_account_total_volume": "double",
    "from_unique_counterparties": "bigint",
    "from_account_cross_border_pct": "double",
    "from_account_unusual_hour_pct": "double",
    "amount_z_score": "double",
    "amount_percentile": "double",
    "is_round_amount": "int",
    "is_high_value": "int",
    "hours_since_last_txn": "double",
    "is_rapid_succession": "int",
    "txns_same_day": "bigint",
    "from_pagerank": "double",
    "to_pagerank": "double",
    "from_out_degree": "double",
    "to_in_degree": "double",
    "pagerank_ratio": "double",
    "suspicious_signal_count": "int",
}
GOLD_FEATURES = {**SILVER_TRANSACTIONS, **MODEL_FEATURES}

SCORING_MODEL = {
    "feature_name": "string",
    "feature_index": "int",
    "center": "double",
    "spread": "double",
    "coefficient": "double",
}

PREDICTION_LOG = {
    "prediction_id": "bigint",
    "transaction_id": "bigint",
    "model_version": "string",
    "fraud_probability": LOGGED_SCORE_TYPE,
    "prediction_timestamp": "timestamp_ntz",
}
DECISION = {
    "fraud_probability": "double",
    "fraud_prediction": "boolean",
    "risk_level": "string",
}
PREDICTIONS = {**PREDICTION_LOG, "fraud_prediction": "boolean", "risk_level": "string"}

SCORE_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "threshold": "double",
    "payload": "string",
}
SCORE_RESPONSES = {
    "request_id": "bigint",
    "accepted": "boolean",
    "fraud_probability": "double",
    "is_laundering": "boolean",
    "threshold": "double",
    "risk_level": "string",
    "model_version": "string",
}

RUN_EVENTS = {
    "event_id": "bigint",
    "run_id": "bigint",
    "job_name": "string",
    "run_status": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "rows_processed": "bigint",
    "rows_failed": "bigint",
    "error_message": "string",
    "batch_id": "string",
}
RUN_AUDIT = {
    "run_id": "bigint",
    "job_name": "string",
    "run_status": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "duration_seconds": "bigint",
    "rows_processed": "bigint",
    "rows_failed": "bigint",
    "error_message": "string",
    "batch_id": "string",
    "event_id": "bigint",
}

# Per-sender aggregates that can be updated incrementally and are used to derive account profiles.
SENDER_TOTALS = {
    "from_account": "string",
    "account_total_transactions": "bigint",
    "account_total_volume": MONEY_TOTAL_TYPE,
    "account_min_amount": MONEY_TYPE,
    "account_max_amount": MONEY_TYPE,
    "unique_counterparties": "bigint",
    "squared_deviations": "double",
    "cross_border_transactions": "bigint",
    "unusual_hour_transactions": "bigint",
    "last_hour": "bigint",
}
ACCOUNT_PROFILES = {
    "from_account": "string",
    "account_total_transactions": "bigint",
    "account_total_volume": MONEY_TOTAL_TYPE,
    "account_avg_amount": "double",
    "account_std_amount": "double",
    "account_min_amount": MONEY_TYPE,
    "account_max_amount": MONEY_TYPE,
    "unique_counterparties": "bigint",
    "account_cross_border_pct": "double",
    "account_unusual_hour_pct": "double",
}

SENDER_DAY = {"from_account": "string", "transaction_date": "date"}
VELOCITY_FEATURES = {
    "hours_since_last_txn": "double",
    "is_rapid_succession": "int",
    "txns_same_day": "bigint",
}
DAILY_VOLUME = {
    **SENDER_DAY,
    "transactions": "bigint",
    "volume_usd": MONEY_TOTAL_TYPE,
    "max_amount_usd": MONEY_TYPE,
    "cross_border_transactions": "bigint",
    "unusual_hour_transactions": "bigint",
}

ACCOUNT_PAIR = {"from_account": "string", "to_account": "string"}
EDGES = {**ACCOUNT_PAIR, "total_amount": MONEY_TOTAL_TYPE, "transactions": "bigint"}
ACCOUNT_RANKS = {
    "account_id": "string",
    "pagerank": "double",
    "in_degree": "double",
    "out_degree": "double",
}

ALERTS = {
    "transaction_id": "bigint",
    "alert_date": "date",
    "from_account": "string",
    "amount_usd": MONEY_TYPE,
    "max_probability": LOGGED_SCORE_TYPE,
}
ALERT_COUNTS = {
    "from_account": "string",
    "alert_date": "date",
    "alerted_transactions": "bigint",
    "alerted_usd": MONEY_TOTAL_TYPE,
    "high_risk_transactions": "bigint",
    "max_probability": LOGGED_SCORE_TYPE,
}

CONFUSION_COUNTS = {
    "true_positives": "bigint",
    "false_positives": "bigint",
    "true_negatives": "bigint",
    "false_negatives": "bigint",
}
DECISION_RATIOS = {
    "precision_score": "double",
    "recall_score": "double",
    "f1_score": "double",
}
MODEL_QUALITY = {
    "roc_auc": "double",
    "pr_auc": "double",
    **DECISION_RATIOS,
    **CONFUSION_COUNTS,
}
PERFORMANCE_HISTORY = {
    "model_version": "string",
    "evaluation_date": "date",
    "total_predictions": "bigint",
    "roc_auc": "double",
    **DECISION_RATIOS,
    **CONFUSION_COUNTS,
}
TRAINING_RESULTS = {
    "model_name": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_positives": "bigint",
    **MODEL_QUALITY,
    "is_best": "boolean",
}
TRAINING_SETTINGS = {
    "params": "string",
    "random_state": "int",
    "test_size": "double",
    "n_features": "int",
    "selection_metric": "string",
}
MODEL_RUNS = {
    "training_id": "bigint",
    **TRAINING_RESULTS,
    **TRAINING_SETTINGS,
    "parameters": "map<string,string>",
    "trained_at": "timestamp_ntz",
}

DRIFT_TEST = {
    "reference_rows": "bigint",
    "current_rows": "bigint",
    "ks_statistic": "double",
    "p_value": "double",
    "drift_detected": "boolean",
    "reference_mean": "double",
    "current_mean": "double",
}
FEATURE_DRIFT = {"feature_name": "string", "evaluation_date": "date", **DRIFT_TEST}
