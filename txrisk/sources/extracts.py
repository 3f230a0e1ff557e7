"""Reader for table extracts, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.sources import filesystem
from txrisk.sources.tables import Table

EXTRACT_SCHEMAS = {
    "transaction_csv": schemas.RAW_LINES,
    "account_csv": schemas.RAW_LINES,
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "raw_accounts": schemas.RAW_ACCOUNTS,
    "processed_transactions": schemas.PROCESSED_TRANSACTIONS,
    "prediction_log": schemas.PREDICTION_LOG,
    "score_requests": schemas.SCORE_REQUESTS,
    "run_events": schemas.RUN_EVENTS,
    "exchange_rates": schemas.EXCHANGE_RATES,
    "scoring_model": schemas.SCORING_MODEL,
}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the extract ``name`` from ``folder`` using its declared schema."""
    return Table(
        spark, filesystem.join(folder, f"{name}.parquet"), EXTRACT_SCHEMAS[name]
    ).read()
