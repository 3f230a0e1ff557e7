"""Bronze-to-silver transfer cleaning, with reports on dropped rows and currency conversion.

Deduplication runs before validation, so if the first record of a transfer is invalid, its later
duplicates are dropped too. ``rates`` is always the result of :func:`build_rate_lookup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import money_sum
from txrisk.operators.keyed import first_per_key, top_rows
from txrisk.operators.skew import Lookup
from txrisk.runtime import checkpoint, measured
from txrisk.schemas import EXCHANGE_RATES, MONEY_TYPE, TRANSFER_FIELDS

# Bronze rows that match on these columns are duplicates of the same transfer.
TRANSFER_DEDUP_KEY = ["txn_timestamp", "from_account", "to_account", "amount_received"]

# Validation outcomes; each deduplicated row matches exactly one of the three.
HAS_INVALID_AMOUNT = "(amount_received > 0) IS NOT TRUE"
HAS_ERROR = "amount_received > 0 AND (txn_timestamp IS NULL OR amount_usd IS NULL)"
IS_VALID = (
    "amount_received > 0 AND txn_timestamp IS NOT NULL AND amount_usd IS NOT NULL"
)

HAS_UNKNOWN_CURRENCY = "amount_received > 0 AND NOT currency_known"


def build_rate_lookup(rates_df: DataFrame) -> Lookup:
    """Build an exchange rate lookup keyed by ``receiving_currency``."""
    by_currency = rates_df.selectExpr("currency AS receiving_currency", "usd_rate")
    return Lookup.stored(by_currency, ["receiving_currency"])


def deduplicate_and_convert(raw: DataFrame, rates: Lookup) -> DataFrame:
    """Deduplicate transfers, keeping the lowest ``id``, and convert their amounts to USD.

    Unknown currencies use a rate of 1. The conversion uses decimal arithmetic and rounds half up;
    ``amount_usd`` is null if it overflows the money type.
    """
    deduplicated = rates.attach(
        first_per_key(raw, TRANSFER_DEDUP_KEY, "id"), "id", basis=raw
    )
    rate = F.coalesce("usd_rate", F.lit(1)).cast(EXCHANGE_RATES["usd_rate"])
    return deduplicated.withColumns(
        {
            "currency_known": F.col("usd_rate").isNotNull(),
            "usd_rate": rate,
            "amount_usd": (F.col("amount_received") * rate).try_cast(MONEY_TYPE),
        }
    )


def select_silver_columns(deduplicated: DataFrame) -> DataFrame:
    """Project the output of :func:`deduplicate_and_convert` to the silver columns.

    Each mismatch flag is false only when both compared values are non-null and equal.
    """
    return deduplicated.selectExpr(
        "id AS raw_id",
        "txn_timestamp",
        "date(txn_timestamp) AS transaction_date",
        "hour(txn_timestamp) AS transaction_hour",
        "from_bank",
        "from_account",
        "to_bank",
        "to_account",
        "amount_usd",
        "amount_received AS original_amount",
        "receiving_currency AS original_currency",
        "payment_format",
        "(from_bank = to_bank) IS NOT TRUE AS is_cross_border",
        "(payment_currency = receiving_currency) IS NOT TRUE AS currency_mismatch",
        "is_laundering",
    )


def clean_transfers(raw: DataFrame, rates: Lookup) -> DataFrame:
    """Return valid, deduplicated transfers for silver, before transaction IDs are assigned."""
    return select_silver_columns(deduplicate_and_convert(raw, rates).filter(IS_VALID))


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return one row per duplicated bronze transfer, flagging conflicts between its records."""
    non_key_fields = F.struct(
        *(name for name in TRANSFER_FIELDS if name not in TRANSFER_DEDUP_KEY)
    )
    groups = raw.groupBy(*TRANSFER_DEDUP_KEY).agg(
        F.min("id").alias("survivor_id"),
        F.count("*").alias("copies"),
        F.count_distinct("batch_id").alias("batches"),
        (F.min(non_key_fields) != F.max(non_key_fields)).alias("has_conflict"),
        F.expr("(min(is_laundering) < max(is_laundering)) IS TRUE AS label_conflict"),
    )
    return groups.filter("copies > 1").select(
        "survivor_id",
        *TRANSFER_DEDUP_KEY,
        "copies",
        "batches",
        "has_conflict",
        "label_conflict",
    )


def count_rows_by_cleaning_step(raw: DataFrame, rates: Lookup) -> DataFrame:
    """Count the rows dropped by each cleaning step and the rows retained, per batch."""
    outcomes = {
        "invalid_amount_rows": HAS_INVALID_AMOUNT,
        "error_rows": HAS_ERROR,
        "kept_rows": IS_VALID,
        "unknown_currency_rows": f"{IS_VALID} AND NOT currency_known",
    }
    deduplicated = deduplicate_and_convert(raw, rates).selectExpr(
        "batch_id",
        "true AS survives",
        *(f"{condition} AS {name}" for name, condition in outcomes.items()),
    )
    ingested = raw.selectExpr("batch_id", "true AS arrives")
    return (
        ingested.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count("arrives").alias("raw_rows"),
            (F.count("arrives") - F.count("survives")).alias("duplicate_rows"),
            *(F.count_if(name).alias(name) for name in outcomes),
        )
    )


def find_unknown_currencies(deduplicated: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent currencies with no exchange rate, among rows with a valid amount.

    Expects the output of :func:`deduplicate_and_convert`.
    """
    unmatched = deduplicated.filter(HAS_UNKNOWN_CURRENCY)
    counts = unmatched.groupBy("receiving_currency").agg(
        F.count("*").alias("transactions")
    )
    counts, metrics = measured(checkpoint, counts, total=F.sum("transactions"))
    order_by = [F.desc("transactions"), F.asc("receiving_currency")]
    top_currencies = top_rows(counts.dropna(), order_by, limit, "currency_rank")
    return top_currencies.withColumn(
        "total_unknown", F.lit(metrics["total"]).cast("long")
    )


def aggregate_volume_by_currency(raw: DataFrame, rates: Lookup) -> DataFrame:
    """Return the applied rate and the original and USD volume of valid transfers, per currency."""
    valid_transfers = deduplicate_and_convert(raw, rates).filter(IS_VALID)
    return valid_transfers.groupBy(
        "receiving_currency", "currency_known", "usd_rate"
    ).agg(
        F.count("*").alias("transactions"),
        money_sum("amount_received").alias("original_volume"),
        money_sum("amount_usd").alias("usd_volume"),
        F.count_if(F.col("amount_usd") == 0).alias("zero_usd_transactions"),
    )


def summarize_silver_quality(silver: DataFrame) -> DataFrame:
    """Summarize row and label counts, date range, missing accounts and duplicates in one row."""
    metadata_cols = ["transaction_id", "processed_timestamp", "raw_id", "load_no"]
    data_cols = [name for name in silver.columns if name not in metadata_cols]
    distinct_rows = silver.groupBy(*data_cols).agg(F.count("*").alias("copies"))

    def count_where(condition: str) -> str:
        return f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)"

    return distinct_rows.selectExpr(
        f"{count_where('true')} AS total_rows",
        f"{count_where('is_laundering')} AS laundering_rows",
        f"{count_where('is_laundering IS NULL')} AS unlabelled_rows",
        "min(transaction_date) AS first_date",
        "max(transaction_date) AS last_date",
        f"{count_where('from_account IS NULL OR to_account IS NULL')} AS missing_account_rows",
        f"{count_where('true')} - count(*) AS repeated_rows",
        "count(*) = 0 AS is_empty",
    )
