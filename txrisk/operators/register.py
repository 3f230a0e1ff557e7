"""Transfer aggregates joined to the account register, by account, bank and owning entity.

Transfers are always aggregated before the join, so a high-volume account contributes only one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import money_sum
from txrisk.functions.risk import HIGH_RISK
from txrisk.operators.keyed import last_per_key
from txrisk.schemas import ACCOUNT_FIELDS, MONEY_TOTAL_TYPE


def get_latest_accounts(accounts_df: DataFrame) -> DataFrame:
    """Return the latest record for each account, keyed by ``account_id``."""
    valid_df = accounts_df.select("id", *ACCOUNT_FIELDS).filter(
        "account_number IS NOT NULL"
    )
    latest_df = last_per_key(valid_df, ["account_number"], "id")
    return latest_df.drop("id").withColumnRenamed("account_number", "account_id")


def compute_account_totals(
    accounts_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Return each registered account with its outgoing transfer count and volume."""
    outgoing_df = transfers_df.groupBy(F.col("from_account").alias("account_id")).agg(
        F.count("*").alias("total_transactions"),
        F.sum("amount_usd").alias("total_volume_usd"),
    )
    total_cols = {
        "total_transactions": F.zeroifnull("total_transactions"),
        "total_volume_usd": F.zeroifnull("total_volume_usd").cast(MONEY_TOTAL_TYPE),
    }
    return (
        get_latest_accounts(accounts_df)
        .join(outgoing_df, "account_id", "left")
        .withColumns(total_cols)
    )


def find_unregistered_accounts(
    accounts_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Summarize activity for accounts that send or receive transfers but were never registered."""
    unpivoted_df = transfers_df.selectExpr(
        "stack(2, from_account, true, to_account, false) AS (account_id, sends)",
        "amount_usd",
        "transaction_date",
    )
    activity_df = unpivoted_df.groupBy("account_id").agg(
        F.count_if("sends").alias("sent_transactions"),
        money_sum("amount_usd", where="sends").alias("sent_usd"),
        F.count_if(~F.col("sends")).alias("received_transactions"),
        money_sum("amount_usd", where="NOT sends").alias("received_usd"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    registered_df = accounts_df.selectExpr("account_number AS account_id").distinct()
    return activity_df.filter("account_id IS NOT NULL").join(
        registered_df, "account_id", "left_anti"
    )


def aggregate_bank_flows(accounts_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Aggregate volume, currency mismatches and laundering per directed bank pair, with names."""
    agg_exprs = {
        "transactions": F.count("*"),
        "volume_usd": money_sum("amount_usd"),
        "mismatch_transactions": F.count_if("currency_mismatch"),
        "laundering_transactions": F.count_if("is_laundering"),
        "laundering_usd": money_sum("amount_usd", where="is_laundering"),
    }
    bank_cols = ["from_bank", "to_bank"]
    flows_df = transfers_df.groupBy(*bank_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    banks_df = last_per_key(
        accounts_df.select("bank_id", "bank_name", "id").dropna(), ["bank_id"], "id"
    )
    for bank_col in bank_cols:
        names_df = banks_df.selectExpr(
            f"bank_id AS {bank_col}", f"bank_name AS {bank_col}_name"
        )
        flows_df = flows_df.join(names_df, bank_col, "left")
    return flows_df.select(*bank_cols, "from_bank_name", "to_bank_name", *agg_exprs)


def compute_entity_exposure(
    accounts_df: DataFrame, transfers_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Compute each entity's outgoing totals and the portion any model scored as high risk."""
    max_scores_df = scores_df.groupBy("transaction_id").agg(
        F.max("fraud_probability").alias("score")
    )
    is_high_risk = f"score >= {HIGH_RISK}"
    outgoing_df = (
        transfers_df.join(max_scores_df, "transaction_id", "left")
        .groupBy(F.col("from_account").alias("account_id"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount_usd").alias("volume_usd"),
            F.count("score").alias("scored_transactions"),
            F.count_if(F.expr(is_high_risk)).alias("high_risk_transactions"),
            money_sum("amount_usd", where=is_high_risk).alias("high_risk_usd"),
            F.max("score").alias("max_probability"),
        )
    )
    entity_accounts_df = get_latest_accounts(accounts_df).filter(
        "entity_id IS NOT NULL"
    )
    return (
        entity_accounts_df.join(outgoing_df, "account_id", "left")
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("accounts"),
            F.zeroifnull(F.sum("transactions")).alias("transactions"),
            money_sum("volume_usd").alias("volume_usd"),
            F.zeroifnull(F.sum("scored_transactions")).alias("scored_transactions"),
            F.zeroifnull(F.sum("high_risk_transactions")).alias(
                "high_risk_transactions"
            ),
            money_sum("high_risk_usd").alias("high_risk_usd"),
            F.max("max_probability").alias("max_probability"),
        )
    )
