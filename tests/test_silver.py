"""Tests for full and incremental bronze-to-silver cleaning."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    column,
)
from txrisk.operators.cleaning import build_rate_lookup
from txrisk.queries import cleaning, cleaning_sql
from txrisk.runtime import create_metadata_df
from txrisk.schemas import RAW_TRANSACTIONS
from txrisk.sources.rates import read_rates

# Fits the decimal money type as USD, but overflows when converted from Bitcoin.
HUGE_AMOUNT = "1000000000000"


def bronze(spark, *rows, batch_id="b"):
    """Build bronze rows from (id, amount, currency) tuples with the same timestamp and accounts."""
    defaults = {
        "txn_timestamp": datetime(2024, 3, 1, 8),
        "is_laundering": True,
        "batch_id": batch_id,
    }
    records = [
        {
            **defaults,
            "id": row_id,
            "amount_received": Decimal(amount),
            "receiving_currency": currency,
        }
        for row_id, amount, currency in rows
    ]
    return create_metadata_df(spark, records, RAW_TRANSACTIONS)


def test_default_rates_have_unique_currencies(spark):
    rates = dict(read_rates(spark).collect())
    assert len(rates) == read_rates(spark).count() == 50
    assert (rates["Mexican Peso"], rates["Dong"]) == (
        Decimal("0.058"),
        Decimal("0.00004"),
    )


def test_incremental_merge_of_mixed_batches_matches_full_build(spark, odd_dir, odd):
    inserted_df = cleaning.merge_new_batches(spark, odd_dir)
    assert_matches_sql(
        inserted_df.drop("transaction_id"), cleaning_sql.CLEANED_TRANSFERS, odd_dir
    )
    existing_ids = column(odd("processed_transactions"), "transaction_id")
    assert column(inserted_df, "transaction_id")[0] > existing_ids[-1]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_silver_after_purge_matches_rebuild_from_remaining_bronze(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    changes = cleaning.propagate_purge(spark, data_dir).toArrow()
    reference_sql = cleaning_sql.SILVER_CHANGES_BY_PURGE
    assert_matches_sql(changes.drop("transaction_id"), reference_sql, data_dir)
    remaining_rows = [
        row for row in changes.to_pylist() if row["change_kind"] != "removed"
    ]
    assert len({row["transaction_id"] for row in remaining_rows} - {None}) == len(
        remaining_rows
    )
    assert all(
        row["old_transaction_id"] in (None, row["transaction_id"])
        for row in remaining_rows
    )
