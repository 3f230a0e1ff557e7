"""Tests that snapshots store short histories as arrays and count them as exactly as long ones."""

import random
from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_silver_df
from txrisk.operators.cleaning import build_rate_lookup
from txrisk.operators.profiles import aggregate_sender_totals, with_statistics
from txrisk.operators.skew import Lookup
from txrisk.runtime import checkpoint_and_count

HISTORY_ROW_COUNTS = {"single": 1, "listed": 1023, "busy": 1024, None: 30}


def generate_transfers(spark, counts_by_sender, seed):
    """Generate synthetic transfers per sender across three dates, with many duplicate amounts."""
    rng = random.Random(seed)
    senders = [
        sender for sender, count in counts_by_sender.items() for _ in range(count)
    ]
    return make_silver_df(
        spark,
        from_account=senders,
        amount_usd=[Decimal(rng.randrange(-5, 60)) / 4 for _ in senders],
        transaction_date=[date(2024, 1, rng.choice([1, 2, 9])) for _ in senders],
    )


@pytest.fixture(scope="module")
def past(spark):
    return generate_transfers(spark, HISTORY_ROW_COUNTS, 1)


def test_lookup_size_includes_array_columns(spark):
    arrays_df = spark.range(2).selectExpr(
        "id", "if(id = 0, NULL, sequence(1L, 1000L)) AS numbers"
    )
    assert Lookup.stored(arrays_df, ["id"]).size > 8000
