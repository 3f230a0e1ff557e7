"""Tests for feature values against hand-computed results and for feature table updates."""

import statistics
from datetime import date
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import MAX_AMOUNT
from tests.support import (
    to_sorted_tuples,
    assert_matches_sql,
    assert_rows_equal,
    column,
    killed_after_writing,
    get_physical_plan,
    make_silver_df,
)
from txrisk.errors import InvalidInputError, MissingInputError
from txrisk.functions.calendar import temporal_features
from txrisk.operators import features, velocity
from txrisk.operators.point_in_time import with_prior_features
from txrisk.operators.skew import BROADCAST_BYTES_SETTING, MIN_SLICE_ROWS_SETTING
from txrisk.plans import gold
from txrisk.queries import features_sql
from txrisk.schemas import ACCOUNT_PROFILES, LABEL, VELOCITY_FEATURES
from txrisk.session import settings
from txrisk.sources import feature_files


def test_unusual_and_business_hour_boundaries(spark):
    df = make_silver_df(spark, transaction_hour=[5, 6, 9, 17, 22, 23])
    flagged_df = df.withColumns(temporal_features())
    assert column(flagged_df, "is_unusual_hour") == [1, 0, 0, 0, 0, 1]
    assert column(flagged_df, "is_business_hours") == [0, 0, 1, 1, 0, 0]


def test_amount_features_handle_ties_and_single_transfer_accounts(spark):
    df = make_silver_df(spark, amount_usd=[1, 2, 2, 5, 0], from_account=[*"AAAA", None])
    result_df = features.build_amount_features(df)
    assert column(result_df, "amount_percentile") == [25, 62.5, 62.5, 100, 100]
    single_df = result_df.filter("from_account IS NULL")
    stats_df = single_df.select(
        "from_account_std_amount", "amount_z_score", "is_round_amount"
    )
    assert_rows_equal(stats_df, [(0, 0, 1)], tolerance=0)


def test_z_score_is_exactly_zero_at_mean(spark):
    amounts = ["9900.01", "9900.02", "9900.03", MAX_AMOUNT, MAX_AMOUNT, MAX_AMOUNT]
    result_df = features.build_amount_features(
        make_silver_df(spark, amount_usd=amounts, from_account="AAABBB")
    )
    one = pytest.approx(1, abs=1e-3)
    assert [abs(score) for score in column(result_df, "amount_z_score")] == [
        one,
        0,
        one,
        0,
        0,
        0,
    ]


def test_velocity_orders_late_arriving_rows_by_event_time(spark):
    days = [date(2024, 3, 1), date(2024, 3, 1), date(2024, 1, 1), date(2024, 3, 1)]
    df = make_silver_df(spark, transaction_date=days, transaction_hour=[10, 10, 9, 11])
    result_df = velocity.with_velocity(velocity.order_by_time(df))
    expected = [(1, 60 * 24 + 1, 0, 1), (2, 0, 1, 2), (3, 999, 0, 1), (4, 1, 0, 3)]
    assert_rows_equal(result_df.select("transaction_id", *VELOCITY_FEATURES), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("page_size", [1, 21, 250])
def test_paged_features_are_computed_independently_per_page(odd, odd_dir, page_size):
    result_df = features.build_paged_features(odd("processed_transactions"), page_size)
    assert_matches_sql(result_df, features_sql.paged_features_sql(page_size), odd_dir)


def test_prior_stddev_is_numerically_stable_for_large_similar_amounts(spark):
    amounts = [
        MAX_AMOUNT - Decimal(cents) / 100 for cents in [0, 0, 0, 3, 1, 4, 1, 5, 9, 2, 6]
    ]
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
        df = with_prior_features(make_silver_df(spark, amount_usd=amounts))
    actual = column(df, "prior_std_amount")
    expected = [float(statistics.stdev(amounts[:i])) for i in range(2, len(amounts))]
    assert actual[:4] == [0, 0, 0, 0] and actual[2:] == pytest.approx(
        expected, rel=1e-12
    )


def test_build_gold_raises_on_missing_or_empty_silver(warehouse):
    with pytest.raises(MissingInputError):
        gold.build_gold(warehouse)
    warehouse.silver.create()
    with pytest.raises(InvalidInputError, match="Silver is empty"):
        gold.build_gold(warehouse)


def test_rerun_overwrites_gold(spark, warehouse):
    gold.build_gold(warehouse, make_silver_df(spark, to_account="AAA"))
    assert gold.build_gold(warehouse, make_silver_df(spark, to_account=[None])) == 1
    assert_rows_equal(
        warehouse.gold.read().select("from_account", "from_pagerank"), [("A", 0)]
    )


def test_gold_is_partitioned_by_load_and_survives_failed_rebuild(spark, warehouse):
    df = make_silver_df(spark, to_account="AAA").withColumn(
        "load_no", F.col("transaction_id")
    )
    gold.build_gold(warehouse, df)
    failing_df = warehouse.gold.read().withColumn("hour_sin", F.raise_error("midway"))
    with mock.patch.object(gold, "gold_features", return_value=failing_df):
        with pytest.raises(Exception, match="midway"):
            gold.build_gold(warehouse, df)
    assert (
        warehouse.gold.partitions()
        == column(warehouse.gold.read(), "load_no")
        == [1, 2, 3]
    )


def test_non_skewed_senders_share_one_shuffle_for_windows_and_profile(spark):
    accounts = [f"A{i % 50}" for i in range(200)]
    df = make_silver_df(spark, from_account=accounts, to_account=accounts)
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        plan = get_physical_plan(features.gold_features(df))
    non_skewed_plan = plan.partition("LocalTableScan")[0]
    assert non_skewed_plan.count("Exchange hashpartitioning(from_account") == 1
    assert non_skewed_plan.count("Exchange") == 2
    assert non_skewed_plan.count("Sort [from_account") == 2


@pytest.fixture
def loads(odd):
    """Split the edge-case transfers into three loads with ascending IDs and overlapping dates."""
    transfers_df = odd("processed_transactions")
    load_no = F.expr("least(greatest(transaction_id div 400, 0), 2)")
    return [transfers_df.filter(load_no == i) for i in range(3)]


def merge_with_interruption(merge_fn, warehouse, loads, table):
    merge_fn(warehouse, loads[0], 0)
    with killed_after_writing(table):
        merge_fn(warehouse, loads[1], 1)
    for load_no in [1, 2, 2, 1]:
        merge_fn(warehouse, loads[load_no], load_no)


@pytest.mark.parametrize("table", ["counterparties", "profiles"])
def test_incremental_profiles_match_full_recompute(warehouse, loads, odd_dir, table):
    merge_with_interruption(
        gold.merge_profiles, warehouse, loads, getattr(warehouse, table)
    )
    stored_df = warehouse.profiles.read().select(*ACCOUNT_PROFILES)
    assert_matches_sql(stored_df, features_sql.ACCOUNT_PROFILES, odd_dir)


@pytest.mark.usefixtures("as_if_large")
def test_incremental_velocity_matches_full_recompute(warehouse, loads, odd_dir):
    merge_with_interruption(gold.merge_velocity, warehouse, loads, warehouse.velocity)
    stored_df = warehouse.velocity.read().selectExpr(
        "row_id AS transaction_id", *VELOCITY_FEATURES
    )
    assert_matches_sql(stored_df, features_sql.VELOCITY_FEATURES, odd_dir)


def test_features_round_trip_through_parquet_and_csv(spark, odd, tmp_path):
    df = odd("processed_transactions").withColumns(temporal_features())
    expected_df = features.cast_model_features(df)
    for name in ["features.parquet", "features.csv"]:
        feature_files.write_features(df, str(tmp_path / name))
        loaded_df = feature_files.read_features(spark, str(tmp_path / name))
        assert loaded_df.dtypes == expected_df.dtypes
        assert_rows_equal(loaded_df, to_sorted_tuples(expected_df), tolerance=0)
    expected_cols = [
        "amount_usd",
        "is_cross_border",
        "currency_mismatch",
        LABEL,
        *temporal_features(),
    ]
    assert feature_files.select_training_columns(loaded_df).columns == expected_cols


def test_single_csv_file_is_read_as_multiple_partitions(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "from_bank,amount_usd\n" + '"a ""b"", c",1.5\n' * 500
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = feature_files.read_features(spark, str(tmp_path / "one.csv"))
        assert loaded_df.select(F.spark_partition_id()).distinct().count() > 1
        assert_rows_equal(loaded_df, [('a "b", c', 1.5)] * 500)


def test_read_features_raises_on_unsupported_format_or_missing_file(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="must end in"):
        feature_files.read_features(spark, str(tmp_path / "features.json"))
    with pytest.raises(MissingInputError):
        feature_files.read_features(spark, str(tmp_path / "features.csv"))
