"""Tests that skew-handling operators split hot keys and match brute-force results."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_sorted_tuples,
    assert_rows_equal,
    get_physical_plan,
    make_silver_df,
)
from txrisk.errors import InvalidInputError
from txrisk.operators import ordered
from txrisk.operators.keyed import top_per_key
from txrisk.operators.ordered import OrderedGroups
from txrisk.operators.pages import paginate, page
from txrisk.operators.quantiles import OrderStatistics, compute_amount_quantile
from txrisk.operators.skew import (
    BROADCAST_BYTES_SETTING,
    MIN_SLICE_ROWS_SETTING,
    SALT_COLUMN,
    Lookup,
    Salting,
)
from txrisk.runtime import create_metadata_df, stage
from txrisk.session import settings

SCHEMA = {"key": "string", "day": "int", "id": "bigint", "value": "bigint"}
NUM_ROWS = 3000


@pytest.fixture(autouse=True)
def small_slices(spark):
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "600"}):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: half share a key, a quarter have a null key, and most share a day."""
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            "day": rng.choice([None, 5, 5, 5, rng.randrange(10)]),
            "id": row_id,
            "value": rng.choice([None, rng.randrange(-50, 50)]),
        }
        for row_id in rng.sample(range(10**6), NUM_ROWS)
    ]
    return stage(create_metadata_df(spark, rows, SCHEMA))


def brute_force(df):
    groups = defaultdict(list)
    for row in to_sorted_tuples(df):
        groups[row[0]].append(row)
    for group in groups.values():
        for i, row in enumerate(group):
            values = [value for *_, value in group[:i] if value is not None]
            same_day = [other for other in group if other[1] == row[1]]
            day_counts = same_day.index(row), len(same_day)
            yield *row, i, sum(values), max(values, default=None), len(
                group
            ), *day_counts


@pytest.mark.parametrize("min_slice_rows", ["1", "600"])
def test_sliced_windows_match_brute_force(spark, skewed, min_slice_rows):
    aggs = {
        "before": ordered.count_before(),
        "total": ordered.sum_before("value"),
        "greatest": ordered.max_before("value"),
        "size": ordered.count_all(),
        "before_today": ordered.count_before(per=["day"]),
        "today": ordered.count_all(per=["day"]),
    }
    with settings(spark, {MIN_SLICE_ROWS_SETTING: min_slice_rows}):
        groups = OrderedGroups.of(skewed, ["key"], ["day", "id"])
    assert groups.cuts
    assert_rows_equal(
        groups.accumulate(**aggs).select(*SCHEMA, *aggs), brute_force(skewed)
    )


def test_hot_key_slices_have_bounded_size(spark, skewed):
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "100"}):
        groups = OrderedGroups.of(skewed, ["key"], ["day", "id"])
    sliced_df = groups.extended(before=ordered.count_before()).rows
    sizes_df = sliced_df.groupBy("key", ordered.SLICE_COLUMN).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 200


def test_non_skewed_groups_use_single_window(skewed):
    groups = OrderedGroups.of(skewed.filter("key LIKE 'k%'"), ["key"], ["day", "id"])
    plan = get_physical_plan(groups.accumulate(before=ordered.count_before()))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_sequential_ids_are_contiguous_without_single_partition_shuffle(skewed):
    numbered_df = ordered.with_sequential_id(skewed, "serial", ["id"], first=10)
    plan_above_scan = get_physical_plan(numbered_df).partition("FileScan")[0]
    assert "SinglePartition" not in plan_above_scan
    assert f"hashpartitioning({ordered.SLICE_COLUMN}" in plan_above_scan
    ids = sorted(row.id for row in skewed.collect())
    assert_rows_equal(numbered_df.select("serial", "id"), enumerate(ids, start=10))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, skewed, how):
    lookup = Lookup.computed(
        skewed.filter("NOT key <=> 'k1'").groupBy("key").count(), ["key"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = lookup.attach(skewed, "id", how)
        assert "Broadcast" in get_physical_plan(broadcast_df)
        with settings(spark, {BROADCAST_BYTES_SETTING: str(lookup.size)}):
            salted_df = lookup.attach(skewed, "id", how)
        assert "Broadcast" not in get_physical_plan(
            salted_df
        ) and SALT_COLUMN in get_physical_plan(salted_df)
        assert_rows_equal(salted_df, to_sorted_tuples(broadcast_df))


def test_salting_splits_only_hot_keys(skewed):
    salting = Salting.of(skewed, ["key"])
    buckets = salting.spread(skewed, "id").groupBy(*salting.join_keys).count().collect()
    assert max(bucket["count"] for bucket in buckets) < NUM_ROWS / 5
    assert {bucket.key for bucket in buckets if bucket[SALT_COLUMN]} <= {"hot", None}


def test_top_per_key_returns_top_n_rows(skewed):
    top_df = top_per_key(skewed, "key", [F.desc("id")], 3, "place", "id")
    groups = (
        skewed.groupBy("key")
        .agg(F.sort_array(F.collect_list("id"), asc=False))
        .collect()
    )
    expected = [
        (key, *entry) for key, ids in groups for entry in enumerate(ids[:3], start=1)
    ]
    assert_rows_equal(top_df.select("key", "place", "id"), expected)


def test_order_statistics_are_exact_across_bigint_range(spark):
    rng = random.Random(5)
    values = [-(2**63), 2**63 - 1, 0, 0, *(10**18 + n for n in range(50))]
    values = sorted(values + [rng.randrange(-(2**63), 2**63) for _ in range(200)])
    df = create_metadata_df(
        spark, [{"value": value} for value in values], {"value": "bigint"}
    )
    positions = [0, 1, values.index(0), values.index(10**18 + 7), len(values) - 1]
    actual = OrderStatistics(df, F.col("value")).values_at(
        (None, pos) for pos in positions
    )
    assert actual == {(None, pos): values[pos] for pos in positions}


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([], None),
        (["7"], "7"),
        (["0", "0.01"], "0.0095"),
        (["-5", "1", "1", "3"], "2.7"),
    ],
)
def test_amount_quantile_interpolates(spark, amounts, expected):
    actual = compute_amount_quantile(
        make_silver_df(spark, amount_usd=amounts), "amount_usd", Decimal("0.95")
    )
    assert actual == (expected and Decimal(expected))


@pytest.mark.parametrize(
    "offset, limit", [(0, 1), (1200, 500), (NUM_ROWS - 2, 9), (NUM_ROWS, 9), (5, 0)]
)
def test_page_applies_offset_and_limit(skewed, offset, limit):
    ids = to_sorted_tuples(skewed.select("id"))
    assert_rows_equal(
        page(skewed, "id", offset, limit).select("id"), ids[offset : offset + limit]
    )


def test_pagination_covers_all_rows_and_rejects_negative_bounds(spark):
    df = spark.range(7).selectExpr("100 - 3 * id AS id")
    positions = [
        (0, 1, 3),
        (0, 2, 3),
        (0, 3, 3),
        (3, 1, 3),
        (3, 2, 3),
        (3, 3, 3),
        (6, 1, 1),
    ]
    assert_rows_equal(
        paginate(df, "id", 3), [(*pos, 82 + 3 * n) for n, pos in enumerate(positions)]
    )
    assert [row.id for row in page(df, "id", 3, 3).collect()] == [91, 94, 97]
    for offset, limit in [(-1, 3), (3, -1)]:
        with pytest.raises(InvalidInputError, match="negative"):
            page(df, "id", offset, limit)
