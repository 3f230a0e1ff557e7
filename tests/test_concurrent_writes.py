"""Tests for concurrent writes to different tables in one Spark session."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txrisk.session import settings
from txrisk.sources.tables import UNSORTED_WRITE_CONFIG, Partitioning, Table


def test_gather_write_succeeds_when_unsorted_config_is_reverted_mid_write(
    spark, tmp_path
):
    start_marker = tmp_path / "started"
    release_marker = tmp_path / "released"

    def wait_for_release(value):
        start_marker.touch()
        while not release_marker.exists():
            time.sleep(0.05)
        return value

    partitioning = Partitioning("parity", "bigint", "id % 2")
    table = Table(spark, str(tmp_path / "table"), {"id": "bigint"}, partitioning)
    df = spark.range(0, 8, 1, 1).select(
        F.udf(wait_for_release, "bigint")("id").alias("id")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), ThreadPoolExecutor(
        1
    ) as pool:
        with settings(spark, UNSORTED_WRITE_CONFIG):
            future = pool.submit(table.replace, df, gather=True)
            while not (start_marker.exists() or future.done()):
                time.sleep(0.05)
        release_marker.touch()
        future.result()
    assert_rows_equal(table.read(), [(row_id,) for row_id in range(8)])


@pytest.mark.parametrize("method", ["swap", "replace", "replace_partitions", "append"])
def test_write_succeeds_when_concurrent_rewrite_finishes_first(spark, tmp_path, method):
    start_marker = tmp_path / "started"
    release_marker = tmp_path / "released"
    futures = []
    original_conf = {name: spark.conf.get(name) for name in UNSORTED_WRITE_CONFIG}

    def wait_for_release(value):
        start_marker.touch()
        while not release_marker.exists():
            time.sleep(0.05)
        return value

    class ConcurrentWriteTable(Table):
        def replace_partitions(self, df):
            futures.append(pool.submit(getattr(table, method), df))
            while not (start_marker.exists() or futures[0].done()):
                time.sleep(0.05)

    table_args = {"id": "bigint"}, Partitioning("parity", "bigint", "id % 2")
    table = Table(spark, str(tmp_path / "table"), *table_args).create()
    df = (
        spark.range(0, 8, 1, 2)
        .select(F.udf(wait_for_release, "bigint")("id").alias("id"))
        .repartition(1)
    )
    with ThreadPoolExecutor(1) as pool:
        ConcurrentWriteTable(spark, str(tmp_path / "other"), *table_args).rewrite(
            [], df
        )
        release_marker.touch()
        futures[0].result()
    assert_rows_equal(table.read(), [(row_id,) for row_id in range(8)])
    assert {
        name: spark.conf.get(name) for name in UNSORTED_WRITE_CONFIG
    } == original_conf
