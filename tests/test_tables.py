"""Tests for table storage, scratch directories and fault tolerance."""

import shutil
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    to_sorted_tuples,
    assert_rows_equal,
    list_data_files,
    count_spark_jobs,
)
from txrisk import runtime
from txrisk.clock import MonotonicIdGenerator
from txrisk.errors import InvalidInputError, MissingInputError
from txrisk.operators.ordered import with_sequential_id
from txrisk.plans.audit import merge_run_events
from txrisk.schemas import RUN_EVENTS
from txrisk.sources import filesystem
from txrisk.sources.tables import INCREMENTS_PER_COMPACTION, Table
from txrisk.sources.warehouse import partition_by_week

MONDAY = date(2024, 1, 1)
NEXT_MONDAY = date(2024, 1, 8)
SCHEMA = {"key": "string", "day": "date", "total": "bigint", "last_increment": "bigint"}


def make_df(spark, *rows):
    return runtime.create_metadata_df(
        spark, [dict(zip(SCHEMA, row)) for row in rows], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "totals"),
        SCHEMA,
        partition_by_week("day"),
        ["key", "day"],
    )
    table.upsert(make_df(spark, ("a", MONDAY, 1, 0), (None, NEXT_MONDAY, 2, 0)))
    return table


def test_missing_table_error_includes_path(warehouse):
    with pytest.raises(MissingInputError, match="silver/processed_transactions"):
        warehouse.silver.read()
    assert warehouse.silver.create().read().count() == 0


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table)
    changes = [(None, NEXT_MONDAY, 5, 0), ("b", NEXT_MONDAY, 6, 0)]
    assert table.upsert(make_df(spark, *changes)) == [NEXT_MONDAY]
    assert_rows_equal(table.read(), [("a", MONDAY, 1, 0), *changes])
    assert [path.parent.name for path in files_before & list_data_files(table)] == [
        f"week={MONDAY}"
    ]


def test_incremental_aggregation_is_idempotent(spark, table):
    def aggregate_totals(df):
        agg_exprs = [
            F.sum("total").alias("total"),
            F.max("last_increment").alias("last_increment"),
        ]
        return df.groupBy("key", "day").agg(*agg_exprs)

    for _ in range(2):
        table.add_up(make_df(spark, (None, NEXT_MONDAY, 10)), 1, aggregate_totals)
    assert_rows_equal(table.read(), [("a", MONDAY, 1, 0), (None, NEXT_MONDAY, 12, 1)])


def test_failed_update_leaves_table_unchanged(table):
    rows_before = to_sorted_tuples(table.read())
    with pytest.raises(Exception, match="midway"):
        table.replace_partitions(
            table.read().withColumn("total", F.raise_error("midway"))
        )
    assert_rows_equal(table.read(), rows_before)


def test_append_does_not_commit_temp_files_from_aborted_write(spark, table):
    partition_dir = f"week={MONDAY}"
    shutil.copytree(
        Path(table.path, partition_dir),
        Path(table.path, "_temporary/0/task_0_m_0", partition_dir),
    )
    table.append(make_df(spark, ("b", MONDAY, 3, 0)))
    assert table.read().count() == 3


def test_rewrite_clears_partitions_without_replacement_rows(table):
    table.rewrite([MONDAY, NEXT_MONDAY], table.read().filter("key = 'a'"))
    assert_rows_equal(table.read(), [("a", MONDAY, 1, 0)])


def test_clearing_multiple_partitions_runs_one_job(spark, table):
    weeks = [NEXT_MONDAY + timedelta(weeks=offset) for offset in range(20)]
    table.append(make_df(spark, *(("c", week, 1, 0) for week in weeks)))
    assert count_spark_jobs(spark, lambda: table.empty_partitions(weeks)) == 1
    assert_rows_equal(table.read(), [("a", MONDAY, 1, 0)])
    assert len(list_data_files(table)) == 1 and table.read(weeks).isEmpty()


def test_journal_appends_changes_and_compacts_periodically(spark, warehouse):
    journal = warehouse.sender_clocks

    def commit(increment, **last_hours):
        rows = [
            {"from_account": account, "last_hour": hour}
            for account, hour in last_hours.items()
        ]
        journal.commit(
            runtime.create_metadata_df(spark, rows, journal.columns), increment
        )

    commit(0, a=1, b=1, c=1)
    initial_files = list_data_files(journal)
    commit(1, b=2)
    commit(1, b=99)
    assert initial_files < list_data_files(journal) and journal.read([1]).count() == 1
    assert_rows_equal(journal.read(), [("a", 1, 0), ("b", 2, 1), ("c", 1, 0)])
    commit(compaction_increment := INCREMENTS_PER_COMPACTION + 3, c=3)
    assert {path.parent.name for path in list_data_files(journal)} == {
        f"increment={compaction_increment}"
    }
    assert_rows_equal(
        journal.read(), [("a", 1, 0), ("b", 2, 1), ("c", 3, compaction_increment)]
    )


def test_merging_recent_run_does_not_rewrite_old_run_files(spark, warehouse):
    def merge_run(run_id):
        event = {"run_id": run_id, "event_id": run_id, "run_status": "RUNNING"}
        merge_run_events(
            warehouse, runtime.create_metadata_df(spark, [event], RUN_EVENTS)
        )
        return list_data_files(warehouse.run_audit)

    assert (
        merge_run(1)
        < merge_run(5_000_000)
        < merge_run(MonotonicIdGenerator().reserve())
    )


def test_safe_name_matches_in_python_and_sql(spark):
    raw_names = [
        None,
        "",
        "null",
        "~null",
        "a.b-c_1",
        "a\n",
        "../up",
        "_hidden",
        "é",
        "x" * 121,
    ]
    df = runtime.create_metadata_df(
        spark, [{"text": name} for name in raw_names], {"text": "string"}
    )
    safe_names = [filesystem.safe_name(name) for name in raw_names]
    assert_rows_equal(
        df.selectExpr("text", filesystem.safe_name_sql("text")),
        zip(raw_names, safe_names),
    )
    assert len(set(safe_names)) == len(raw_names)


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = runtime.create_scratch_dir(spark, "outer")
    with runtime.scratch_scope():
        (inner_dir,) = runtime.run_concurrently(
            spark, lambda: runtime.create_scratch_dir(spark, "inner")
        )
        assert filesystem.exists(spark, inner_dir)
    assert filesystem.exists(spark, outer_dir) and not filesystem.exists(
        spark, inner_dir
    )
    assert Path(outer_dir).parent == Path(runtime.get_shared_dir(spark))


def test_scratch_scope_deletes_its_checkpoints(spark):
    runtime.get_shared_dir(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with runtime.scratch_scope():
        entries_before = set(filesystem.list_entry_names(spark, checkpoint_dir))
        checkpointed_df = runtime.checkpoint(spark.range(3))
        (new_entry,) = (
            set(filesystem.list_entry_names(spark, checkpoint_dir)) - entries_before
        )
        assert checkpointed_df.count() == 3
    assert new_entry not in filesystem.list_entry_names(spark, checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_task_retries_do_not_affect_counts_or_sequential_ids(spark):
    @F.udf("bigint")
    def fail_on_first_attempt(value):
        if value % 250 == 200 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return value

    df = spark.range(0, 1000, numPartitions=4).select(
        fail_on_first_attempt("id").alias("id")
    )
    assert runtime.checkpoint_and_count(df)[1] == 1000
    assert_rows_equal(
        with_sequential_id(df, "serial", ["id"], first=0), zip(range(1000), range(1000))
    )


def test_reserved_id_ranges_increase_without_overlap():
    generator = MonotonicIdGenerator()
    first_id = generator.reserve(10**12)
    assert generator.reserve() == first_id + 10**12
