"""Test helpers for building small inputs, injecting failures and comparing results with reference SQL."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from txrisk.operators.skew import BROADCAST_BYTES_SETTING, MIN_SLICE_ROWS_SETTING
from txrisk.runtime import create_metadata_df
from txrisk.schemas import PROCESSED_TRANSACTIONS
from txrisk.sources.extracts import EXTRACT_SCHEMAS
from txrisk.sources.tables import Table

# Force tables of a few hundred rows through the code paths intended for very large data.
LARGE_DATA_CONF = {BROADCAST_BYTES_SETTING: "0", MIN_SLICE_ROWS_SETTING: "40"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet extracts in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, in a sort order robust to small floating-point differences."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-11
) -> None:
    """Assert that rows match in any order, comparing floats to nine digits or the absolute ``tolerance``."""

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual_rows = to_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: pa.Table | DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the result of ``sql``."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, data_dir)
    assert actual_table.column_names == expected.column_names, (
        actual_table.column_names,
        expected.column_names,
    )
    assert actual_table.schema.types == expected.schema.types, (
        actual_table.schema.types,
        expected.schema.types,
    )
    assert_rows_equal(actual_table, to_sorted_tuples(expected))


def collect_by_key(df: DataFrame | pa.Table, key: str) -> Mapping:
    """Collect a small result as row dictionaries indexed by the unique column ``key``."""
    rows = (df.toArrow() if isinstance(df, DataFrame) else df).to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def make_silver_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build silver transfers from the given column values, with IDs from 1 and defaults for the rest."""
    defaults = {
        "transaction_date": date(2024, 1, 1),
        "transaction_hour": 12,
        "from_account": "A",
        "to_account": "B",
        "amount_usd": 1,
        "is_cross_border": False,
        "currency_mismatch": False,
    }
    rows = [
        {"transaction_id": transaction_id, **defaults, **dict(zip(columns, values))}
        for transaction_id, values in enumerate(
            zip(*columns.values(), strict=True), start=1
        )
    ]
    decimal_rows = [{**row, "amount_usd": Decimal(row["amount_usd"])} for row in rows]
    return create_metadata_df(spark, decimal_rows, PROCESSED_TRANSACTIONS)


def column(df: DataFrame, name: str, order: str = "transaction_id") -> list:
    """Collect one column of a small DataFrame, sorted by the unique column ``order``."""
    return [row[name] for _, row in sorted(collect_by_key(df, order).items())]


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(table: Table) -> set[Path]:
    """Return the table's Parquet file paths. Spark gives every new file a unique name."""
    return set(Path(table.path).rglob("*.parquet"))


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def killed_after_writing(table: Table) -> Iterator[None]:
    """Inject and expect a crash right after the first write to ``table``. All later writes fail too."""
    original_write, has_crashed = DataFrameWriter.parquet, False

    def write_until_crash(writer: DataFrameWriter, path: str) -> None:
        nonlocal has_crashed
        if not has_crashed:
            original_write(writer, path)
            has_crashed = has_crashed or Path(path).is_relative_to(table.path)
        if has_crashed:
            raise RuntimeError("killed by the test")

    with mock.patch.object(DataFrameWriter, "parquet", write_until_crash):
        with pytest.raises(Exception, match="killed by the test"):
            yield
