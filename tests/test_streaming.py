"""Tests that streams restarted after a micro-batch failure match uninterrupted runs."""

import pytest

from tests.odd_tables import TRANSFER_HEADER
from tests.support import (
    assert_matches_sql,
    column,
    killed_after_writing,
    run_sql,
)
from txrisk.models.classifiers import LOGISTIC_REGRESSION
from txrisk.operators.profiles import aggregate_sender_totals, with_statistics
from txrisk.plans import gold
from txrisk.runtime import create_metadata_df
from txrisk.schemas import ACCOUNT_PROFILES, RAW_TRANSACTIONS
from txrisk.streaming import ingest


def assert_table_matches(table, sql, data_dir):
    assert_matches_sql(
        table.read().select(*run_sql(sql, data_dir).column_names), sql, data_dir
    )


def test_ingestion_stream_resumes_after_failure(warehouse, tmp_path):
    (folder := tmp_path / "landing").mkdir()
    line_template = "2024/04/01 09:00,1,A,2,B,{},Euro,1,Euro,Wire,0"
    (folder / "a b.csv").write_text(f"{TRANSFER_HEADER}\n{line_template.format(1)}")
    with killed_after_writing(warehouse.raw_transactions):
        ingest.start_ingestion_stream(warehouse, str(folder)).awaitTermination()
    (folder / "c.csv").write_text(f"{TRANSFER_HEADER}\n{line_template.format(2)}")
    ingest.start_ingestion_stream(warehouse, str(folder)).awaitTermination()
    assert column(warehouse.raw_transactions.read(), "amount_received", "id") == [1, 2]
