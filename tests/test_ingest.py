"""Tests for file ingestion into bronze, recovery of interrupted loads and table maintenance."""

import gzip
import re
from datetime import datetime
from unittest import mock

import pytest

from tests.odd_tables import ACCOUNT_HEADER, TRANSFER_HEADER
from tests.support import (
    assert_rows_equal,
    column,
    list_data_files,
    killed_after_writing,
)
from txrisk.errors import MissingInputError, VerificationError
from txrisk.operators.runs import get_current_runs
from txrisk.plans import ingest, load_reports, maintenance
from txrisk.queries import ingestion
from txrisk.runtime import create_metadata_df
from txrisk.schemas import RAW_LINES, RUN_EVENTS
from txrisk.session import settings
from txrisk.sources import landing
from txrisk.sources.tables import Table


def make_transfer_csv(*amounts, line_end="\n"):
    lines = [
        f"2024/04/01 09:00,010,A,020,B,{amount},Euro,1,Euro,Wire,0"
        for amount in amounts
    ]
    return line_end.join([TRANSFER_HEADER, *lines]).encode()


@pytest.fixture
def folder(tmp_path):
    """Create two loadable files and one with an invalid header; the bad amount is synthetic."""
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_bytes(make_transfer_csv(1, 1, "n/a"))
    (folder / "b.csv").write_bytes(make_transfer_csv(5))
    (folder / "c.csv").write_bytes(
        make_transfer_csv(9).replace(b"Payment Format", b"Format")
    )
    return folder


def read_raw_amounts(warehouse):
    return column(warehouse.raw_transactions.read(), "amount_received", order="id")


def test_load_raises_on_missing_folder(warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        ingest.load_transactions(warehouse, str(tmp_path / "nowhere"))


def test_load_adds_metadata_quarantines_bad_rows_and_logs_runs(warehouse, folder):
    ingest.load_transactions(warehouse, str(folder))
    assert read_raw_amounts(warehouse) == [1, 1, 5]
    for row in warehouse.raw_transactions.read().collect():
        assert re.fullmatch(r"[ab]_\d{8}_\d{6}", row.batch_id)
        assert row.from_bank == "010" and row.ingestion_timestamp
    quarantine_df = warehouse.transaction_quarantine.read()
    assert_rows_equal(
        quarantine_df.select("file_name", "line_no", "reason"),
        [("a.csv", 4, "bad_amount")],
    )
    events_df = warehouse.run_events.read()
    assert_rows_equal(
        events_df.select(
            "file_name", "run_status", "rows_processed", "rows_failed", "error_message"
        ),
        [
            *(
                (name, "RUNNING", None, None, None)
                for name in ["a.csv", "b.csv", "c.csv"]
            ),
            ("a.csv", "SUCCESS", 3, 1, None),
            ("b.csv", "SUCCESS", 1, 0, None),
            ("c.csv", "FAILED", 1, 1, "Missing columns: Payment Format"),
        ],
    )


def test_rerun_loads_only_repaired_file(warehouse, folder):
    ingest.load_transactions(warehouse, str(folder))
    (folder / "c.csv").write_bytes(make_transfer_csv(9))
    assert [
        run.file_name for run in ingest.load_transactions(warehouse, str(folder))
    ] == ["c.csv"]
    assert ingest.load_transactions(warehouse, str(folder)) == []
    assert read_raw_amounts(warehouse) == [1, 1, 5, 9]


def test_same_file_name_is_reloaded_from_another_folder_or_when_modified(
    warehouse, tmp_path, caplog
):
    for day, amounts in [("d1", [1, 2]), ("d2", [3, 4, 5]), ("d1", [1, 2])]:
        (tmp_path / "in" / day).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / day / "t.csv").write_bytes(make_transfer_csv(*amounts))
        ingest.load_transactions(warehouse, str(tmp_path / "in" / day))
    assert read_raw_amounts(warehouse) == [1, 2, 3, 4, 5, 1, 2]
    assert len(warehouse.raw_transactions.partitions()) == 3
    with caplog.at_level("INFO", "txrisk"):
        assert ingest.load_transactions(warehouse, str(tmp_path / "in")) == []
    assert caplog.text.count("Skipped") == 2


def test_restored_files_preserve_boms_and_long_names(spark, tmp_path):
    header, line = make_transfer_csv(1).decode().split("\n")
    long_name = "取引" * 60 + ".csv"
    # These synthetic byte-order marks are treated as text, invalidating a header and a timestamp.
    files = {
        "marked.csv": [f"﻿{header}", line, line],
        long_name: [header, f"﻿{line}", line],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    path = str(tmp_path / "transaction_csv.parquet")
    create_metadata_df(spark, rows, RAW_LINES).write.parquet(path)
    assert_rows_equal(
        ingestion.load_reconciliation(spark, str(tmp_path)),
        [("marked.csv", 2, 0, 0, 2, False), (long_name, 2, 1, 1, 0, False)],
    )


def test_run_duration_ignores_session_time_zone_dst(spark):
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 10, 3, 10)
    times = {"started_at": start, "finished_at": end}
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        runs_df = get_current_runs(
            create_metadata_df(
                spark, [{"run_id": 1, "event_id": 1, **times}], RUN_EVENTS
            )
        )
        assert_rows_equal(runs_df.select("duration_seconds"), [(2400,)])


@pytest.mark.parametrize(
    "table", ["run_events", "raw_transactions", "transaction_quarantine"]
)
def test_resumed_load_ingests_each_line_exactly_once(warehouse, folder, table):
    with killed_after_writing(getattr(warehouse, table)):
        ingest.load_transactions(warehouse, str(folder))
    ingest.load_transactions(warehouse, str(folder))
    assert_rows_equal(
        load_reports.summarize_transaction_outcomes(warehouse),
        [
            ("a.csv", "SUCCESS", 1, 2, 2),
            ("b.csv", "SUCCESS", 1, 1, 5),
            ("c.csv", "FAILED", 0, 0, 0),
        ],
    )
    assert warehouse.transaction_quarantine.read().count() == 1
    status_counts_df = (
        get_current_runs(warehouse.run_events.read()).groupBy("run_status").count()
    )
    assert_rows_equal(status_counts_df, [("FAILED", 4), ("SUCCESS", 2)])


def test_file_repaired_after_interrupted_load_leaves_quarantine_empty(
    warehouse, folder
):
    with killed_after_writing(warehouse.transaction_quarantine):
        ingest.load_transactions(warehouse, str(folder))
    (folder / "a.csv").write_bytes(make_transfer_csv(1, 1, 2))
    ingest.load_transactions(warehouse, str(folder))
    assert read_raw_amounts(warehouse) == [1, 1, 2, 5]
    assert warehouse.transaction_quarantine.read().isEmpty()


def test_run_fails_verification_when_rows_are_missing(warehouse, folder):
    with mock.patch.object(Table, "replace_partitions"), pytest.raises(
        VerificationError
    ):
        ingest.load_transactions(warehouse, str(folder))
    runs = get_current_runs(warehouse.run_events.read()).collect()
    assert {run.run_status for run in runs} == {"FAILED"}


def test_load_handles_gzip_bom_empty_files_and_special_file_names(warehouse, tmp_path):
    files = {
        "1.csv": make_transfer_csv(1, line_end="\r\n") + b"\r\n",
        "1.txt": b"\xef\xbb\xbf" + make_transfer_csv(2),
        "2.csv.gz": gzip.compress(make_transfer_csv(3)),
        "3 [a]+100%.csv": make_transfer_csv(4),
        "4.csv": b"",
        "_unfinished.csv": make_transfer_csv(99),
    }
    (folder := tmp_path / "in").mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    runs = ingest.load_transactions(warehouse, str(folder))
    assert [run.error_message for run in runs] == [None, None, None, None, "Empty file"]
    assert read_raw_amounts(warehouse) == [1, 2, 3, 4]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 2001)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = landing.read_lines(spark, [str(tmp_path / "long.csv")])
    assert_rows_equal(
        lines_df.select("line_no", "line_text"), enumerate(lines, start=1)
    )


def test_partial_batch_purge_is_idempotent_and_skips_complete_batches(
    warehouse, folder
):
    ingest.load_transactions(warehouse, str(folder))
    complete_batch_files = list_data_files(warehouse.raw_transactions)
    (folder / "d.csv").write_bytes(make_transfer_csv(7))
    with killed_after_writing(warehouse.raw_transactions):
        ingest.load_transactions(warehouse, str(folder))
    retained_batches = [(2, False, 2), (1, False, 1)]
    assert_rows_equal(
        maintenance.purge_partial_batches(warehouse).drop("batch_id"),
        [*retained_batches, (1, True, 0)],
    )
    assert_rows_equal(
        maintenance.purge_partial_batches(warehouse).drop("batch_id"), retained_batches
    )
    assert complete_batch_files <= list_data_files(warehouse.raw_transactions)


def test_purged_files_can_be_reloaded(warehouse, folder):
    first_run, *_ = ingest.load_transactions(warehouse, str(folder))
    maintenance.purge_batches_by_id(warehouse, [first_run.batch_id, "unknown"])
    assert read_raw_amounts(warehouse) == [5]
    rerun, *_ = ingest.load_transactions(warehouse, str(folder))
    assert (
        read_raw_amounts(warehouse) == [5, 1, 1]
        and rerun.batch_id != first_run.batch_id
    )
    assert_rows_equal(
        warehouse.transaction_quarantine.read().select("batch_id"), [(rerun.batch_id,)]
    )
    maintenance.purge_all(warehouse)
    assert read_raw_amounts(warehouse) == []


def test_recreate_accounts_replaces_all_existing_rows(warehouse, tmp_path, odd):
    (folder := tmp_path / "registers").mkdir()
    (folder / "register.csv").write_text(f"{ACCOUNT_HEADER}\nFirst,01,A1,E1,Owner\n")
    maintenance.recreate_accounts(warehouse, str(folder))
    warehouse.raw_accounts.append(odd("raw_accounts"))
    with pytest.raises(MissingInputError):
        maintenance.recreate_accounts(warehouse, str(tmp_path / "nowhere"))
    assert warehouse.raw_accounts.read().count() > 1
    maintenance.recreate_accounts(warehouse, str(folder))
    assert_rows_equal(
        warehouse.raw_accounts.read().select("bank_id", "account_number"),
        [("01", "A1")],
    )
