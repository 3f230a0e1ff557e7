"""Tests for WARC round trips and for recovering intact records from corrupt archives.

All pages and corrupted bytes are synthetic test data.
"""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows_equal, collect_by_key
from txrisk.errors import InvalidInputError
from txrisk.llm import queries, warc
from txrisk.llm.__main__ import main
from txrisk.llm.files import write_files
from txrisk.llm.warc_format import Gap, Record, Scanner, serialize_record
from txrisk.runtime import create_metadata_df

PAGES_SCHEMA = {
    "page_id": "long",
    "url": "string",
    "html": "string",
    "payload": "int",
    "original": "int",
}


def record(record_id, level, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{record_id}>",
        "WARC-Date": "2024",
    }
    return serialize_record(
        fields, generate_text(record_id, 30).encode() if block is None else block, level
    )


def scan_in_splits(content, split_bytes=1 << 30):
    return [
        entry
        for start in range(0, len(content), split_bytes)
        for entry in Scanner(pa.BufferReader(content)).entries(
            start, min(start + split_bytes, len(content))
        )
    ]


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("level, min_bytes", [(4, 0), (None, 1)])
def test_round_trip_resolves_revisit_records(spark, tmp_path, level, min_bytes):
    html_by_id = EDGE_CASE_TEXTS | {20: record(1, None).decode(), 21: "one", 22: "one"}
    urls = [None, "", "http://example.test/ü x\r\nWARC-Type: other"]
    rows = [
        {"page_id": page_id, "url": urls[page_id % 3], "html": html}
        for page_id, html in html_by_id.items()
    ]
    pages_df = create_metadata_df(
        spark, [*rows, *rows[:5], {"html": "no id"}], PAGES_SCHEMA
    )
    warc.write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=min_bytes, level=level
    )
    result = warc.salvage_archives(spark, str(tmp_path), split_bytes=900)

    expected = []
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id in html_by_id
            if (html_by_id[other_id] or "") == (html or "")
        )
        is_revisit = original_id < page_id and len(payload) >= min_bytes
        type_fields = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append((page_id, len(payload), sha1(html), *type_fields, payload))
    assert_rows_equal(warc.resolve_revisits(result.records).drop("url"), expected)
    assert result.gaps.isEmpty()


@pytest.mark.parametrize(
    "level, spoil, reason",
    [
        (4, lambda data: data[:40] + b"\xff" * 9 + data[49:], "corrupt gzip member"),
        (4, lambda data: gzip.compress(b"not a record"), "no version line"),
        (None, lambda data: data[:-10] + b"X" + data[-9:], "block digest mismatch"),
        (None, lambda data: data[:-30], "wrong content length"),
        (None, lambda data: data[:60], "malformed header"),
        (None, lambda data: data.replace(b"WARC-Date", b"WARC-Gate"), "missing field"),
        (
            None,
            lambda data: b"\0" * 10_000 + b"\x1f\x8b\x08 WARC/1.0\r\n",
            "no version line",
        ),
    ],
)
def test_gap_reports_byte_range_and_failure_reason(level, spoil, reason):
    before = record(1, level)
    corrupted = spoil(record(2, level))
    after = record(3, level)
    first, gap, last = scan_in_splits(before + corrupted + after)
    assert gap == Gap(len(before), len(corrupted), reason)
    assert (first.payload, last.payload) == (
        generate_text(1, 30).encode(),
        generate_text(3, 30).encode(),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    level=st.sampled_from([4, None]),
    at=st.integers(0, 2500),
    lost=st.integers(0, 700),
    noise=st.binary(max_size=20),
)
def test_recovers_intact_records_regardless_of_split_size(level, at, lost, noise):
    records = [record(record_id, level) for record_id in range(8)]
    archive = b"".join(records)
    content = archive[:at] + noise + archive[at + lost :]
    entries = scan_in_splits(content)
    recovered = {
        content[e.offset : e.offset + e.length]
        for e in entries
        if isinstance(e, Record)
    }
    assert recovered >= {
        record_bytes for record_bytes in records if record_bytes in content
    }
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [0, *end_offsets] == [*(entry.offset for entry in entries), len(content)]
    assert scan_in_splits(content, 97) == entries


def test_salvages_corrupt_and_nested_archives_across_splits(spark, tmp_path):
    nested_archive = b"".join(record(record_id, None) for record_id in range(50, 56))
    parts = [
        record(1, None),
        b"junk",
        record(2, None, nested_archive),
        record(3, 4),
        record(4, 4)[:-9],
    ]
    (tmp_path / "a b%.warc").write_bytes(b"".join(parts))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(5, None) + record(6, None))
    )
    (tmp_path / "empty.warc").touch()
    result = warc.salvage_archives(spark, str(tmp_path), split_bytes=500)
    record_ids_df = result.records.selectExpr("fields['warc-record-id']")
    assert_rows_equal(
        record_ids_df, [(f"<urn:n:{record_id}>",) for record_id in (1, 2, 3, 5, 6)]
    )
    trailing_gap = (sum(map(len, parts[:4])), len(parts[4]), "truncated gzip member")
    assert_rows_equal(
        result.gaps.drop("path"), [(len(parts[0]), 4, "no version line"), trailing_gap]
    )


def test_salvage_command_writes_records_and_quarantine_log(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"junk" + record(1, 4))
    main(["salvage", str(tmp_path / "in"), str(tmp_path / "out")])
    records_df, gaps_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("records", "gaps")
    )
    assert_rows_equal(
        records_df.select("offset", "payload"), [(4, generate_text(1, 30).encode())]
    )
    assert_rows_equal(gaps_df.select("offset", "length"), [(0, 4)])


def test_failed_task_attempt_leaves_no_partial_file(spark, tmp_path):
    def flaky_writer(stream, batches):
        stream.write(b"x" * sum(batch.num_rows for batch in batches))
        assert TaskContext.get().attemptNumber() > 0
        return [stream.tell()]

    manifest_df = write_files(
        spark.range(9, numPartitions=3), str(tmp_path), ".x", flaky_writer, "size long"
    )
    sizes = {path.name: path.stat().st_size for path in tmp_path.iterdir()}
    assert sizes == dict(manifest_df.collect())
    assert manifest_df.count() == 3
    with pytest.raises(InvalidInputError, match="not empty"):
        write_files(spark.range(1), str(tmp_path), ".x", flaky_writer, "size long")


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archives(
        create_metadata_df(spark, [], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert warc.resolve_revisits(
        warc.salvage_archives(spark, str(tmp_path)).records
    ).isEmpty()


def test_round_trip_query_returns_payload_digest_for_every_page(spark, small_dir):
    pages = collect_by_key(
        spark.read.parquet(str(Path(small_dir, "pages.parquet"))), "page_id"
    )
    actual = collect_by_key(queries.warc_round_trip(spark, small_dir), "page_id")
    assert {page_id: row["payload_digest"] for page_id, row in actual.items()} == {
        page_id: sha1(page["html"]) for page_id, page in pages.items()
    }
