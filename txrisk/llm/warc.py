"""Write pages to deduplicated WARC archives and recover records from corrupt archives."""

from __future__ import annotations

import logging
import math
import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.files import open_file, write_files
from txrisk.llm.frames import deduplicate_by_key, save, join_annotations
from txrisk.llm.tasks import BATCH_BYTES, Batches, rows_to_columns, map_partitions
from txrisk.llm.warc_format import (
    Gap,
    Record,
    Scanner,
    serialize_record,
    format_sha1_digest,
)
from txrisk.operators.skew import Lookup
from txrisk.sources import filesystem

log = logging.getLogger(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
ENTRIES_SCHEMA = (
    "path string, split long, offset long, length long, reason string, "
    "fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
)
ENTRY_BYTES = 1024


def _record_id(page_id: int, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{payload_digest}').urn}>"


def _serialize_page(page: dict, captured_at: str, level: int | None) -> bytes:
    payload_digest = format_sha1_digest(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", string.punctuation
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER.format(len(page["payload"])).encode()
    if page["original"] is None:
        return serialize_record(fields, http_header + page["payload"], level)
    fields["WARC-Type"] = "revisit"
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(page["original"], payload_digest)
    return serialize_record(fields, http_header, level)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    target_file_bytes: int = 1 << 30,
    level: int | None = 4,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID is
    stored as a response and the rest as revisit records that refer to it. Each record is a gzip
    member, or uncompressed if ``level`` is ``None``. Output rolls over to a new file after the
    batch that reaches ``target_file_bytes``.

    A null ``html`` becomes an empty payload, a missing ``url`` becomes ``urn:page:<id>``, and
    characters not allowed in a header are percent-encoded. Rows with a null ID are dropped,
    duplicate IDs keep the greatest ``html``, and other columns are ignored. Empty input writes no
    files.
    """
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    url = F.col("url").cast("string").cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), url, payload)
    pages = deduplicate_by_key(pages, "page_id", "payload")
    candidates = pages.filter(F.length("payload") >= min_revisit_bytes)
    digests = save(
        candidates.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    original_id = F.min("page_id").alias("original")
    groups = digests.groupBy("digest").agg(original_id, F.count("*").alias("n"))
    duplicates = digests.join(save(groups.filter("n > 1")), "digest").filter(
        "page_id > original"
    )

    def write_records(stream: pa.NativeFile, batches: Batches) -> Sequence:
        num_records = 0
        for batch in batches:
            for page in batch.to_pylist():
                stream.write(_serialize_page(page, captured_at, level))
            num_records += batch.num_rows
            if stream.tell() >= target_file_bytes:
                break
        return num_records, stream.tell()

    annotated = join_annotations(
        pages, duplicates.select("page_id", "original"), "page_id"
    )
    suffix = ".warc" if level is None else ".warc.gz"
    return write_files(
        annotated, output_dir, suffix, write_records, "n_records long, n_bytes long"
    )


@dataclass(frozen=True)
class SalvageResult:
    """The valid records and corrupt byte ranges found in a directory of archives.

    ``records`` has ``path``, ``offset``, ``length``, the header ``fields`` keyed by lowercase name,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1 of the bytes read) and ``payload``.
    ``gaps`` is the quarantine log: ``path``, ``offset``, ``length`` and ``reason``.
    """

    records: DataFrame
    gaps: DataFrame


def _entry_to_row(entry: Record | Gap, payloads: bool) -> tuple:
    if isinstance(entry, Gap):
        return *entry, None, None, None, None
    payload_digest = format_sha1_digest(entry.payload).removeprefix("sha1:")
    payload = entry.payload if payloads else None
    record_values = entry.fields, len(entry.payload), payload_digest, payload
    return entry.offset, entry.length, None, *record_values


def _scan_split(path: str, start: int, end: int, payloads: bool) -> Iterator[Sequence]:
    rows, buffered_bytes = [], 0
    with open_file(path) as file:
        for entry in Scanner(file).entries(start, end):
            rows.append((path, start, *_entry_to_row(entry, payloads)))
            buffered_bytes += ENTRY_BYTES + len(rows[-1][-1] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield rows_to_columns(rows)
                rows, buffered_bytes = [], 0
    yield rows_to_columns(rows)


def _drop_nested_entries(entries: DataFrame) -> DataFrame:
    """Drop entries that start inside a record from an earlier split, such as an embedded WARC."""
    extents = entries.groupBy("path", "split").agg(
        F.min("offset").alias("first"),
        F.max(F.col("offset") + F.col("length")).alias("reach"),
    )
    window = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = extents.withColumn("covered", F.max("reach").over(window)).filter(
        "covered > first"
    )
    bounds = Lookup.stored(
        save(overlaps.select("path", "split", "covered")), ["path", "split"]
    )
    joined = entries.join(bounds.join_side(), ["path", "split"], "left")
    return joined.filter("covered IS NULL OR offset >= covered").drop(
        "split", "covered"
    )


def salvage_archives(
    spark: SparkSession, path: str, payloads: bool = True, split_bytes: int = 128 << 20
) -> SalvageResult:
    """Recover all valid records from the ``.warc`` and ``.warc.gz`` files under ``path``.

    A valid record has an intact gzip member (if compressed), a version line and the mandatory
    fields, matches its declared length and digests, and is at most 1 GiB. After a validation
    failure, reading resumes at the next valid member or version line and the skipped bytes are
    logged as one gap. Files are read in parallel, in splits of ``split_bytes``. If ``payloads`` is
    false, the ``payload`` column is null.
    """
    filesystem.require_exists(spark, path, "folder of archives")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(
        filesystem.literal(path)
    )
    files = files.select("path", "length").filter("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / split_bytes)
    )
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.withColumn("start", F.explode(start_offsets)).repartition(num_tasks)

    def scan_splits(batches: Batches) -> Iterable[Sequence]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            end = min(split["start"] + split_bytes, split["length"])
            yield from _scan_split(split["path"], split["start"], end, payloads)

    entries = _drop_nested_entries(
        save(map_partitions(splits, scan_splits, ENTRIES_SCHEMA))
    )
    gaps = entries.filter("reason IS NOT NULL").select(
        "path", "offset", "length", "reason"
    )
    for reason, count, size in (
        gaps.groupBy("reason").agg(F.count("*"), F.sum("length")).collect()
    ):
        log.warning(
            "Quarantined %d gaps of %d bytes in %s: %s", count, size, path, reason
        )
    return SalvageResult(entries.filter("reason IS NULL").drop("reason"), gaps)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, joining each revisit to its original payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url`` and ``payload``. A revisit whose response is missing has a null payload.
    """
    fields = F.col("fields")
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    pages = records.select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("target"),
        *payload_cols,
    )
    responses = pages.filter("record_type = 'response'")
    revisits = pages.filter("record_type = 'revisit'").drop(*payload_cols)
    originals = responses.selectExpr(
        "record_id AS target", "page_id AS refers_to", *payload_cols
    )
    referenced = originals.join(
        revisits.select("target").distinct(), "target", "left_semi"
    )
    resolved = revisits.join(
        save(referenced.dropDuplicates(["target"])), "target", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "payload",
    )
