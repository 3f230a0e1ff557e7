"""Read and write CSV deliveries in a landing directory as numbered lines.

A delivery is a single file, optionally compressed, in the landing directory or any subdirectory.
A delivery too large for one writer may instead be a ``delivery=<file name>`` directory of
consecutively numbered chunks, with the header in the first chunk only. Both forms must be
published by an atomic rename.

File names that are not safe directory names are hashed, and the ``_names`` table maps each hash to
the original name. Readers strip a byte-order mark at the start of a file, so in a chunk a leading
carriage return escapes the next character and is not part of the line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.operators.skew import Lookup
from txrisk.runtime import stage
from txrisk.sources import filesystem
from txrisk.sources.tables import Table

CHUNKED_DELIVERY_KEY = "delivery"
SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"


@dataclass(frozen=True)
class Delivery:
    """A delivered file. The same name with another ``path`` or ``version`` is a new delivery."""

    file_name: str
    path: str
    version: str


def get_delivery_location(path: str) -> str:
    """Strip the scheme and host from ``path`` to match ``file_name`` in :func:`read_lines`."""
    return re.sub(SCHEME_AND_HOST_PATTERN, "", path)


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[Delivery]:
    """Recursively list deliveries under ``landing_dir``, sorted by subdirectory and file name."""

    def walk(parent_dir: str) -> Iterator[str]:
        for name in filesystem.list_entry_names(spark, parent_dir):
            path = filesystem.join(parent_dir, name)
            is_subdir = not name.startswith(
                f"{CHUNKED_DELIVERY_KEY}="
            ) and filesystem.is_dir(spark, path)
            yield from walk(path) if is_subdir else [path]

    filesystem.require_exists(spark, landing_dir, "folder of CSV files")
    return list_deliveries_at(spark, landing_dir, walk(landing_dir))


def list_deliveries_at(
    spark: SparkSession, landing_dir: str, paths: Iterable[str]
) -> list[Delivery]:
    """List deliveries at ``paths`` under ``landing_dir``, sorted as in :func:`list_deliveries`."""
    qualified_paths = (filesystem.qualify_path(spark, path) for path in paths)
    names_by_path = {
        path: path.rpartition("/")[2].removeprefix(f"{CHUNKED_DELIVERY_KEY}=")
        for path in qualified_paths
    }
    hashes, names_by_hash = [
        name for name in names_by_path.values() if name.startswith("~")
    ], {}
    if hashes and (names_table := _names(spark, landing_dir)).exists():
        names_by_hash = dict(
            names_table.read()
            .filter(F.col(CHUNKED_DELIVERY_KEY).isin(hashes))
            .collect()
        )
    deliveries = [
        Delivery(names_by_hash.get(name, name), path, filesystem.version(spark, path))
        for path, name in names_by_path.items()
    ]
    return sorted(
        deliveries,
        key=lambda delivery: (delivery.path.rpartition("/")[0], delivery.file_name),
    )


def delivery_path(uri: Column) -> Column:
    """Return the decoded delivery path for ``uri``: the file itself, or a chunk's directory."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, rf"(/{CHUNKED_DELIVERY_KEY}=[^/]*)/[^/]*\z", "$1")


def _names(spark: SparkSession, landing_dir: str) -> Table:
    columns = {CHUNKED_DELIVERY_KEY: "string", "file_name": "string"}
    return Table(spark, filesystem.join(landing_dir, "_names"), columns)


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read deliveries as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    File names are not unique, so ``file_name`` is the full path from :func:`get_delivery_location`.
    Large files are read in parallel splits without shuffling lines: each line is numbered within
    its split and then offset by the line counts of the preceding splits.
    """
    text_df = spark.read.text(
        [filesystem.literal(path) for path in paths], lineSep="\n"
    )
    is_escaped = rf"startswith(value, '\r') AND contains(_metadata.file_path, '/{CHUNKED_DELIVERY_KEY}=')"
    line_expr = f"if({is_escaped}, substr(value, 2), value)"
    lines_df = stage(
        text_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_no",
            rf"if(endswith(value, '\r'), left({line_expr}, length({line_expr}) - 1), {line_expr}) AS line_text",
        )
    )
    split_keys = ["uri", "split_start"]
    location_col = F.regexp_replace(
        delivery_path(F.col("uri")), SCHEME_AND_HOST_PATTERN, ""
    )
    file_window = Window.partitionBy("file_name").orderBy(F.length("uri"), *split_keys)
    cumulative_lines = F.sum("lines").over(file_window)
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("row_no").alias("last_row"))
        .withColumn("file_name", location_col)
        .select(
            *split_keys,
            "file_name",
            (cumulative_lines - F.col("last_row")).alias("shift"),
        )
    )
    joined_df = Lookup.computed(offsets_df, split_keys).attach(
        lines_df, "row_no", "inner"
    )
    return joined_df.selectExpr("file_name", "row_no + shift AS line_no", "line_text")


def write_deliveries(
    lines_df: DataFrame, landing_dir: str, *partition_cols: str
) -> None:
    """Write archived lines losslessly as chunked deliveries, overwriting any with the same name.

    ``partition_cols`` determine the subdirectory of ``landing_dir`` that each delivery goes to.
    """
    safe_name_col = F.expr(filesystem.safe_name_sql("file_name"))
    names_df = (
        lines_df.select("file_name")
        .distinct()
        .withColumn(CHUNKED_DELIVERY_KEY, safe_name_col)
    )
    _names(lines_df.sparkSession, landing_dir).append(names_df)
    sort_cols = [*partition_cols, CHUNKED_DELIVERY_KEY, "line_no"]
    keyed_df = lines_df.withColumn(CHUNKED_DELIVERY_KEY, safe_name_col)
    chunks_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    escaped_line = F.regexp_replace("line_text", "^([\ufeff\r])", "\r$1")
    writer = chunks_df.select(
        *partition_cols, CHUNKED_DELIVERY_KEY, escaped_line
    ).write.partitionBy(*partition_cols, CHUNKED_DELIVERY_KEY)
    writer.mode("overwrite").options(partitionOverwriteMode="dynamic").text(
        landing_dir, lineSep="\r\n"
    )
