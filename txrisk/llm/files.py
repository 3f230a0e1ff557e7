"""Read and write custom file formats from Spark tasks on any filesystem that Arrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from txrisk.errors import InvalidInputError
from txrisk.llm.frames import save
from txrisk.llm.tasks import Batches, map_batches, map_partitions
from txrisk.sources import filesystem

BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open an absolute or fully qualified path for random-access reads."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    return arrow_fs.open_input_file(fs_path)


def write_files(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    write_batches: Callable[[pa.NativeFile, Batches], Sequence],
    schema: str,
) -> DataFrame:
    """Write ``df`` to an empty ``output_dir`` and return each ``file`` name with its metadata.

    ``write_batches`` consumes the batches for one file and returns its metadata. Each task attempt
    writes uniquely named files to a hidden staging directory. Only files from attempts that Spark
    accepts are committed, so executor loss and speculation leave no partial or duplicate files.
    """
    spark = df.sparkSession
    if filesystem.list_entry_names(spark, output_dir):
        raise InvalidInputError(f"{output_dir} is not empty.")
    target_dir = filesystem.qualify_path(spark, output_dir)
    temp_dir = filesystem.TemporaryDir(spark, target_dir, "_pending")
    staging_dir = temp_dir.path

    def write_partition(batches: Batches) -> Iterable[Sequence]:
        arrow_fs, fs_path = _resolve_filesystem(staging_dir)
        for first_batch in batches:
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
            )
            with arrow_fs.open_output_stream(
                f"{fs_path}/{name}", None, BUFFER_BYTES
            ) as stream:
                metadata = write_batches(stream, chain([first_batch], batches))
            yield [[value] for value in (name, *metadata)]

    def commit_files(batch: pa.RecordBatch) -> Sequence:
        (arrow_fs, src), (_, dst) = _resolve_filesystem(
            staging_dir
        ), _resolve_filesystem(target_dir)
        for name in batch["file"].to_pylist():
            if not arrow_fs.get_file_info(f"{dst}/{name}").is_file:
                arrow_fs.move(f"{src}/{name}", f"{dst}/{name}")
        return batch.columns

    try:
        manifest = save(map_partitions(df, write_partition, f"file string, {schema}"))
        map_batches(manifest.select("file"), commit_files, "file string").count()
    finally:
        temp_dir.remove()
    return manifest
