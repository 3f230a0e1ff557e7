"""On-disk format for token ids, transposed into bit or byte planes for better compression.

A token directory holds files of consecutive documents and a Parquet ``manifest`` that records each
file's offset in the global token stream. All numbers are little-endian, and each file contains:

1. the chunks: for each block of ``block_ids`` ids, one checksummed zstandard frame per plane,
   least significant bit or byte first;
2. the chunk index: the 64-bit offset of every frame, plus the end offset of the last;
3. the document table: 64-bit ``doc_id`` and token count per document;
4. the ``FOOTER``, with a CRC-32 of the chunk index and document table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from txrisk.errors import InvalidInputError, VerificationError
from txrisk.llm.files import open_file, write_files
from txrisk.llm.frames import select_texts
from txrisk.llm.tasks import Batches, map_partitions
from txrisk.llm.tokenizer import BroadcastTokenizer, pack_uint32_ids
from txrisk.operators.ordered import OrderedGroups, sum_before
from txrisk.sources import filesystem

MAGIC = b"PLANES01"
# Bytes per id, bits per plane, ids per block, frame count, document count, checksum, magic bytes.
FOOTER = struct.Struct("<BBIQQI8s")
PLANE_BITS = {"bit": 1, "byte": 8}
MANIFEST = "manifest"
FILE_SUMMARY_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
)
MAX_DOCS_PER_FILE = 1 << 22
TOKENS_PER_READ = 1 << 20
TOKENS_PER_TASK = 1 << 26


@dataclass(frozen=True)
class Layout:
    """Describes how a file's token ids are split into blocks and planes."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def planes(self) -> int:
        """The number of planes per chunk, each stored as one frame."""
        return 8 * self.id_bytes // self.plane_bits

    def transpose(self, ids: np.ndarray) -> list[bytes]:
        """Transpose one block of token ids into planes."""
        byte_planes = (
            ids.astype(self.dtype).view(np.uint8).reshape(-1, self.id_bytes).T.copy()
        )
        if self.plane_bits == 8:
            return [plane.tobytes() for plane in byte_planes]
        return [
            np.packbits(plane & (1 << bit)).tobytes()
            for plane in byte_planes
            for bit in range(8)
        ]

    def restore(self, planes: Sequence[bytes]) -> np.ndarray:
        """Rebuild one block of token ids. Bit planes may leave it zero-padded to a multiple of 8."""
        ids = self.dtype.type(0)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            values = values if self.plane_bits == 8 else np.unpackbits(values)
            ids = ids | values.astype(self.dtype) << plane_index * self.plane_bits
        return ids[: self.block_ids]


class TokenFileWriter:
    """Appends documents to a token file, buffering less than one block of ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: Layout, level: int):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._held = np.empty(0, layout.dtype)
        self._frame_offsets, self._documents = [0], []
        self.n_docs = self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents whose token ``ids`` are delimited by ``offsets``."""
        self._documents.append(np.column_stack([doc_ids, np.diff(offsets)]))
        self.n_docs, self.n_tokens = self.n_docs + len(doc_ids), self.n_tokens + len(
            ids
        )
        self._held = np.concatenate([self._held, ids])
        while len(self._held) >= self._layout.block_ids:
            self._write_chunk()

    def finish(self) -> tuple[int, ...]:
        """Finalize the file and return a summary row matching ``FILE_SUMMARY_SCHEMA``."""
        if len(self._held):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        tables = (
            np.concatenate([self._frame_offsets, documents.ravel()])
            .astype("<i8")
            .tobytes()
        )
        counts = len(self._frame_offsets) - 1, self.n_docs
        self._stream.write(tables)
        self._stream.write(
            FOOTER.pack(*astuple(self._layout), *counts, zlib.crc32(tables), MAGIC)
        )
        return (
            *documents[[0, -1], 0].tolist(),
            self.n_docs,
            self.n_tokens,
            self._stream.tell(),
        )

    def _write_chunk(self) -> None:
        block, self._held = np.split(self._held, [self._layout.block_ids])
        for plane in self._layout.transpose(block):
            self._stream.write(self._compressor.compress(plane))
            self._frame_offsets.append(self._stream.tell())


class TokenFile:
    """Random-access token file reader. Document ``doc_ids[i]`` begins at token ``starts[i]``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - FOOTER.size
        footer = file.read_at(FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        if not footer.endswith(MAGIC):
            raise VerificationError("The token file is cut off or of another format.")
        *layout, n_frames, n_docs, checksum, _ = FOOTER.unpack(footer)
        table_bytes = min(8 * (n_frames + 1 + 2 * n_docs), footer_offset)
        tables = file.read_at(table_bytes, footer_offset - table_bytes)
        if zlib.crc32(tables) != checksum:
            raise VerificationError("The index of the token file is damaged.")
        self._file, self._layout = file, Layout(*layout)
        self._frame_offsets, documents = np.split(
            np.frombuffer(tables, "<i8"), [n_frames + 1]
        )
        self.doc_ids = documents[::2]
        self.starts = np.cumsum(np.insert(documents[1::2], 0, 0))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the chunks that contain them."""
        if not 0 <= start < end <= self.starts[-1]:
            raise InvalidInputError(f"The file has no ids from {start} to {end}.")
        block_size = self._layout.block_ids
        blocks = [
            self._block(i)
            for i in range(start // block_size, (end - 1) // block_size + 1)
        ]
        return np.concatenate(blocks)[start % block_size :][: end - start]

    def _block(self, index: int) -> np.ndarray:
        n_planes = self._layout.planes
        bounds = self._frame_offsets[index * n_planes : (index + 1) * n_planes + 1]
        chunk = self._file.read_at(int(bounds[-1] - bounds[0]), int(bounds[0]))
        frames = (chunk[start:end] for start, end in pairwise(bounds - bounds[0]))
        try:
            return self._layout.restore(
                [zstandard.decompress(frame) for frame in frames]
            )
        except zstandard.ZstdError as error:
            raise VerificationError(
                f"Chunk {index} of the token file is damaged."
            ) from error


def write_tokens(
    docs_df: DataFrame,
    tokenizer: BroadcastTokenizer,
    output_dir: str,
    end_id: int,
    planes: str = "byte",
    block_ids: int = 1 << 16,
    tokens_per_file: int = 1 << 27,
    level: int = 3,
) -> DataFrame:
    """Tokenize documents into an empty directory in ``doc_id`` order, ending each with ``end_id``.

    ``planes`` is ``"byte"`` or ``"bit"``. Files roll over soon after reaching ``tokens_per_file``.
    The texts are shuffled once, to range-partition by id, and file offsets are derived from token
    counts. The manifest is written last, so its presence marks a complete write, and is returned.

    A null or empty text is encoded as just ``end_id``, and long texts may span multiple chunks.
    Rows with a null id are dropped, duplicate ids are resolved to the maximum text, and other
    columns are ignored. Empty input produces an empty manifest.
    """
    tokenizer.require_id(end_id)
    if planes not in PLANE_BITS or block_ids < 1:
        raise InvalidInputError(
            "planes must be 'bit' or 'byte', and block_ids positive."
        )
    layout = Layout(tokenizer.dtype.itemsize, PLANE_BITS[planes], block_ids)

    def write_token_file(stream: pa.NativeFile, batches: Batches) -> Sequence:
        encoder = tokenizer.encoder()
        writer = TokenFileWriter(stream, layout, level)
        for batch in batches:
            encoded = encoder.encode(batch["text"], end_id)
            writer.add(batch["doc_id"].to_numpy(), *encoder.unpack(encoded))
            if writer.n_tokens >= tokens_per_file or writer.n_docs >= MAX_DOCS_PER_FILE:
                break
        return writer.finish()

    sorted_df = (
        select_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files_df = write_files(
        sorted_df, output_dir, ".tokens", write_token_file, FILE_SUMMARY_SCHEMA
    )
    manifest_df = OrderedGroups.of(files_df, [], ["first_doc_id"]).accumulate(
        start=sum_before("n_tokens")
    )
    manifest_df.write.parquet(filesystem.join(output_dir, MANIFEST))
    return read_manifest(docs_df.sparkSession, output_dir)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return each ``file`` with its ``FILE_SUMMARY_SCHEMA`` columns and ``start`` token offset."""
    path = filesystem.join(token_dir, MANIFEST)
    filesystem.require_exists(spark, path, "manifest of token files")
    reader = spark.read.schema(f"file string, {FILE_SUMMARY_SCHEMA}, start long")
    return reader.parquet(filesystem.literal(path))


def _read_documents(path: str, file_start: int) -> Iterator[Sequence]:
    with open_file(path) as file:
        reader = TokenFile(file)
        batch_starts = np.flatnonzero(
            np.diff(reader.starts[:-1] // TOKENS_PER_READ, prepend=-1)
        )
        for first, end in pairwise([*batch_starts, len(reader.doc_ids)]):
            starts = reader.starts[first : end + 1]
            ids = pack_uint32_ids(reader.ids(starts[0], starts[-1]), starts - starts[0])
            yield [
                reader.doc_ids[first:end],
                file_start + starts[:-1],
                np.diff(starts),
                ids,
            ]


def read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` for each stored document.

    The ids are packed as little-endian uint32 values. The read fails on corrupt files.
    """
    manifest_df = read_manifest(spark, token_dir)
    root = filesystem.qualify_path(spark, token_dir)
    total_tokens = manifest_df.groupBy().sum("n_tokens").first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // TOKENS_PER_TASK
    )

    def read_files(batches: Batches) -> Iterable[Sequence]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_documents(
                filesystem.join(root, entry["file"]), entry["start"]
            )

    files_df = manifest_df.select("file", "start").repartition(n_partitions)
    return map_partitions(
        files_df, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
