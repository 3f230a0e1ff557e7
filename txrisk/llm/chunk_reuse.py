"""BPE encoding that encodes chunks shared between documents only once.

Content-defined chunking with a rolling hash gives copies and quotations the same chunks regardless
of their position. The token ids of a repeated chunk are reused in every document that contains it.
A chunk may end mid-word, so the text around each chunk boundary is then re-encoded.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.buffers import digest, flatten, rolling_hashes
from txrisk.llm.frames import save, select_texts, join_annotations
from txrisk.llm.tasks import map_batches
from txrisk.llm.tokenizer import (
    Encoder,
    BroadcastTokenizer,
    pack_uint32_ids,
    word_end_mask,
)

HASH_WINDOW = 16
INITIAL_CONTEXT_SIZE = 2

Part = tuple[int, int, bytes | None]


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return ``offsets`` plus boundaries about ``chunk_bytes`` apart, never inside a character."""
    threshold = np.uint64((1 << 64) // chunk_bytes)
    blocks = rolling_hashes(data[:-1], HASH_WINDOW)
    matches = [
        start + HASH_WINDOW + np.flatnonzero(hashes < threshold)
        for start, hashes in blocks
    ]
    bounds = np.concatenate([offsets[:0], *matches])
    text_starts = offsets[np.searchsorted(offsets, bounds, "right") - 1]
    is_valid = (bounds - text_starts >= HASH_WINDOW) & (data[bounds] >> 6 != 2)
    bounds = bounds[is_valid]
    text_starts = text_starts[is_valid]
    previous_bounds = np.maximum(np.concatenate([[0], bounds])[:-1], text_starts)
    return np.union1d(bounds[bounds - previous_bounds >= chunk_bytes // 8], offsets)


def _split_into_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    def chunk_batch(batch: pa.RecordBatch) -> Sequence:
        data, offsets = flatten(batch["text"])
        bounds = find_chunk_boundaries(data, offsets, chunk_bytes)
        row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        digests = [digest(data[start:end]) for start, end in pairwise(bounds.tolist())]
        starts = bounds[:-1] - offsets[row_indices]
        ends = bounds[1:] - offsets[row_indices]
        return [batch["doc_id"].take(row_indices), starts, ends, digests]

    return map_batches(
        docs, chunk_batch, "doc_id long, start int, end int, digest binary"
    )


def _encode_repeated_chunks(
    docs: DataFrame, chunks: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    """Encode the first occurrence of each repeated chunk and return its ``digest`` and ``ids``."""
    first = F.min(F.struct("doc_id", "start", "end")).alias("first")
    repeated = (
        chunks.groupBy("digest").agg(first, F.count("*").alias("n")).filter("n > 1")
    )
    chunks_by_doc = repeated.groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.start", "first.end", "digest")).alias("owned")
    )

    def encode_chunks(batch: pa.RecordBatch) -> Sequence:
        pairs = [
            (row["text"], chunk) for row in batch.to_pylist() for chunk in row["owned"]
        ]
        chunk_texts = pa.array(
            [text[chunk["start"] : chunk["end"]] for text, chunk in pairs]
        )
        return [
            [chunk["digest"] for _, chunk in pairs],
            tokenizer.encoder().encode(chunk_texts),
        ]

    source_docs = join_annotations(docs, chunks_by_doc, "doc_id", "inner")
    return map_batches(source_docs, encode_chunks, "digest binary, ids binary")


class ChunkedText:
    """A text split into pre-encoded chunks and the unencoded gaps between them."""

    def __init__(self, text: bytes, chunks: Sequence[Part]):
        self.text = text
        self.parts: list[Part] = []
        self._cuts = (
            [0, *np.flatnonzero(word_end_mask(text)).tolist(), len(text)]
            if chunks
            else []
        )
        position = 0
        for start, end, ids in sorted(chunks):
            # Skip chunks so short that re-encoding both boundaries would replace all their ids.
            if (
                bisect_left(self._cuts, end) - bisect_left(self._cuts, start)
                > 2 * INITIAL_CONTEXT_SIZE
            ):
                if position < start:
                    self.parts.append((position, start, None))
                self.parts.append((start, end, ids))
                position = end
        if position < len(text):
            self.parts.append((position, len(text), None))

    def join(self, encoder: Encoder, part_ids: Sequence[bytes]) -> bytearray:
        """Merge the token ids of independently encoded parts into the ids of the full text."""
        ids = bytearray()
        for (start, end, _), next_ids in zip(self.parts, part_ids, strict=True):
            if start:
                tail, merged, head = self._repair(encoder, ids, next_ids, start, end)
                ids[len(ids) - len(tail) :] = merged + next_ids[len(head) :]
            else:
                ids += next_ids
        return ids

    def _repair(
        self, encoder: Encoder, left: bytearray, right: bytes, boundary: int, end: int
    ) -> tuple[bytes, bytes, bytes]:
        """Re-encode a window around ``boundary``, doubling it until it matches both sides.

        The window matches if its separately encoded halves equal the ids being replaced, and its
        outermost words get the same ids whether the halves are encoded separately or together.
        """
        text = self.text
        bounds = self._cuts
        encode = encoder.encode_one
        index = bisect_left(bounds, boundary)
        context_size = INITIAL_CONTEXT_SIZE
        while True:
            first = max(index - context_size, 0)
            last = min(index + context_size, len(bounds) - 1)
            low, high = bounds[first], min(bounds[last], end)
            tail = encode(text[low:boundary])
            head = encode(text[boundary:high])
            merged = encode(text[low:high])
            prefix = encode(text[low : bounds[first + 1]]) if low else b""
            suffix = encode(text[bounds[last - 1] : high]) if high < end else b""
            left_ok = (
                left.endswith(tail)
                and tail.startswith(prefix)
                and merged.startswith(prefix)
            )
            right_ok = (
                right.startswith(head)
                and head.endswith(suffix)
                and merged.endswith(suffix)
            )
            if (left_ok and right_ok) or (low, high) == (0, end):
                return tail, merged, head
            context_size *= 2


def _encode_chunked_texts(
    encoder: Encoder, chunked_texts: Sequence[ChunkedText]
) -> pa.Array:
    gaps = [
        chunked.text[start:end]
        for chunked in chunked_texts
        for start, end, ids in chunked.parts
        if ids is None
    ]
    gap_ids = iter(encoder.encode(pa.array(gaps, pa.large_binary())).to_pylist())
    merged_ids = [
        chunked.join(
            encoder,
            [next(gap_ids) if ids is None else ids for _, _, ids in chunked.parts],
        )
        for chunked in chunked_texts
    ]
    return pa.array(merged_ids, pa.large_binary())


def encode_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    chunk_bytes: int = 512,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids``, ``reused_bytes`` and optionally ``decoded`` text.

    Token ids are little-endian uint32 values and match those from encoding the whole text at once,
    regardless of ``chunk_bytes``. Null or empty text yields no tokens. Rows with a null ``doc_id``
    are dropped, duplicate ids keep the lexicographically greatest text, and other columns are
    ignored. Empty input returns no rows.
    """
    if chunk_bytes < HASH_WINDOW:
        raise InvalidInputError(f"chunk_bytes must be at least {HASH_WINDOW}.")
    docs = select_texts(docs)
    chunks = save(_split_into_chunks(docs, chunk_bytes))
    reusable = chunks.join(
        save(_encode_repeated_chunks(docs, chunks, tokenizer)), "digest"
    )
    encoded_chunks = F.collect_list(F.struct("start", "end", "ids")).alias("known")

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        encoder = tokenizer.encoder()
        chunked_texts = [
            ChunkedText(
                row["text"], [tuple(chunk.values()) for chunk in row["known"] or []]
            )
            for row in batch.to_pylist()
        ]
        ids, offsets = encoder.unpack(_encode_chunked_texts(encoder, chunked_texts))
        reused_bytes = [
            sum(
                end - start
                for start, end, chunk_ids in chunked.parts
                if chunk_ids is not None
            )
            for chunked in chunked_texts
        ]
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            pack_uint32_ids(ids, offsets),
            reused_bytes,
        ]
        return [*columns, encoder.decode(ids, offsets)] if decoded else columns

    schema = "doc_id long, n_tokens long, ids binary, reused_bytes long"
    annotated = join_annotations(
        docs, reusable.groupBy("doc_id").agg(encoded_chunks), "doc_id"
    )
    return map_batches(
        annotated, encode_batch, f"{schema}, decoded string" if decoded else schema
    )


def decode_documents(encoded: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``. Null ids yield empty text."""

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        data, offsets = flatten(batch["ids"])
        return [
            batch["doc_id"],
            tokenizer.encoder().decode(data.view("<u4"), offsets // 4),
        ]

    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(df, decode_batch, "doc_id long, text string")
