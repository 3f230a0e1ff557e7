"""Conversion between Arrow binary arrays and flat NumPy buffers, and buffer hashing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15
HASH_BLOCK = 1 << 15


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets, from 0 to the total length.

    The input must not contain nulls.
    """
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array without copying the data."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def digest(content: bytes | np.ndarray) -> bytes:
    """Return a 128-bit cryptographic hash of ``content`` for use as a join key."""
    return hashlib.blake2b(content, digest_size=16).digest()


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@lru_cache(maxsize=4)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = np.array([[HASH_BASE], [pow(HASH_BASE, -1, 1 << 64)]], np.uint64)
    powers, inverse_powers = np.cumprod(np.repeat(bases, count, axis=1), axis=1)
    return powers, inverse_powers * np.uint64(HASH_BASE)


def rolling_hashes(
    data: np.ndarray, window_size: int, overlap: int = 0
) -> Iterator[tuple]:
    """Yield polynomial hashes of all ``window_size``-byte windows, in CPU-cache-sized blocks.

    Each block is a ``(start offset, hashes)`` pair and shares ``overlap`` hashes with the next.
    """
    block_bytes = HASH_BLOCK + overlap + window_size - 1
    powers, inverse_powers = _hash_powers(block_bytes)
    for start in range(0, len(data) - window_size - overlap + 1, HASH_BLOCK):
        block = data[start : start + block_bytes]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[window_size:] - prefix_sums[:-window_size]
        hashes *= inverse_powers[: len(hashes)]
        yield start, hashes
