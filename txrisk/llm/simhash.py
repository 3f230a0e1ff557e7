"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.components import connected_components
from txrisk.llm.frames import save, select_texts, exclude_documents
from txrisk.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from txrisk.llm.tasks import map_batches

SEED = 42


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words forms a single shingle, and one with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_size, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    partitions: int = 3,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id``, the component's minimum id.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and are deduplicated
    before the search. Null and blank texts all have fingerprint zero, and long texts are not
    truncated. Rows with a null id are dropped, duplicate ids are resolved to the maximum text, and
    other columns are ignored. Empty input returns no rows.
    """
    if shingle_size < 1:
        raise InvalidInputError("shingle_words must be positive.")

    def fingerprint_batch(batch: pa.RecordBatch) -> Sequence:
        fingerprints = [
            fingerprint(text, shingle_size) for text in batch["text"].to_pylist()
        ]
        return [batch["doc_id"], fingerprints]

    fingerprints_df = save(
        map_batches(
            select_texts(docs_df), fingerprint_batch, "doc_id long, fingerprint long"
        )
    )
    distinct_df = save(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    )
    roots_df = connected_components(
        find_hamming_edges(distinct_df, max_distance, partitions)
    )
    components_df = distinct_df.join(
        roots_df, F.col("fingerprint") == F.col("node"), "left"
    )
    components_df = save(
        components_df.selectExpr(
            "fingerprint", "first_doc", "nvl(root, fingerprint) AS root"
        )
    )
    component_ids_df = save(
        components_df.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    )
    return fingerprints_df.join(
        components_df.join(component_ids_df, "root"), "fingerprint"
    ).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id document, unchanged, per group from :func:`find_near_duplicate_groups`."""
    groups_df = find_near_duplicate_groups(docs_df, shingle_size, max_distance)
    return exclude_documents(docs_df, groups_df.filter("doc_id > component_id"))
