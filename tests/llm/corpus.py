"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.runtime import create_metadata_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
SYLLABLES = "ka lo mi ne ra su ti vo ze an or él ün".split()
SHORT_WORDS = "the of and a in to is".split()
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "id start end score kept lines spans fingerprint component_id other row count".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of synthetic words, about a quarter of them from ``SHORT_WORDS``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(SHORT_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return ``text`` with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 90),
    -1: None,
    0: "",
    1: " \t\r\n\x0b\f\n",
    2: "one",
    3: "One TWO three",
    4: "one two\tthree",
    5: "naïve Ünï ΣΑΣ İ é   x y \x85 \x1c 日本語のテキスト 😀😀 \x00 nul\r\nline",
    6: "it's  'll 12.5% a<|endoftext|>b  <|endoftext|> <|startoftext|>\n\n\nend  ",
    7: "a" * 1500,
    8: "é日😀" * 200,
    9: "# * $ % & | < >\n" * 30,
    10: generate_text(1, 90),
    11: "\n".join(generate_text(seed, 40) for seed in range(100, 700)),
    2**63 - 1: replace_random_words(generate_text(1, 90), 1),
}


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a documents DataFrame from a mapping of ``doc_id`` to text."""
    return create_metadata_df(
        spark,
        [dict(zip(DOCUMENTS_SCHEMA, row)) for row in texts.items()],
        DOCUMENTS_SCHEMA,
    )


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create documents with exact and null-text duplicates, a null ID and conflicting columns."""
    rows = [
        *texts.items(),
        *list(texts.items())[::2],
        *((doc_id, None) for doc_id in list(texts)[::3]),
    ]
    rows = [
        dict(zip(DOCUMENTS_SCHEMA, row))
        for row in [*rows, (None, generate_text(1, 90))]
    ]
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "odd.name": F.expr("map(1, 2)")
    }
    return create_metadata_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)


def read_texts(data_dir: str) -> dict[int, str]:
    """Read an exported documents table into a mapping of ``doc_id`` to text."""
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=list(DOCUMENTS_SCHEMA)
    )
    return dict(zip(*table.to_pydict().values()))


@cache
def library_tokenizer(tokenizer_name: str) -> Tokenizer:
    """Load an unmodified tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name)))


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode the full text with the library tokenizer and return its token IDs."""
    return (
        library_tokenizer(tokenizer_name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Unpack a binary ``ids`` column value into a list of token IDs."""
    return np.frombuffer(packed_ids, "<u4").tolist()
