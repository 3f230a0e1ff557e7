"""Document-level text metrics used by the quality rules and the quality classifier.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Lines are separated by line feeds.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.llm.frames import select_texts
from txrisk.llm.tasks import map_batches

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

# Byte values included in each character count. A character is counted by its first UTF-8 byte.
UTF8_START_BYTES = {*range(0x80), *range(0xC0, 0x100)}
CHARACTER_CLASSES = {
    "word_chars": UTF8_START_BYTES - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_exclamations": set(b"!"),
}
WORD_METRICS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_top_word",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
METRICS = (*WORD_METRICS, *CHARACTER_CLASSES)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _compute_word_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(counts),
        sum(count for word, count in counts.items() if len(word) <= SHORT_WORD_BYTES),
        max(counts.values(), default=0),
        sum(map(operator.eq, words, words[1:])),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
    )


def _measure_batch(batch: pa.RecordBatch) -> Sequence:
    masks = np.array(
        [np.isin(range(256), list(chars)) for chars in CHARACTER_CLASSES.values()]
    )
    rows = [
        (
            *_compute_word_metrics(text),
            *masks @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
        )
        for text in batch["text"].to_pylist()
    ]
    return [batch["doc_id"], *np.array(rows, np.int64).T]


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``METRICS`` for each document, all zero for null or blank text.

    ``n_top_word`` counts occurrences of the most frequent word, ``n_stutters`` consecutive
    duplicate words, ``n_repeat_words`` words covered by a repeated 5-gram, and ``n_dup_lines``
    duplicates of an earlier line. Blank lines are not counted.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *METRICS))
    return map_batches(select_texts(docs), _measure_batch, schema)
