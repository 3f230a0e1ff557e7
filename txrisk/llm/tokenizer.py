"""Tokenize text columns with a ``tokenizers`` file, encoding each distinct word only once.

Between operators, a text's token ids are packed into one binary value as little-endian uint32.
Within an operator they use the narrowest dtype that fits the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txrisk.errors import InvalidInputError, MissingInputError
from txrisk.llm.buffers import flatten, unflatten

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 64

# A word ends before a space or line feed that follows a visible character, and before punctuation
# that follows a letter. The pipe character is excluded because special tokens contain it.
PUNCTUATION = string.punctuation.replace("|", "").encode()
WORD_END = re.compile(
    rb"(?:(?<=[!-~])|(?<=\xc3[\x80-\xbf]))(?=[ \n])|(?<=[A-Za-z])(?=[%s])"
    % re.escape(PUNCTUATION)
)
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD = re.compile(f" ?[{LATIN_LETTERS}]+")

# Tokenizer pipeline steps that are known never to cross a word boundary.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORDWISE_PRE_TOKENIZERS = [
    [{**BYTE_LEVEL, "use_regex": True}],
    [WORD_SPLIT, {**BYTE_LEVEL, "use_regex": False}],
]


def _byte_classes(first_class: bytes, second_class: bytes) -> bytes:
    return bytes(
        (byte in first_class) | (byte in second_class) << 1 for byte in range(256)
    )


_BEFORE_END = _byte_classes(bytes(range(0x21, 0x7F)), string.ascii_letters.encode())
_AFTER_END = _byte_classes(b" \n", PUNCTUATION)


def word_end_mask(text: bytes) -> np.ndarray:
    """Return a boolean mask over positions 0 through ``len(text)`` marking ``WORD_END`` matches."""
    data = np.frombuffer(text, np.uint8)
    before_flags = np.frombuffer(text.translate(_BEFORE_END), np.uint8).copy()
    before_flags[1:] |= (data[:-1] == 0xC3) & (data[1:] >> 6 == 2)
    is_word_end = np.zeros(len(text) + 1, bool)
    is_word_end[1:-1] = (
        before_flags[:-1] & np.frombuffer(text.translate(_AFTER_END), np.uint8)[1:]
    )
    return is_word_end


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    normalizers = _get_pipeline_steps(definition.get("normalizer"), "normalizers")
    return (
        all(step in WORDWISE_NORMALIZERS for step in normalizers)
        and _get_pipeline_steps(definition.get("pre_tokenizer"), "pretokenizers")
        in WORDWISE_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )


class Encoder:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer supports word-by-word encoding, texts are split into words and the ids of
    frequent words are cached. Otherwise, each text is encoded whole.
    """

    def __init__(self, definition: str):
        self._is_wordwise = _is_wordwise(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(np.uint16 if self.id_count <= 1 << 16 else np.uint32)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Encode each UTF-8 text as packed ``dtype`` token ids, appending ``end_id`` if given."""
        data, offsets = flatten(texts)
        is_boundary = (
            word_end_mask(data.tobytes())
            if self._is_wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten(data, boundaries).dictionary_encode()
        encoded_words = pa.array(
            self._look_up(words.dictionary.to_numpy(False)), pa.large_binary()
        )
        ids, word_offsets = flatten(encoded_words.take(words.indices))
        encoded = unflatten(ids, word_offsets[np.searchsorted(boundaries, offsets)])
        if end_id is None:
            return encoded
        suffix, separator = pa.array(
            [self.dtype.type(end_id).tobytes(), b""], pa.large_binary()
        )
        return pc.binary_join_element_wise(encoded, suffix, separator)

    def encode_one(self, text: bytes) -> bytes:
        """Like :meth:`encode`, but for a single short text."""
        return b"".join(
            self._look_up(WORD_END.split(text) if self._is_wordwise else [text])
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids delimited by ``offsets`` as ``tokenizers`` does, keeping special tokens."""
        if self._tokenizer.decoder is None:
            tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(ids))
            return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))
        sequences = (seq.tolist() for seq in np.split(ids, offsets[1:-1]))
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ]
        )

    def unpack(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the output of :meth:`encode` into a flat id array and per-text offsets."""
        data, offsets = flatten(encoded)
        return data.view(self.dtype), offsets // self.dtype.itemsize

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self.id_count)), pa.large_string()
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from ``PLAIN_WORD`` characters to their normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess_char(char: str) -> str:
            normalized = char if normalizer is None else normalizer.normalize_str(char)
            return "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        return {ord(char): preprocess_char(char) for char in f" {LATIN_LETTERS}"}

    def _look_up(self, words: list[bytes] | np.ndarray) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS // 2))
        get_cached = self._known.get
        return [get_cached(word) or self._learn(word) for word in words]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._is_wordwise and PLAIN_WORD.fullmatch(text):
            ids = [token.id for token in self._merge(text.translate(self._spelling))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = array(self.dtype.char, ids).tobytes()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self._known[word] = encoded
        return encoded


def pack_uint32_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each id sequence delimited by ``offsets`` as little-endian uint32 bytes."""
    return unflatten(ids.astype("<u4"), offsets)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer definition that is read once and broadcast, so executors need no local file."""

    definition: Broadcast
    id_count: int
    dtype: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, tokenizer_dir: str | None = None
    ) -> BroadcastTokenizer:
        """Load ``name``, a path or a file name in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
        path = Path(tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if not path.is_file():
            raise MissingInputError(f"There is no tokenizer at {path}.")
        definition = path.read_text(encoding="utf-8")
        encoder = Encoder(definition)
        return cls(
            spark.sparkContext.broadcast(definition), encoder.id_count, encoder.dtype
        )

    def encoder(self) -> Encoder:
        """Return this Python worker's encoder, whose word cache is reused across tasks."""
        return _get_encoder(self.definition.value)

    def require_id(self, token_id: int) -> None:
        """Raise ``InvalidInputError`` if ``token_id`` is outside the vocabulary range."""
        if not 0 <= token_id < self.id_count:
            raise InvalidInputError(f"The tokenizer has no id {token_id}.")
