"""Tokenization on Spark executors using a pretrained tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from tillhouse.llm.tasks import ship_library

BATCH_BYTES = 2 << 20

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 2000
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 naïve-looking (WORDS) .\r\n"
# Latin, Greek and Cyrillic letters, which no Unicode normalization form combines with adjacent letters.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_WORD_SUFFIXES = ["", ".", ","]


class BroadcastTokenizer:
    """A tokenizer for use on executors. Its file is read once on the driver and broadcast; its size is independent of the data."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        ship_library(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without truncating or adding special tokens. Null text is treated as empty."""
        token_ids, unit_offsets, unit_indices, text_offsets = _get_encoder(
            self._definition.value
        ).look_up(texts)
        lengths = np.diff(unit_offsets)[unit_indices]
        return (
            token_ids[concat_ranges(unit_offsets[unit_indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens that ``encode`` produces for each text."""
        _, unit_offsets, unit_indices, text_offsets = _get_encoder(
            self._definition.value
        ).look_up(texts)
        return np.diff(
            lengths_to_offsets(np.diff(unit_offsets)[unit_indices])[text_offsets]
        )


def count_tokens(
    documents: DataFrame, tokenizer: BroadcastTokenizer, *passthrough_cols: str
) -> DataFrame:
    """Return each document's ``passthrough_cols`` and the token count of its ``text`` as ``n_tokens``."""

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            yield batch.select(passthrough_cols).append_column(
                "n_tokens", pa.array(tokenizer.count(batch["text"]))
            )

    schema = StructType(
        [
            *documents.select(*passthrough_cols).schema,
            StructField("n_tokens", LongType()),
        ]
    )
    return documents.select(*passthrough_cols, col("text").cast("string")).mapInArrow(
        add_token_counts, schema
    )


class _CachingEncoder:
    """Encodes each distinct *unit* once. A unit is a word if the tokenizer discards whitespace, otherwise a full text."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_pre_tokenizer = json.loads(definition).get("pre_tokenizer") is not None
        self._by_word = has_pre_tokenizer and self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]
        self._known: dict[str, bytes] = {}
        self._shortcut = (
            _FastPathEncoder(self._tokenizer, self._encode) if self._by_word else None
        )

    def look_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the distinct units, followed by the unit indices and offsets of the texts."""
        units = texts.fill_null("")
        text_offsets = np.arange(len(texts) + 1)
        if self._by_word:
            words = pc.ascii_split_whitespace(units)
            units = words.flatten()
            text_offsets = words.offsets.to_numpy()
        dictionary_array = units.dictionary_encode()
        distinct_units = dictionary_array.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        encoded = list(map(self._known.get, distinct_units))
        cache_misses = [i for i, token_ids in enumerate(encoded) if token_ids is None]
        if self._shortcut and self._shortcut.is_sound:
            for i in cache_misses:
                encoded[i] = self._shortcut.encode(distinct_units[i])
        fallback_indices = [i for i in cache_misses if encoded[i] is None]
        for i, token_ids in zip(
            fallback_indices,
            self._encode([distinct_units[i] for i in fallback_indices]),
            strict=True,
        ):
            encoded[i] = token_ids
        if self._by_word and len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(
                (distinct_units[i], encoded[i])
                for i in cache_misses
                if len(distinct_units[i]) < 32
            )
        byte_lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return (
            np.frombuffer(b"".join(encoded), np.uint32),
            lengths_to_offsets(byte_lengths // 4),
            dictionary_array.indices.to_numpy(),
            text_offsets,
        )

    def _encode(self, units: list[str]) -> list[bytes]:
        batches = (
            units[start : start + _WORDS_PER_CALL]
            for start in range(0, len(units), _WORDS_PER_CALL)
        )
        results = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for result in results
            for encoding in result
        ]


class _FastPathEncoder:
    """Passes alphabetic words directly to the model, since normalization and pre-tokenization cost three times as much.

    Each letter's normalized form is precomputed. ``is_sound`` indicates whether the fast path is safe to use: it must
    match no added token and agree with the full tokenizer on the probe words.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[list[str]], list[bytes]]
    ) -> None:
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokens = {
            letter: tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))
            for letter in _LETTERS
        }
        letters = "".join(letter for letter in _LETTERS if len(pre_tokens[letter]) == 1)
        self._spellings = {ord(letter): pre_tokens[letter][0][0] for letter in letters}
        self._match = re.compile(
            f"([{letters}]+)([{''.join(_WORD_SUFFIXES)}]?)"
        ).fullmatch
        self._endings = dict(zip(_WORD_SUFFIXES, encode(_WORD_SUFFIXES), strict=True))
        self._tokenize = tokenizer.model.tokenize

        probes = ["a", "Probe,", "WORDS.", "camelCase", letters, letters[::-1]]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.is_sound = not any(map(self._match, added_tokens)) and list(
            map(self.encode, probes)
        ) == encode(probes)

    def encode(self, word: str) -> bytes | None:
        if not (match := self._match(word)):
            return None
        token_ids = [
            token.id for token in self._tokenize(match[1].translate(self._spellings))
        ]
        return array("I", token_ids).tobytes() + self._endings[match[2]]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
