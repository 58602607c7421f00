"""Tokenize text using a vocabulary file from the `tokenizers` library.

Token id columns are binary, holding concatenated little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from parcelmood.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    splitmix64,
)

ID_TYPE = np.dtype("<u4")

# The cache uses 24 MiB. Words whose bytes or token ids do not fit in a slot are re-encoded in every batch.
_SLOT_BITS = 19
_SLOT_WORD_BYTES, _SLOT_ID_BYTES = 16, 32
# Safe as padding: 0xFF never occurs in UTF-8, and 0xFFFFFFFF is not a valid token id.
_PADDING = b"\xff"
_WORDS_PER_CALL = 256
_IS_BLANK = np.array([byte in b" \n" for byte in range(256)])
_IS_STOP = np.array([byte in b".,;:!?" for byte in range(256)])
_IS_VISIBLE = np.array([0x20 < byte < 0x7F for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def default_vocabulary_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode` without special tokens.

    Byte-level BPE never merges across word boundaries, so for those vocabularies each distinct word is
    encoded only once, which is several times faster. Other vocabularies fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id: int = max(vocabulary.values())
        self._by_word = _supports_word_splitting(self._tokenizer, vocabulary)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = _WordCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, including an `end_id` after each text."""
        ids, offsets = (
            self._word_by_word(texts) if self._by_word else self._text_by_text(texts)
        )
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                ID_TYPE,
            )
            for text in texts
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_string_buffers(texts)
        word_offsets = _word_starts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._cache.ids_of(words.dictionary, self._encode_words)
        id_bytes, id_offsets = get_string_buffers(encoded.take(words.indices))
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating them only where the pre-tokenizer is guaranteed to split again."""
        data, offsets = get_string_buffers(words)
        starts = offsets[:-1]
        joins_previous = _IS_BLANK[data[starts]] & _IS_VISIBLE[data[starts - 1]]
        joins_previous[::_WORDS_PER_CALL] = False
        strings = (
            to_binary_array(data, np.append(starts[~joins_previous], len(data)))
            .cast(pa.string())
            .to_numpy(False)
        )
        encodings = (
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0]
            for string in strings
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        # Byte-level tokens have one character per input byte, so token lengths give the word boundaries.
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for recent words, indexed by word hash."""

    def __init__(self) -> None:
        self._words = np.full(
            (2**_SLOT_BITS, _SLOT_WORD_BYTES), ord(_PADDING), np.uint8
        ).view(np.uint64)
        self._ids = np.zeros((2**_SLOT_BITS, _SLOT_ID_BYTES), np.uint8).view(ID_TYPE)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for distinct words. Cache misses are computed with `encode` and overwrite their slots."""
        keys, key_fits = _pad_to_width(words, _SLOT_WORD_BYTES, np.uint64)
        slots = splitmix64(splitmix64(keys[:, 0]) + keys[:, 1]) >> (64 - _SLOT_BITS)
        is_hit = key_fits & (self._words[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = self._ids[slots[hits]]
        is_id = cached_ids != np.iinfo(ID_TYPE).max
        results = to_binary_array(
            cached_ids[is_id], lengths_to_offsets(is_id.sum(axis=1))
        ), encode(words.take(misses))

        ids, ids_fit = _pad_to_width(results[1], _SLOT_ID_BYTES, ID_TYPE)
        cacheable = np.flatnonzero(key_fits[misses] & ids_fit)
        target_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._words[target_slots], self._ids[target_slots] = (
            keys[misses[cacheable[first]]],
            ids[cacheable[first]],
        )
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([hits, misses]), kind="stable")
        )


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | None
) -> Callable[[], Encoder]:
    """Broadcast a local vocabulary file and return a function that tasks call to get their worker's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary or default_vocabulary_path()).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse their copy of a broadcast value across tasks, so the encoder and its cache persist too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _supports_word_splitting(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Check for plain byte-level BPE with no added tokens that could span a word boundary or strip whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            getattr(tokenizer.model, attr, "")
            for attr in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in vocabulary for char in pre_tokenizer.alphabet())
        and all(
            re.fullmatch(r"<[\w|/>]+", token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and the offsets where the byte-level pre-tokenizer splits regardless of wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace = np.flatnonzero(_IS_BLANK.take(data))
    punctuation = np.flatnonzero(_IS_STOP.take(data))
    after_word = _IS_VISIBLE[data[whitespace - 1]]
    is_boundary[text_offsets] = True
    before_word = (
        _IS_ALPHANUMERIC[data.take(whitespace + 1, mode="clip")]
        & ~is_boundary[whitespace + 1]
    )
    is_boundary[whitespace[after_word | before_word]] = True
    is_boundary[punctuation[_IS_ALPHANUMERIC[data[punctuation - 1]]]] = True
    return np.flatnonzero(is_boundary)


def _pad_to_width(
    values: pa.Array, width: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Pad or truncate each binary value to `width` bytes. Return the rows and a mask of the values that fit."""
    rows = pc.binary_slice(
        pc.binary_join_element_wise(values, _PADDING * width, b""), 0, width
    )
    return (
        get_string_buffers(rows)[0].reshape(-1, width).view(dtype),
        pc.binary_length(values).to_numpy() <= width,
    )
