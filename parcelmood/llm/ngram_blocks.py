"""Document blocks stored as word hashes, and the compressed encoding used to shuffle their n-grams."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelmood.llm.arrays import (
    hash_strings,
    segment_ids,
    segment_positions,
    splitmix64,
    split_words,
)


def pack_integers(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them, so small values are stored compactly."""
    width = -(-int(values.max(initial=0)).bit_length() // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    return (
        len(values).to_bytes(4, "little")
        + bytes([width])
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    width = packed[4]
    planes = np.frombuffer(
        pa.decompress(packed[5:], count * width, "zstd"), np.uint8
    ).reshape(width, count)
    values = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_ascending(values: np.ndarray) -> bytes:
    return pack_integers(np.diff(values, prepend=0))


def unpack_ascending(packed: bytes) -> np.ndarray:
    return unpack_integers(packed).cumsum()


def concatenate(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *arrays])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


class DocumentBlock(NamedTuple):
    """A block of complete documents, stored as per-document word counts and a flat array of 64-bit word hashes."""

    lengths: np.ndarray
    words: np.ndarray

    @staticmethod
    def pack(texts: pa.Array) -> dict[str, int | bytes]:
        """Serialize texts into a row with the total word count (`words`) and the columns that `unpack` reads."""
        words = split_words(pc.ascii_lower(texts))
        columns = {
            "lengths": words.lengths,
            "vocabulary": hash_strings(words.vocabulary),
            "codes": words.codes,
        }
        return {
            "words": len(words.codes),
            **{name: pack_integers(values) for name, values in columns.items()},
        }

    @classmethod
    def unpack(cls, row: dict) -> DocumentBlock:
        lengths, vocabulary, codes = (
            unpack_integers(row[name]) for name in ("lengths", "vocabulary", "codes")
        )
        return cls(lengths, vocabulary.view(np.uint64)[codes])

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and 63-bit hash of each n-gram. N-grams never cross document boundaries."""
        ends = np.flatnonzero(segment_positions(self.lengths) >= order - 1)
        hashes = np.zeros(len(ends), np.uint64)
        for lag in range(order):
            hashes = splitmix64(hashes + self.words[ends - lag])
        return ends, (hashes >> 1).view(np.int64)

    def counts_by_position(
        self, order: int, counts: np.ndarray, leave_one_out: bool
    ) -> np.ndarray:
        """Scatter distinct n-gram counts, given in hash order, to their end positions. Other positions are 0."""
        ngram_ids, ends = self._occurrences(order)
        position_counts = np.zeros(len(self.words), np.int64)
        position_counts[ends] = counts[ngram_ids]
        if leave_one_out:
            is_first = is_run_start(ngram_ids) | is_run_start(
                segment_ids(self.lengths)[ends]
            )
            in_doc_counts = np.diff(np.flatnonzero(is_first), append=len(ends))
            position_counts[ends] -= np.repeat(in_doc_counts, in_doc_counts)
        return np.maximum(position_counts, 0, out=position_counts)

    def _occurrences(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram ids and end positions, sorted by both so that repeats within a document are adjacent."""
        ends, hashes = self.ngrams(order)
        ends = ends[np.argsort(hashes)]
        hashes.sort()
        ends |= (np.cumsum(is_run_start(hashes)) - 1) << 32
        ends.sort()
        return (ends >> 32).astype(np.int32), ends.astype(np.int32)
