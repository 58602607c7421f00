"""Vectorized helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelmood.llm.corpus import text_or_empty

# Maximum bytes of text per batch. A larger text gets its own batch and is never split.
BATCH_BYTES = 2**20
# Batch size for operations whose cost scales with the number of distinct words per batch.
LARGE_BATCH_BYTES = 6 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each word's vocabulary index and each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), np.diff(word_offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of consecutive segments."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `values` at `offsets`, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_size(sizes: np.ndarray, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column, which must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        release_memory()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF in size-limited batches, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})], max_bytes)
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    apply.__name__ = func.__name__
    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_or_empty(text))


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers would otherwise retain their peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
