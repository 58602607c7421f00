"""Store a corpus as one concatenated array of token ids, in shards with Elias-Fano encoded document boundaries.

Shard file layout:

    ids          little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise
    boundaries   Elias-Fano: the start offset of each document, then the end offset of the last
    doc ids      Elias-Fano: each id minus the first; documents with a null id come first and have no entry
    footer       see `_FOOTER`

The `_shards` manifest lists the files in order. Boundaries take about 13 bits per 1,000-token document.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from parcelmood.llm import elias_fano
from parcelmood.llm.arrays import (
    BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_size,
    slice_by_size,
)
from parcelmood.llm.corpus import select_id_and_text
from parcelmood.llm.storage import create_task_folder, resolve_task_folder
from parcelmood.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder
from parcelmood.operators.running import running_sum, with_running_aggregates

_MAGIC = b"TOKENEF1"
# Bytes per token id, first doc id, byte sizes of the two Elias-Fano sequences, and magic bytes.
_FOOTER = "<BqII8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_SHARD_MANIFEST_PATH = "_shards/rows"
_SHARD_SCHEMA = "shard long, file string, documents long, tokens long"
_DOCUMENT_BATCH_SIZE = 4096


def write_token_files(
    documents: DataFrame, folder: str, end_id: int, vocab_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids to an empty folder in ascending `doc_id` order.

    Returns the shard manifest, with one shard per non-empty range partition. A null or empty text is stored
    as just `end_id`. Null doc ids sort first, and rows with duplicate doc ids are all stored, ordered by text.
    """
    spark = documents.sparkSession
    target = create_task_folder(spark, folder)
    get_encoder = broadcast_encoder(spark, vocab_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded_batches = split_batches_by_size(batches)
        if (first_batch := next(bounded_batches, None)) is not None:
            name, file = target.create(".tokens")
            with file:
                counts = _write_shard(
                    file, chain([first_batch], bounded_batches), get_encoder(), end_id
                )
            yield pa.RecordBatch.from_pylist(
                [{"shard": TaskContext.get().partitionId(), "file": name, **counts}]
            )

    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA).write.parquet(
        f"{folder}/{_SHARD_MANIFEST_PATH}"
    )
    return list_shards(spark, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest (`shard`, `file`, `documents`, `tokens`) and add `end`, the inclusive running token total."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(
        f"{folder}/{_SHARD_MANIFEST_PATH}"
    )
    return with_running_aggregates(shards, ["shard"], {"end": running_sum("tokens")})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (token offset within the corpus), `n_tokens` and `ids`."""
    source = resolve_task_folder(spark, folder)
    shards = list_shards(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with source.open(shard["file"]) as file:
                yield from TokenShard(file).documents(shard["end"] - shard["tokens"])

    partitioned_shards = shards.repartition(max(1, shards.count()))
    return partitioned_shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Sequential and random access to an open shard file. Only encoded boundaries and doc ids are held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = max(0, file.size() - _FOOTER_BYTES)
        footer = file.read_at(_FOOTER_BYTES, footer_offset)
        if not footer.endswith(_MAGIC):
            raise ValueError("Not a complete token shard")
        id_bytes, self._first_doc_id, boundary_bytes, doc_id_bytes, _ = struct.unpack(
            _FOOTER, footer
        )
        encoded_index = file.read_at(
            boundary_bytes + doc_id_bytes, footer_offset - boundary_bytes - doc_id_bytes
        )
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._boundaries = elias_fano.EliasFano(encoded_index[:boundary_bytes])
        self._doc_ids = elias_fano.EliasFano(encoded_index[boundary_bytes:])
        self._without_id = len(self) - len(self._doc_ids)

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at a zero-based index within the shard."""
        return self._read_ids(*self._boundaries.select(index, index + 2).tolist())

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with `doc_id`, or None if it is not in the shard."""
        rank = bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        found = (
            rank < len(self._doc_ids)
            and self._doc_ids[rank] == doc_id - self._first_doc_id
        )
        return self[self._without_id + rank] if found else None

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of bounded size."""
        for start in range(0, len(self), _DOCUMENT_BATCH_SIZE):
            stop = min(start + _DOCUMENT_BATCH_SIZE, len(self))
            all_offsets = self._boundaries.select(start, stop + 1).astype(np.int64)
            doc_ids = self._read_doc_ids(start, stop)
            for batch_slice in slice_by_size(
                np.diff(all_offsets), BATCH_BYTES // ID_TYPE.itemsize
            ):
                offsets = all_offsets[batch_slice.start : batch_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[batch_slice],
                        "start": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            self._read_ids(offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        ),
                    }
                )

    def _read_ids(self, start: int, stop: int) -> np.ndarray:
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * width, start * width), self._id_type
        ).astype(ID_TYPE)

    def _read_doc_ids(self, start: int, stop: int) -> pa.Array:
        relative_ids = self._doc_ids.select(
            max(0, start - self._without_id), max(0, stop - self._without_id)
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_doc_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )


def _write_shard(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
) -> dict[str, int]:
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    doc_lengths, doc_ids = [], []
    for batch in batches:
        ids, token_counts = encoder.encode(batch["text"], end_id)
        file.write(ids.astype(f"<u{id_bytes}").tobytes())
        doc_lengths.append(token_counts)
        # Copy the doc ids so the batch's text buffers can be freed.
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
    offsets = lengths_to_offsets(np.concatenate(doc_lengths))
    non_null_ids = np.concatenate(doc_ids)
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    encoded_index = elias_fano.encode(offsets), elias_fano.encode(
        (non_null_ids - first_doc_id).view(np.uint64)
    )
    file.write(
        b"".join(encoded_index)
        + struct.pack(_FOOTER, id_bytes, first_doc_id, *map(len, encoded_index), _MAGIC)
    )
    return {"documents": len(offsets) - 1, "tokens": int(offsets[-1])}
