"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Only the histogram of piece lengths is collected to the driver. Best-two-fit bin packing turns it into a plan of
bounded size, and each piece is assigned a position by its rank among pieces of the same length. Packing is
therefore global, and the result does not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_size,
    segment_ids,
    segment_positions,
)
from parcelmood.llm.best_two_fit import best_two_fit
from parcelmood.llm.corpus import (
    add_shuffled_offsets,
    select_id_and_text,
    integer_divide,
)
from parcelmood.llm.tokenizing import broadcast_encoder
from parcelmood.scratch import materialize
from parcelmood.sizing import repartition_for_parallelism

SEQUENCE_TOKENS = 2048

# A run maps consecutively ranked pieces of one length to consecutive sequences, `per_sequence` adjacent pieces each.
_PLACEMENT_RUN_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("first_rank", "first_sequence", "per_sequence", "first_offset")
    ]
)


def pack_documents(
    documents: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    vocab_path: str | None = None,
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign the pieces to sequences with `pack_pieces`."""
    return pack_pieces(
        split_into_pieces(documents, end_id, capacity, vocab_path), capacity
    )


def split_into_pieces(
    documents: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    vocab_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of `capacity` tokens; only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids`. A null
    or empty text yields one piece containing only `end_id`. Rows with null or duplicate ids are also processed.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, vocab_path)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids, token_counts = get_encoder().encode(batch["text"], end_id)
            piece_counts = -(-token_counts // capacity)
            doc_index = segment_ids(piece_counts)
            piece_index = segment_positions(piece_counts)
            end = (
                token_counts[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    return repartition_for_parallelism(select_id_and_text(documents)).mapInArrow(
        split_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Add zero-based, gapless `sequence_id` and `offset` columns to rows with `doc_id`, `piece` and `length`.

    `seed` determines the order of equal-length pieces. Duplicate rows each get their own position, and empty
    input gives empty output. Raises ValueError if a length is null or outside the range 1 to `capacity`.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    plan = _build_packing_plan(
        pieces.sparkSession, _length_histogram(materialized, capacity)
    )
    keyed = materialized.select(
        "doc_id", "piece", "length", F.struct("*").alias("given")
    )
    ranked = add_shuffled_offsets(
        keyed, "length", F.lit(1), ["doc_id", "piece"], seed, "rank"
    )
    matching_run = F.element_at(
        F.filter("runs", lambda run: run.first_rank <= F.col("rank")), -1
    )
    joined = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("run", matching_run)
        .select("given", "length", "rank", "run.*")
    )
    rank_in_run = F.col("rank") - F.col("first_rank")
    return joined.select(
        "given.*",
        (
            F.col("first_sequence") + integer_divide(rank_in_run, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + rank_in_run % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, the concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _build_packing_plan(spark: SparkSession, histogram: np.ndarray) -> DataFrame:
    """Build the packing plan with one row per piece length. The capacity bounds its size for any corpus."""
    runs: dict[int, list[tuple[int, ...]]] = defaultdict(list)
    next_rank: dict[int, int] = defaultdict(int)
    next_sequence_id = 0
    for pattern in best_two_fit(histogram):
        offset = 0
        for length, count in pattern.items.items():
            runs[length].append((next_rank[length], next_sequence_id, count, offset))
            next_rank[length] += count * pattern.bins
            offset += count * length
        next_sequence_id += pattern.bins
    plan = {
        "length": pa.array(list(runs), pa.int64()),
        "runs": pa.array(list(runs.values()), pa.list_(_PLACEMENT_RUN_TYPE)),
    }
    return spark.createDataFrame(pa.table(plan))
