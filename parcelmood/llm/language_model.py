"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), using joins against count tables.

A word scores count(n-gram) / count(context) for the longest known n-gram ending in that word, multiplied by
`BACKOFF` for each longer unseen n-gram. The context of a unigram is the whole corpus, and an out-of-vocabulary
word gets a count of 1 and one extra backoff step. A document's score is the sum of its words' log scores.

The model has one table (`ngram`, `count`) per order and is never broadcast. Documents are stored in blocks of
a few megabytes. Each block is exploded into its distinct n-grams, so even the most frequent has one entry per
block. Entries are hash-partitioned, joined to the matching count table partition, and shuffled back to their
block to be aggregated per document. All entries for a (block, partition) pair are packed into one row, or cell,
at about six bytes per entry. N-grams are identified by a 63-bit hash. When a corpus is scored against itself,
the join runs in the counting tasks, so its n-grams are shuffled once and its count tables are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.llm.arrays import (
    LARGE_BATCH_BYTES,
    split_batches_by_size,
    segment_ids,
    segment_positions,
)
from parcelmood.llm.corpus import select_id_and_text, get_shuffle_partitions
from parcelmood.llm.ngram_blocks import (
    DocumentBlock,
    concatenate,
    pack_ascending,
    pack_integers,
    is_run_start,
    unpack_ascending,
    unpack_integers,
)
from parcelmood.scratch import create_scratch_dir
from parcelmood.sizing import repartition_for_parallelism
from parcelmood.sources import files

ORDER = 3
BACKOFF = 0.4
PARTITION_NGRAMS = 2**20

_TABLE_SCHEMA = "ngram long, count long"
_JOINED_SCHEMA = "block long, partition long, counts binary"
_SCORE_SCHEMA = "doc_id long, n_words long, unknown_words long, full_matches long, log10_score double"


@dataclass(frozen=True)
class NgramModel:
    """Persisted count tables for orders 1 to `order`. `words` is the word count of the training corpus."""

    folder: str
    order: int
    words: int

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NgramModel:
        return cls(
            **{**files.read_json(spark, f"{model_dir}/model.json"), "folder": model_dir}
        )

    def counts(self, spark: SparkSession, order: int) -> DataFrame:
        return (
            spark.read.schema(_TABLE_SCHEMA)
            .parquet(f"{self.folder}/{order}-grams")
            .filter("ngram IS NOT NULL")
        )


def count_ngrams(
    documents: DataFrame, model_dir: str, order: int = ORDER, min_count: int = 1
) -> NgramModel:
    """Count the n-grams in all texts and write those occurring at least `min_count` times to a new directory.

    Texts are split on ASCII whitespace and ASCII-lowercased. N-grams never cross document boundaries.
    """
    return _count(_BlockedCorpus(documents), model_dir, order, min_count)


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Score every row against a model trained on another corpus.

    Returns `doc_id`, `n_words`, `unknown_words`, `full_matches` (words that needed no backoff),
    `log10_score` and `perplexity`. Null texts and texts without words score 0 and have a null perplexity.
    Rows with null or duplicate IDs are scored normally. Empty input produces empty output.
    """
    return _score(_BlockedCorpus(documents), model, leave_own_out=False)


def score_corpus(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every row against all other rows (leave-one-out), returning the same columns as `score_documents`.

    A document's own n-grams are subtracted so they cannot inflate its score; its duplicates still count.
    An n-gram that occurs only once always drops to zero, so the count tables can omit it.
    """
    corpus = _BlockedCorpus(documents)
    model = _count(corpus, f"{corpus.folder}/model", order, min_count=2, with_join=True)
    return _score(corpus, model, leave_own_out=True, is_joined=True)


class _BlockedCorpus:
    """Documents persisted in blocks, with a dedicated Spark session for processing them."""

    def __init__(self, documents: DataFrame) -> None:
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, LARGE_BATCH_BYTES):
                packed = {
                    name: [value]
                    for name, value in DocumentBlock.pack(batch["text"]).items()
                }
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(batch)], batch["doc_id"]
                        ),
                        **packed,
                    }
                )

        self.caller = documents.sparkSession
        self.folder = create_scratch_dir(self.caller, "ngrams")
        schema = "doc_ids array<long>, words long, lengths binary, vocabulary binary, codes binary"
        blocks = repartition_for_parallelism(select_id_and_text(documents)).mapInArrow(
            pack_blocks, schema
        )
        blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(
            f"{self.folder}/blocks"
        )
        self.words: int = self.blocks(self.caller).agg(F.sum("words")).first()[0] or 0
        self.session = _create_shuffle_cleanup_session(self.caller)

    def blocks(self, session: SparkSession) -> DataFrame:
        return session.read.parquet(f"{self.folder}/blocks")

    def partitions(self, model_words: int) -> int:
        """Return a partition count that leaves no task idle and limits each join side to `PARTITION_NGRAMS` entries."""
        return max(
            1 + max(self.words, model_words) // PARTITION_NGRAMS,
            get_shuffle_partitions(self.blocks(self.caller)),
        )

    def exploded(self, order: int, num_partitions: int, with_counts: bool) -> DataFrame:
        """Return the sorted distinct `ngrams`, and optionally their `counts`, for each `block` and `partition`."""

        def explode_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(index, 1).to_pylist()[0]
                for batch in batches
                for index in range(len(batch))
            ):
                ngrams, counts = np.unique(
                    DocumentBlock.unpack(row).ngrams(order)[1], return_counts=True
                )
                bounds = np.searchsorted(
                    (ngrams >> 31) * num_partitions >> 32, np.arange(num_partitions + 1)
                )
                nonempty_partitions = np.flatnonzero(np.diff(bounds))
                cells = [
                    slice(bounds[partition], bounds[partition + 1])
                    for partition in nonempty_partitions
                ]
                packed_counts = [
                    pack_integers(counts[cell]) if with_counts else None
                    for cell in cells
                ]
                yield pa.record_batch(
                    {
                        "block": np.full(len(cells), row["block"]),
                        "partition": nonempty_partitions,
                        "ngrams": pa.array(
                            [pack_ascending(ngrams[cell]) for cell in cells],
                            pa.binary(),
                        ),
                        "counts": pa.array(packed_counts, pa.binary()),
                    }
                )

        schema = "block long, partition long, ngrams binary, counts binary"
        return (
            self.blocks(self.session).drop("doc_ids").mapInArrow(explode_ngrams, schema)
        )


def _create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Copy `spark`'s config to a session that deletes shuffle files after each query, keeping one order on disk."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return session


def _count(
    corpus: _BlockedCorpus,
    model_dir: str,
    order: int,
    min_count: int,
    with_join: bool = False,
) -> NgramModel:
    """Write the count tables. `with_join` also stores the corpus's `_lookup_ngram_counts` result as extra rows."""
    if order < 1:
        raise ValueError("The order must be at least 1")

    def sum_counts(cells: pa.Table) -> pa.Table:
        ngrams = concatenate(map(unpack_ascending, cells["ngrams"].to_pylist()))
        counts = concatenate(map(unpack_integers, cells["counts"].to_pylist()))
        sort_indices = np.argsort(ngrams)
        run_starts = np.flatnonzero(is_run_start(ngrams[sort_indices]))
        totals = np.add.reduceat(counts[sort_indices], run_starts)
        return pa.table(
            {"ngram": ngrams[sort_indices[run_starts]], "count": totals}
        ).filter(totals >= min_count)

    def sum_counts_and_join(cells: pa.Table) -> pa.Table:
        table = sum_counts(cells)
        return pa.concat_tables(
            [table, _left_join(cells, table)], promote_options="default"
        )

    agg_func, schema = (
        (sum_counts_and_join, f"{_TABLE_SCHEMA}, {_JOINED_SCHEMA}")
        if with_join
        else (sum_counts, _TABLE_SCHEMA)
    )
    model = NgramModel(model_dir, order, corpus.words)
    num_partitions = corpus.partitions(corpus.words)
    for n in range(1, order + 1):
        by_partition = corpus.exploded(n, num_partitions, with_counts=True).groupBy(
            "partition"
        )
        table = by_partition.applyInArrow(agg_func, schema)
        table.write.option("parquet.enable.dictionary#ngram", "false").parquet(
            f"{model_dir}/{n}-grams"
        )
    files.write_json(corpus.caller, f"{model_dir}/model.json", asdict(model))
    return model


def _left_join(cells: pa.Table, table: pa.Table) -> pa.Table:
    table = table.sort_by("ngram")
    known_ngrams = np.append(table["ngram"].to_numpy(), -1)
    counts = np.append(table["count"].to_numpy(), 0)
    joined = []
    for ngrams in map(unpack_ascending, cells["ngrams"].to_pylist()):
        indices = np.searchsorted(known_ngrams[:-1], ngrams)
        joined.append(
            pack_integers(np.where(known_ngrams[indices] == ngrams, counts[indices], 0))
        )
    return cells.select(["block", "partition"]).append_column(
        "counts", pa.array(joined, pa.binary())
    )


def _lookup_ngram_counts(
    corpus: _BlockedCorpus, model: NgramModel, order: int, is_joined: bool
) -> DataFrame:
    """Look up the model's n-gram `counts` for each `block` and `partition`, using 0 for unseen n-grams.

    `is_joined` means the result was already stored when the model was trained on this corpus.
    """
    if is_joined:
        stored = corpus.caller.read.schema(_JOINED_SCHEMA).parquet(
            f"{model.folder}/{order}-grams"
        )
        return stored.filter("block IS NOT NULL").withColumn("order", F.lit(order))

    num_partitions = corpus.partitions(model.words)
    path = f"{corpus.folder}/joined-{order}"
    partition = F.shiftright(F.shiftright("ngram", 31) * num_partitions, 32)
    table = (
        model.counts(corpus.session, order)
        .withColumn("partition", partition)
        .groupBy("partition")
    )
    cogrouped = (
        corpus.exploded(order, num_partitions, with_counts=False)
        .groupBy("partition")
        .cogroup(table)
    )
    cogrouped.applyInArrow(_left_join, _JOINED_SCHEMA).write.parquet(path)
    return corpus.caller.read.parquet(path).withColumn("order", F.lit(order))


def _score(
    corpus: _BlockedCorpus,
    model: NgramModel,
    leave_own_out: bool,
    is_joined: bool = False,
) -> DataFrame:
    orders = range(1, model.order + 1)
    corpus_words = model.words

    def score_block(packed_block: pa.Table, joined: pa.Table) -> pa.Table:
        block = DocumentBlock.unpack(
            packed_block.drop_columns("doc_ids").to_pylist()[0]
        )
        doc_indices = segment_ids(block.lengths)
        max_order = np.minimum(segment_positions(block.lengths) + 1, orders[-1])
        context_counts = np.maximum(
            corpus_words - block.lengths[doc_indices] * leave_own_out, 1
        )
        matched_order = np.zeros(len(doc_indices), np.int8)
        ratios = 1 / context_counts
        for order in orders:
            cells = (
                joined.filter(pc.equal(joined["order"], order))
                .sort_by("partition")["counts"]
                .to_pylist()
            )
            counts = block.counts_by_position(
                order, concatenate(map(unpack_integers, cells)), leave_own_out
            )
            is_seen = (counts > 0) & (context_counts >= counts)
            matched_order[is_seen] = order
            np.divide(counts, context_counts, out=ratios, where=is_seen)
            context_counts = np.roll(counts, 1)
        scores = np.log10(ratios) + (max_order - matched_order) * np.log10(BACKOFF)
        return pa.table(
            {
                "doc_id": packed_block["doc_ids"][0].values,
                "n_words": block.lengths,
                "unknown_words": np.bincount(
                    doc_indices[matched_order == 0], minlength=len(block.lengths)
                ),
                "full_matches": np.bincount(
                    doc_indices[matched_order == max_order],
                    minlength=len(block.lengths),
                ),
                "log10_score": np.bincount(
                    doc_indices, scores, len(block.lengths)
                ).astype(float),
            }
        )

    joined = reduce(
        DataFrame.unionByName,
        [_lookup_ngram_counts(corpus, model, order, is_joined) for order in orders],
    )
    by_block = (
        corpus.blocks(corpus.caller).groupBy("block").cogroup(joined.groupBy("block"))
    )
    scores = by_block.applyInArrow(score_block, _SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )
