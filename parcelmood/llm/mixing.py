"""Weighted source mixing in fixed-length word blocks, using only DataFrame operations.

1. Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks.
2. Each output shard samples how many of its slots go to each source. Sampling is without replacement from
   the source quotas, giving multinomial counts conditioned on every source reaching its target.
3. A source's slots map to block numbers through a new pseudorandom permutation for each epoch, so no
   block repeats until all have been used.
4. Slots are joined to blocks on source and block number.

All randomness is hash-based, so results are deterministic regardless of partitioning. Planning shuffles no text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmood.llm.corpus import (
    WORD_PATTERN,
    add_shuffled_offsets,
    integer_divide,
    select_documents,
    get_shuffle_partitions,
    text_hash,
    text_or_empty,
)
from parcelmood.operators.joins import lookup_join
from parcelmood.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from parcelmood.scratch import materialize
from parcelmood.sizing import repartition_for_parallelism

# Maps a source's name and rank to its weight. Ranks are zero-based, with names sorted by code point, nulls last.
WeightFunction = Callable[[Column, Column], Column]

_SWAP_ROUNDS = 48
_TICKETS_PER_ROW = 2**16
_IDENTITY_COLUMNS = ("doc_id", "text_hash", "source_key", "size")


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a weight function that cycles through `weights` in source name order."""
    return lambda _, rank: F.get(
        F.lit([float(weight) for weight in weights]), (rank % len(weights)).cast("int")
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    def lookup_weight(source: Column, _: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(float(default)))

    return lookup_weight


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: `share` times the total word count is allocated by weight, capped at `max_epochs` per source."""

    weights: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The share must not be negative, and epochs and sizes must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The output layout and per-document sampling statistics of a mix.

    `spans`: maps `length` words of `doc_id`, from word `start`, to `offset` in the block at `shard` and `slot`.
    `documents`: each row's `size`, its source's `source_size` and `target`, its sampled word count (`taken`), and
    how often its first word is sampled (`copies`). In both, `text_hash` distinguishes texts that share an ID.
    """

    spans: DataFrame
    documents: DataFrame


def plan_source_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of rows with `doc_id`, `source` and `text`. Each source contributes its target, rounded to words.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled, nor are
    sources with non-positive weights. Rows with null or duplicate IDs are handled normally. If every source
    is capped at `max_epochs`, the mix is smaller than requested. Empty input produces empty output.
    """
    sizes = materialize(
        repartition_for_parallelism(
            documents.select("doc_id", "source", "text")
        ).select(*_identity_columns())
    )
    sources = _with_quotas(_compute_source_targets(sizes, config), config)
    doc_offsets = materialize(
        add_shuffled_offsets(
            sizes,
            "source_key",
            F.col("size"),
            ["doc_id", "text_hash"],
            config.seed,
            "begin",
        )
    )
    slots = _assign_slots(_allocate_shard_counts(sources, config), sources, config)
    # Force a sort-merge join: both sides grow with the corpus, but Spark uses pre-explode sizes and would broadcast one.
    sampled = slots.hint("merge").join(
        _explode_blocks(doc_offsets, config.block_words), ["source_key", "block"]
    )
    spans = sampled.withColumn(
        "length", F.least("length", F.col("room") - F.col("offset"))
    ).filter("length > 0")

    usage = spans.groupBy(_row_key()).agg(
        F.sum("length").alias("taken"), F.expr("count_if(start = 0) AS copies")
    )
    doc_usage = (
        doc_offsets.select("*", _row_key())
        .join(usage, "row", "left")
        .fillna(0, ["taken", "copies"])
    )
    report = lookup_join(
        doc_usage,
        sources.select("source_key", "source_size", "target"),
        "source_key",
        keys_from=sizes,
    )
    location_cols = "shard", "slot", "offset", _decode_source_key(), "epoch", "block"
    return MixPlan(
        spans.select(*location_cols, "doc_id", "text_hash", "size", "start", "length"),
        report.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            _decode_source_key(),
            "text_hash",
        ),
    )


def build_mixed_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as whole documents with all columns, one copy for each time the first word is sampled."""
    report = plan_source_mix(documents, config).documents.withColumn(
        "source_key", _source_key()
    )
    copy_counts = report.groupBy(*_IDENTITY_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )
    return select_documents(
        documents, copy_counts, dict(zip(_IDENTITY_COLUMNS, _identity_columns()))
    )


def build_mixed_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as blocks (`shard`, `slot`, `source`, `words`), partial only at the end of an epoch or quota."""
    spans = plan_source_mix(documents, config).spans.withColumn(
        "source_key", _source_key()
    )
    span = F.struct("shard", "slot", "offset", "source", "start", "length")
    doc_spans = spans.groupBy(F.struct(*_IDENTITY_COLUMNS).alias("identity")).agg(
        F.collect_list(span).alias("spans")
    )
    texts = documents.groupBy(F.struct(*_identity_columns()).alias("identity")).agg(
        F.min("text").alias("text")
    )

    def extract_spans(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "words", F.slice(words, span.start + 1, span.length)
            ),
        )

    # The single-element array makes Spark tokenize each text once instead of once per span.
    wrapped_words = F.array(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    span_words = texts.join(doc_spans, "identity").select(
        F.inline(F.flatten(F.transform(wrapped_words, extract_spans)))
    )
    sorted_spans = F.array_sort(F.collect_list(F.struct("offset", "words")))
    return span_words.groupBy("shard", "slot", "source").agg(
        F.flatten(sorted_spans["words"]).alias("words")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size` - 1, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_key() -> Column:
    """Encode the source as a non-null string key that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))


def _decode_source_key() -> Column:
    return F.when(F.col("source_key") != "~", F.substr("source_key", F.lit(2))).alias(
        "source"
    )


def _identity_columns() -> list[Column]:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    columns = (
        F.col("doc_id").cast("long"),
        text_hash(),
        _source_key(),
        word_count.cast("long"),
    )
    return [column.alias(name) for name, column in zip(_IDENTITY_COLUMNS, columns)]


def _row_key() -> Column:
    return F.struct(*_IDENTITY_COLUMNS, "begin").alias("row")


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size` and `target`, redistributing the excess from capped sources."""
    totals = materialize(
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    ranked = with_running_aggregates(totals, ["source_key"], {"rank": running_count()})
    weight = F.greatest(
        config.weights(_decode_source_key(), F.col("rank") - 1).cast("double"),
        F.lit(0.0),
    )
    sources = ranked.withColumns(
        {"weight": weight, "cap": F.col("source_size") * config.max_epochs}
    )
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    # Water-filling: sources hit their caps in order of cap / weight. At each source, divide the remaining words
    # by the remaining weight. The maximum of these ratios is the level at which redistribution converges.
    weighted = sources.filter("weight > 0").withColumn(
        "reach", F.col("cap") / F.col("weight")
    )
    running_totals = {"caps": running_sum("cap"), "weights": running_sum("weight")}
    remaining_words = config.share * total_words - (F.col("caps") - F.col("cap"))
    words_per_weight = F.try_divide(
        remaining_words, total_weight - (F.col("weights") - F.col("weight"))
    )
    level = (
        with_running_aggregates(weighted, ["reach", "source_key"], running_totals)
        .agg(F.max(words_per_weight))
        .first()[0]
        or 0.0
    )
    return sources.select(
        "source_key",
        "source_size",
        F.least("cap", level * F.col("weight")).alias("target"),
    )


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `quota` (in words), `blocks` (per epoch), `tickets` (slots needed) and `last_ticket` (cumulative slots)."""
    quota = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    num_blocks = _block_count(size, config)
    num_slots = integer_divide(quota, size) * num_blocks + _block_count(
        quota % size, config
    )
    quotas = sources.withColumns(
        {"quota": quota, "blocks": num_blocks, "tickets": num_slots}
    )
    return materialize(
        with_running_aggregates(
            quotas, ["source_key"], {"last_ticket": running_sum("tickets")}
        )
    )


def _block_count(word_count: Column, config: MixConfig) -> Column:
    return integer_divide(word_count + (config.block_words - 1), config.block_words)


def _allocate_shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign global slot IDs (`ticket`) to shards pseudorandomly and return the `count` per `shard` and source."""
    total_slots = sources.agg(F.max("last_ticket")).first()[0] or 1
    first_id = F.col("last_ticket") - F.col("tickets")
    last_id = F.col("last_ticket") - 1
    # Generate slot IDs in batches so that a large source is spread across many tasks.
    batch_starts = F.sequence(first_id, last_id, F.lit(_TICKETS_PER_ROW))
    batches = sources.filter("tickets > 0").withColumn("from", F.explode(batch_starts))
    slot_id = F.explode(
        F.sequence("from", F.least(F.col("from") + (_TICKETS_PER_ROW - 1), last_id))
    )
    slots = batches.repartition(1 + total_slots // _TICKETS_PER_ROW).select(
        "source_key", slot_id.alias("ticket")
    )
    shard = integer_divide(
        permute_index(F.col("ticket"), F.lit(total_slots), F.lit(config.seed)),
        config.shard_blocks,
    )
    return materialize(
        slots.select("source_key", shard.alias("shard"))
        .groupBy("shard", "source_key")
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per `shard` and `slot` with its source, `epoch`, `block` and remaining word quota (`room`)."""
    shard_window = Window.partitionBy("shard")
    running_counts = with_running_aggregates(
        counts, ["shard"], {"source_end": running_sum("count")}, by=["source_key"]
    )
    # A few bytes of counts explode into thousands of slots, so adaptive execution must not coalesce these partitions.
    by_shard = lookup_join(running_counts, sources, "source_key").repartition(
        get_shuffle_partitions(running_counts), "shard"
    )
    shard_totals = {
        "shard_end": F.sum("count").over(shard_window.orderBy("source_key")),
        "slots": F.sum("count").over(shard_window),
    }
    exploded = by_shard.withColumns(shard_totals).withColumn(
        "back", F.explode(F.sequence(F.lit(1), "count"))
    )
    sample_index = F.col("source_end") - F.col("back")
    epoch = integer_divide(sample_index, F.col("blocks"))
    indexed_slots = exploded.withColumns(
        {
            "epoch": epoch,
            "turn": sample_index % F.col("blocks"),
            "full_blocks": integer_divide(F.col("source_size"), config.block_words),
            "source_order": F.xxhash64(F.lit(config.seed), "source_key", epoch),
            "shard_order": F.xxhash64(F.lit(config.seed), "shard"),
        }
    )
    epoch_step = F.col("turn")
    full_blocks = F.col("full_blocks")
    # A source's partial block comes last in every epoch, so the word count before any slot is known.
    block = F.when(
        epoch_step < full_blocks,
        permute_index(epoch_step, full_blocks, F.col("source_order")),
    ).otherwise(epoch_step)
    remaining_quota = (
        F.col("quota")
        - F.col("epoch") * F.col("source_size")
        - epoch_step * config.block_words
    )
    slot = permute_index(
        F.col("shard_end") - F.col("back"), F.col("slots"), F.col("shard_order")
    )
    return indexed_slots.select(
        "shard",
        slot.alias("slot"),
        "source_key",
        "epoch",
        block.alias("block"),
        remaining_quota.alias("room"),
    )


def _explode_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per `block` that it overlaps."""
    begin = F.col("begin")
    end = F.col("begin") + F.col("size")
    block_ids = F.sequence(
        integer_divide(begin, block_words), integer_divide(end - 1, block_words)
    )
    block_begin = F.col("block") * block_words
    span_begin = F.greatest(begin, block_begin)
    span_cols = {"start": span_begin - begin, "offset": span_begin - block_begin}
    span_cols["length"] = F.least(end, block_begin + block_words) - span_begin
    return (
        doc_offsets.filter("size > 0")
        .withColumn("block", F.explode(block_ids))
        .withColumns(span_cols)
    )
