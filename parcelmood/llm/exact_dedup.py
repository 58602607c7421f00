"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only DataFrame operations.

Texts are split into fixed-size byte blocks, and sorting assigns equal blocks the same integer ID (`name`).
Adjacent IDs are then paired and assigned new IDs in the same way, level by level, until each document has a
single ID. IDs come from comparing contents, so two documents share an ID only if they are byte-identical.
The text is shuffled once, and each subsequent level is half the size of the previous one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmood.llm.corpus import integer_divide, select_documents, text_or_empty
from parcelmood.operators.joins import lookup_join
from parcelmood.scratch import materialize

BLOCK_BYTES = 2048
MAX_FREQUENT_VALUES = 4096

# An ID packs the level (7 bits), the bucket (24 bits) and the rank within the bucket (32 bits).
# The last bucket is reserved for frequent values.
_FREQUENT_BUCKET = 2**24 - 1
_WATCHED_BITS = 6
_FEWEST_SIGHTINGS = 3
_CUT_FAN_OUT = 32
_NO_PARTNER = -1
_DOCUMENT = ("doc_id", "digest")


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group byte-identical texts and mark the document with the largest ID in each group as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity` for each document.
    Null text is treated as empty. Rows with the same ID and text collapse into one output row, while
    different texts under the same ID are separate documents. Null IDs sort lowest.
    """
    content_ids = assign_content_ids(documents, block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("members")
    )
    keep_id = F.coalesce("largest", "doc_id")
    return lookup_join(
        content_ids, materialize(groups.filter("members > 1")), "identity"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the row that `find_exact_duplicates` keeps for each distinct text, with all its columns."""
    kept_docs = (
        find_exact_duplicates(documents, block_bytes)
        .filter("kept")
        .withColumn("copies", F.lit(1))
    )
    return select_documents(
        documents,
        kept_docs,
        {"doc_id": F.col("doc_id").cast("long"), "text_sha256": _sha256()},
    )


def assign_content_ids(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `text_sha256` and `identity`, an ID that documents share if and only if their texts are equal.

    The digest only distinguishes rows with the same `doc_id`. Content IDs are only comparable within one result.
    """
    levels = [materialize(_assign_value_ids(_blocks(documents, block_bytes), 0))]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        levels.append(
            materialize(
                _assign_value_ids(
                    _pair_adjacent_chunks(levels[-1].filter("width > 1")), level
                )
            )
        )
    root_ids = (
        reduce(DataFrame.unionByName, levels)
        .filter("width = 1")
        .select(*_DOCUMENT, "name")
        .distinct()
    )
    return root_ids.select(
        "doc_id",
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("name").alias("identity"),
    )


def _sha256() -> Column:
    return F.sha2(text_or_empty(), 256)


def _blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: document key, document `width` in blocks, block `position` and `value`."""
    content = text_or_empty().cast("binary")
    chunks = documents.select(
        F.col("doc_id").cast("long"),
        F.unhex(_sha256()).alias("digest"),
        (_last_chunk_index(content, block_bytes) + 1).alias("width"),
        F.lit(0).alias("position"),
        content.alias("value"),
    )
    # Spark copies the whole value for each chunk extracted from it, so split long texts in several steps.
    for step in (3, 2, 1, 0):
        exploded = F.posexplode(
            _split_into_chunks(
                F.col("value"), min(block_bytes * _CUT_FAN_OUT**step, 2**31 - 1)
            )
        )
        position = F.col("position") * _CUT_FAN_OUT + F.col("part")
        chunks = chunks.select(
            *_DOCUMENT, "width", "position", exploded.alias("part", "value")
        )
        chunks = chunks.withColumn("position", position).drop("part")
    return chunks


def _last_chunk_index(value: Column, size: int) -> Column:
    return integer_divide(F.greatest(F.length(value) - 1, F.lit(0)), size).cast("int")


def _split_into_chunks(value: Column, size: int) -> Column:
    indices = F.sequence(F.lit(0), _last_chunk_index(value, size))
    return F.transform(
        indices, lambda index: F.substring(value, index * size + 1, size)
    )


def _pair_adjacent_chunks(chunks: DataFrame) -> DataFrame:
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    parent_cols = F.shiftright(F.col("width") + 1, 1).alias("width"), F.shiftright(
        "position", 1
    ).alias("position")
    return chunks.groupBy(*_DOCUMENT, *parent_cols).agg(
        F.array(left, F.coalesce(right, F.lit(_NO_PARTNER))).alias("value")
    )


def _assign_value_ids(chunks: DataFrame, level: int) -> DataFrame:
    """Replace `value` with an integer ID (`name`) by hashing values into buckets and ranking within each bucket.

    Very frequent values would skew their buckets, so they are ranked separately. Their rows get the rank
    from a broadcast join and are spread across buckets with `value` set to null.
    """
    row_hash = F.xxhash64("doc_id", "position")
    joined = chunks.join(
        F.broadcast(_find_frequent_values(chunks, row_hash)), "value", "left"
    )
    is_frequent = F.col("frequent_rank").isNotNull()
    bucketed = joined.withColumns(
        {
            "bucket": F.pmod(
                F.when(is_frequent, row_hash).otherwise(F.xxhash64("value")),
                _FREQUENT_BUCKET,
            ),
            "value": F.when(~is_frequent, F.col("value")),
        }
    )
    bucket = F.when(is_frequent, _FREQUENT_BUCKET).otherwise(F.col("bucket"))
    rank = F.coalesce(
        "frequent_rank",
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")),
    )
    return bucketed.select(
        *_DOCUMENT,
        "width",
        "position",
        (F.shiftleft(bucket, 32) + rank + (level << 56)).alias("name"),
    )


def _find_frequent_values(chunks: DataFrame, row_hash: Column) -> DataFrame:
    """Rank up to `MAX_FREQUENT_VALUES` frequent values from a sample. This affects partitioning, never grouping."""
    sampled = chunks.filter(F.shiftrightunsigned(row_hash, 64 - _WATCHED_BITS) == 0)
    value_counts = (
        sampled.groupBy("value").count().filter(F.col("count") >= _FEWEST_SIGHTINGS)
    )
    top_values = value_counts.orderBy(F.desc("count"), "value").limit(
        MAX_FREQUENT_VALUES
    )
    return top_values.select(
        F.posexplode(F.array_sort(F.collect_list("value"))).alias(
            "frequent_rank", "value"
        )
    )
