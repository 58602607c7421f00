"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from parcelmood.functions.literals import quoted
from parcelmood.sizing import estimate_input_bytes, is_small

JoinType = Literal["left", "inner", "right", "left_anti"]
SkewDetector = Callable[[DataFrame, str], list[Any]]

MAX_HEAVY_KEYS = 256
MAX_BROADCAST_KEY_BYTES = 64 * 2**20

_SAMPLED_BYTES = 4 * 2**20
_SMALLEST_SAMPLE_FRACTION = 1e-6
_FEWEST_SIGHTINGS = 20
_HASH_ENTRY_BYTES = 48
# Floats are excluded from the salt hash, because a recomputed sum may differ in its low-order bits.
_EXACT_TYPES = (StringType, IntegralType, DateType, TimestampType, TimestampNTZType)
_SALT = "_salt"
_MATCHED = "_matched"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: JoinType = "left",
    keys_from: DataFrame | None = None,
    finder: SkewDetector | None = None,
) -> DataFrame:
    """Join `fact_df` to `lookup_df`, which must have at most one row per `key`.

    A small lookup table is broadcast, except in a right join. Otherwise both sides are shuffled, and skewed
    keys are salted across all tasks, with the matching lookup row replicated to each. Skew detection
    scans the key column; if `fact_df` is expensive to compute, pass the source table of its keys as
    `keys_from`. Joins that share a `finder` from `make_shared_skew_detector` run that scan only once.
    """
    if how != "right" and is_small(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    source_df = fact_df if keys_from is None else keys_from
    skewed_keys = [] if is_small(source_df) else (finder or heavy_keys)(source_df, key)
    return (
        _salted_join(fact_df, lookup_df, key, how, skewed_keys)
        if skewed_keys
        else fact_df.join(lookup_df, key, how)
    )


def heavy_keys(fact_df: DataFrame, key: str) -> list[Any]:
    """Return the skewed keys, including null, that would each fill at least half of an average shuffle partition.

    Keys are estimated from a sample, which affects only partitioning and never the join result.
    """
    fraction = min(
        1.0,
        max(
            _SMALLEST_SAMPLE_FRACTION,
            _SAMPLED_BYTES / max(estimate_input_bytes(fact_df), 1),
        ),
    )
    counts = (
        fact_df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(F.grouping(key).alias("is_total"), F.count("*").alias("sightings"))
        .orderBy(F.desc("is_total"), F.desc("sightings"))
        .take(MAX_HEAVY_KEYS + 1)
    )
    if not counts:
        return []
    threshold = max(
        _FEWEST_SIGHTINGS, counts[0].sightings / _shuffle_partitions(fact_df) / 2
    )
    return [row[key] for row in counts[1:] if row.sightings >= threshold]


def make_shared_skew_detector() -> SkewDetector:
    """Return a thread-safe detector that runs `heavy_keys` once and caches the result for joins on the same column.

    Create a new one for each run: a right join would drop the lookup row of a cached key no longer in the fact table.
    """
    lock, cached_keys = threading.Lock(), None

    def detect_skewed_keys(fact_df: DataFrame, key: str) -> list[Any]:
        nonlocal cached_keys
        with lock:
            if cached_keys is None:
                cached_keys = heavy_keys(fact_df, key)
            return cached_keys

    return detect_skewed_keys


def prefilter_index(index: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large `index` to the keys in `batch_df` with a broadcast semi join, where possible.

    If the measured size of the keys is within the broadcast limit, the index is filtered during the
    scan, so a small batch never shuffles the full history. Otherwise it is returned unchanged.
    """
    if is_small(index):
        return index
    keys_df = batch_df.select(key)
    key_bytes = keys_df.agg(
        F.sum(F.octet_length(F.col(key).cast("string")) + _HASH_ENTRY_BYTES)
    ).first()[0]
    if (key_bytes or 0) > MAX_BROADCAST_KEY_BYTES:
        return index
    return index.join(F.broadcast(keys_df), key, "left_semi")


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: JoinType,
    skewed_keys: list[Any],
) -> DataFrame:
    num_salts = _shuffle_partitions(fact_df)
    non_null_keys = [value for value in skewed_keys if value is not None]
    is_skewed = F.coalesce(F.col(key).isin(non_null_keys), F.lit(False))
    # Hashing the values spreads a key within one input partition; the partition ID also spreads duplicate rows.
    # Both are deterministic across task retries.
    hash_cols = [
        quoted(field.name)
        for field in fact_df.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    hash_bucket = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_salts)
    salt = F.when(is_skewed | F.col(key).isNull(), hash_bucket).otherwise(0).cast("int")
    salted_df = fact_df.withColumns({_SALT: salt, _MATCHED: F.lit(True)})
    replicated_df = lookup_df.withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))),
    )
    joined_df = salted_df.join(replicated_df, [key, _SALT], how)
    if how == "right":
        # A skewed key always has fact rows, so its unmatched replicas are salting artifacts and must be dropped.
        joined_df = joined_df.filter(F.col(_MATCHED).isNotNull() | ~is_skewed)
    return joined_df.drop(_SALT, _MATCHED)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
