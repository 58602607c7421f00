"""Numeric helpers shared by all features and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_BITS = 53
_MAX_SPLITTABLE_VALUE = 1e290


def round_half_even(value: Column, decimals: int) -> Column:
    """Round like NumPy: scale, round to the nearest integer with ties to even, then scale back."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for groups with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def deterministic_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) by hashing the seed, salt and key columns.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    row_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(row_hash, 64 - DOUBLE_BITS) / float(2**DOUBLE_BITS)


def to_significant_bits(value: Column, bits: int) -> Column:
    """Round to the nearest double with `bits` significant bits using Veltkamp splitting.

    The rounding is monotonic, so it can assign values to ordered buckets
    without knowing their range in advance.
    """
    if bits >= DOUBLE_BITS:
        return value
    clamped = F.least(
        F.greatest(value, F.lit(-_MAX_SPLITTABLE_VALUE)), F.lit(_MAX_SPLITTABLE_VALUE)
    )
    scaled = clamped * float(2 ** (DOUBLE_BITS - bits) + 1)
    return scaled - (scaled - clamped)
