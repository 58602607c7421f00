"""Marketplace business rules for satisfaction, late delivery, price bins and freight ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL = "is_satisfied"
MIN_SATISFIED_SCORE = 4

# Price bins in ascending order, and the upper bounds of all but the last.
PRICE_BINS = ("low", "medium", "high", "premium")
PRICE_BIN_LIMITS = (50, 150, 500)

# Avoids division by zero in the freight ratio of free items.
PRICE_EPSILON = 1e-6


def satisfaction_label(score: Column) -> Column:
    """Return 1 if the review score is at least 4, otherwise 0 (including for null scores)."""
    return F.when(score >= MIN_SATISFIED_SCORE, 1).otherwise(0)


def late_flag(delay_days: Column) -> Column:
    """Return 1 if delivery took more days than estimated, otherwise 0 (including for null delays)."""
    return F.when(delay_days > 0, 1).otherwise(0)


def price_bin(price: Column) -> Column:
    """Return the price bin, using inclusive upper bounds. Null and non-positive prices return null."""
    bin_expr = F.when(price.isNull() | (price <= 0), F.lit(None))
    for name, upper_bound in zip(PRICE_BINS, PRICE_BIN_LIMITS):
        bin_expr = bin_expr.when(price <= upper_bound, name)
    return bin_expr.otherwise(PRICE_BINS[-1])


def freight_ratio(freight: Column, price: Column) -> Column:
    """Return the freight-to-price ratio used as a model feature."""
    return F.try_divide(freight, price + PRICE_EPSILON)


def clipped_freight_ratio(freight: Column, price: Column) -> Column:
    """Return the freight-to-price ratio used in reports, with the price clipped to a minimum of 1."""
    return freight / F.when(price < 1, 1.0).otherwise(price)
