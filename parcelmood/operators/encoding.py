"""One-hot encoding of categorical columns into named indicators, fitted once and reusable on new data."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.literals import quoted, sql_text
from parcelmood.operators.ranking import count_values, top_k_rows

OTHER = "other"


@dataclass(frozen=True)
class CategoryEncoding:
    """A fitted encoding: the ordered `levels` of each category and the top values `kept` for capped categories."""

    levels: dict[str, list[str]]
    kept: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categories: Sequence[str],
        caps: Mapping[str, int] | None = None,
        fixed: Mapping[str, Sequence[str]] | None = None,
        max_levels: int | None = None,
    ) -> CategoryEncoding:
        """Learn all levels in one pass, sorted by code point.

        A category in `caps` keeps that many of its most frequent values (ties go to the smallest) and groups
        the rest as `other`. A category in `fixed` uses the given levels and need not be in `df` yet.
        Any other category gets one column per level, and raises `ValueError` if it exceeds `max_levels`.
        """
        caps, fixed = caps or {}, fixed or {}
        limits = {
            name: caps.get(name, max_levels) for name in categories if name not in fixed
        }
        observed_values = _values_by_frequency(df, limits)
        levels, top_values = {}, {}
        for name in categories:
            if name in fixed:
                levels[name] = list(fixed[name])
            elif name in caps:
                top_values[name] = observed_values[name][: caps[name]]
                other_level = [OTHER] if len(observed_values[name]) > caps[name] else []
                levels[name] = sorted({*top_values[name], *other_level})
            elif max_levels is not None and len(observed_values[name]) > max_levels:
                raise ValueError(
                    f"{name} has more than {max_levels} levels; cap it or clean it"
                )
            else:
                levels[name] = sorted(observed_values[name])
        return cls(levels, top_values)

    @property
    def indicator_names(self) -> list[str]:
        """The names of all indicator columns, grouped by category."""
        return [name for category in self.levels for name in self._indicators(category)]

    def cap(self, df: DataFrame) -> DataFrame:
        """Replace values outside a capped category's top values with `other`."""
        return df.withColumns(
            {
                name: F.when(F.col(name).isin(values), F.col(name)).otherwise(OTHER)
                for name, values in self.kept.items()
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with its indicator columns. Null and unseen values encode as all zeros."""
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.levels
        ]
        indicator_exprs = [
            f"{expr} AS {quoted(name)}"
            for name, expr in zip(self.indicator_names, self._flags())
        ]
        return df.selectExpr(*passthrough_cols, *indicator_exprs)

    def indicator_array(self, name: str) -> Column:
        """Return the indicators as one array column, with their names in the column metadata."""
        return F.expr(f"array({', '.join(self._flags())})").alias(
            name, metadata={"names": self.indicator_names}
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the indicator columns with the categorical string columns that they encode."""
        decode_exprs = []
        for category in self.levels:
            level_exprs = [
                f"if({quoted(name)} = 1, {sql_text(level)}, NULL)"
                for name, level in self._indicators(category).items()
            ]
            decode_exprs.append(
                f"coalesce({', '.join([*level_exprs, 'string(NULL)'])}) AS {quoted(category)}"
            )
        indicators = set(self.indicator_names)
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in indicators
        ]
        insert_at = next(
            (i for i, name in enumerate(df.columns) if name in indicators),
            len(passthrough_cols),
        )
        return df.selectExpr(
            *passthrough_cols[:insert_at], *decode_exprs, *passthrough_cols[insert_at:]
        )

    def _flags(self) -> list[str]:
        return [
            f"int({quoted(category)} <=> {sql_text(level)})"
            for category, levels in self.levels.items()
            for level in levels
        ]

    def _indicators(self, category: str) -> dict[str, str]:
        """Map column names to levels. Names are case-insensitive, so `Card` gets a suffix if `card` also exists."""
        lowercase_counts = Counter(level.lower() for level in self.levels[category])
        indicators = {}
        for level in self.levels[category]:
            needs_suffix = (
                lowercase_counts[level.lower()] > 1 and level != level.lower()
            )
            suffix = f"_{zlib.crc32(level.encode()):08x}" if needs_suffix else ""
            indicators[f"{category}_{level}{suffix}"] = level
        return indicators


def _values_by_frequency(
    df: DataFrame, limits: Mapping[str, int | None]
) -> dict[str, list[str]]:
    """Return each category's distinct values, most frequent first.

    A category with a limit may be truncated, but never to fewer than `limit + 1` values.
    """
    values: dict[str, list[str]] = {name: [] for name in limits}
    if limits:
        counts_df = count_values(
            df.select(*limits).unpivot([], None, "category", "level"),
            "level",
            ["category"],
        )
        active_limits = {
            name: limit for name, limit in limits.items() if limit is not None
        }
        if active_limits:
            # Rank each value of an unlimited category in its own group, so the top-k filter never drops it.
            counts_df = counts_df.withColumn(
                "own", F.when(~F.col("category").isin(*active_limits), F.col("level"))
            )
            counts_df = top_k_rows(
                counts_df,
                [F.desc("row_count"), "level"],
                max(active_limits.values()) + 1,
                ["category", "own"],
            )
        for row in sorted(
            counts_df.collect(), key=lambda row: (-row.row_count, row.level)
        ):
            values[row.category].append(row.level)
    return values
