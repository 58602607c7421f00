"""SQL identifier and literal helpers for expressions over many columns.

Wide projections are built as SQL strings, which need only one JVM call per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for use in SQL or `col`, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Return a SQL string literal. Dollar signs are escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_sum(terms: Sequence[str]) -> str:
    """Build a pairwise SQL sum, which keeps the expression tree shallow even with thousands of terms."""
    if len(terms) <= 2:
        return " + ".join(terms) or "0"
    mid = len(terms) // 2
    return f"({sql_sum(terms[:mid])}) + ({sql_sum(terms[mid:])})"


def double_array(values: Iterable[float]) -> Column:
    """Build an `array<double>` literal without losing precision."""
    return F.expr(f"CAST(array({', '.join(map(sql_double, values))}) AS ARRAY<DOUBLE>)")
