"""Declarative data quality checks. All checks on a table run in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.literals import quoted, sql_text

logger = logging.getLogger(__name__)

ERROR = "error"
WARNING = "warning"


class QualityError(RuntimeError):
    """Raised when checks with severity `error` fail. The message lists the failed checks."""


@dataclass(frozen=True)
class Check:
    """A table-level metric and its pass condition, both written as SQL aggregate expressions."""

    name: str
    column: str
    observed: str
    passes_if: str
    severity: str = ERROR


def not_empty() -> Check:
    return Check("not_empty", "*", "count(*)", "> 0")


def has_column(df: DataFrame, column: str, name: str = "has_column") -> Check:
    return Check(name, column, str(int(column in df.columns)), "> 0")


def non_negative(
    df: DataFrame, column: str, allow_null: bool, name: str = "non_negative"
) -> Check:
    """Build a non-negativity check that counts violating rows. A missing column is treated as all null."""
    value_expr = quoted(column) if column in df.columns else "NULL"
    return Check(
        name, column, f"count_if(coalesce({value_expr} < 0, {not allow_null}))", "= 0"
    )


def mostly_null(column: str) -> Check:
    """Build a check that warns if more than half of the column's values are null."""
    return Check(
        "mostly_null",
        column,
        f"count(*) - count({quoted(column)})",
        "<= count(*) DIV 2",
        WARNING,
    )


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: `table_name`, `check_name`, `column_name`, `severity`, `observed`, `passed`."""
    result_structs = ", ".join(
        f"struct({sql_text(check.name)} AS check_name, {sql_text(check.column)} AS column_name, "
        f"{sql_text(check.severity)} AS severity, bigint({check.observed}) AS observed, "
        f"({check.observed}) {check.passes_if} AS passed)"
        for check in checks
    )
    return df.agg(F.expr(f"array({result_structs})").alias("results")).select(
        F.lit(table_name).alias("table_name"), F.inline("results")
    )


def enforce_checks(results: DataFrame) -> None:
    """Log warning-level failures from `run_checks` and raise `QualityError` on any error-level failure."""
    failures: dict[str, list[str]] = {ERROR: [], WARNING: []}
    for row in results.filter("NOT passed").collect():
        failures[row.severity].append(
            f"{row.table_name}: {row.check_name}({row.column_name}) = {row.observed}"
        )
    for warning in failures[WARNING]:
        logger.warning("Data quality warning in %s", warning)
    if failures[ERROR]:
        raise QualityError("Failed checks in " + "; ".join(failures[ERROR]))
