"""Helpers for reshaping, unioning and casting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from parcelmood.functions.literals import quoted

_FLOATING = (DoubleType, FloatType)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted values or settings, that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is no frame to combine")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that per-column statistics return a row even for an empty table."""
    return union_by_name([df, df.sparkSession.range(0, 1, 1, 1).select()])


def melt(
    df: DataFrame, value_columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: `id_columns`, `column_name` and a double `value`."""
    cast_exprs = [
        f"CAST({quoted(name)} AS DOUBLE) AS {quoted(name)}" for name in value_columns
    ]
    return df.selectExpr(*id_columns, *cast_exprs).unpivot(
        list(id_columns), None, "column_name", "value"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return cast_columns(df, {})


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns to the given types. NaN and values that fail to cast become null."""
    target_types = {name.lower(): data_type for name, data_type in types.items()}
    return df.selectExpr(
        *(
            f"{build_cast_sql(field, target_types.get(field.name.lower(), field.dataType))} AS {quoted(field.name)}"
            for field in df.schema
        )
    )


def build_cast_sql(field: StructField, target_type: DataType) -> str:
    """Build SQL that casts a column to `target_type`. Numeric casts parse the strings `3.0` and `True` as 3 and 1."""
    expr = quoted(field.name)
    type_name = target_type.simpleString()
    if isinstance(field.dataType, StringType) and isinstance(target_type, NumericType):
        expr = f"""CASE
            WHEN {expr} IN ('true', 'True', 'false', 'False') THEN CAST(boolean({expr}) AS {type_name})
            WHEN contains({expr}, '.') THEN try_cast(try_cast({expr} AS DOUBLE) AS {type_name})
            ELSE try_cast({expr} AS {type_name})
        END"""
    elif field.dataType != target_type:
        expr = f"try_cast({expr} AS {type_name})"
    return (
        f"nanvl({expr}, CAST(NULL AS {type_name}))"
        if isinstance(target_type, _FLOATING)
        else expr
    )
