"""Read and write UTF-8 CSV with a header, empty fields as null, doubled quotes and quoted line breaks.

Columns are resolved from each file's header, so their order may vary within an export.
A quote is special only in a field that starts with one. Spark's multiline mode reads each file
in a single task, so files of any size are instead read line by line in parallel, and multiline
records are reassembled afterwards.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from parcelmood.functions.literals import quoted, sql_text
from parcelmood.functions.times import parse_time
from parcelmood.operators.frames import cast_columns, union_by_name
from parcelmood.operators.running import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from parcelmood.parallel import map_jobs
from parcelmood.sources import files
from parcelmood.sources.files import FileInfo
from parcelmood.sources.schemas import RAW_SCHEMAS, TEXT_IDS, get_column_types

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MAX_HEADER_BYTES = 2**16
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'

_INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"
_NUMBER_PATTERN = r"(?i)\A[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
# Candidates for type inference. The three numeric types are ordered from narrowest to widest.
_CANDIDATE_TYPES = (
    IntegerType(),
    LongType(),
    DoubleType(),
    BooleanType(),
    StringType(),
)


@dataclass(frozen=True)
class Header:
    """The column names and line ending parsed from the first line of a CSV file."""

    columns: tuple[str, ...]
    line_ending: str

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{quoted(name)} string" for name in self.columns)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write `df` to `<name>.csv`, overwriting any existing output, and return the path."""
    path = f"{folder}/{name}.csv"
    df.write.mode("overwrite").options(**_DIALECT, header=True, lineSep="\n").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory with the given schema. Empty strings and NaN become null."""
    return cast_columns(
        _read_columns(spark, path, schema.names), get_column_types(schema)
    )


def read_csv_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns from an export with no declared schema, and infer their types."""
    raw_df = _read_columns(spark, path, columns)
    return cast_columns(raw_df, infer_types(raw_df, columns))


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the review export, preserving the review text and parsing both timestamp columns."""
    timestamp_columns = ("review_creation_date", "review_answer_timestamp")
    reviews = read_csv(spark, path, RAW_SCHEMAS["order_reviews"])
    return reviews.withColumns(
        {name: parse_time(F.col(name)) for name in timestamp_columns}
    )


def read_headers(
    spark: SparkSession, csv_files: Sequence[FileInfo]
) -> dict[FileInfo, Header]:
    """Read the header of each non-empty file."""
    headers = map_jobs(spark, lambda file: _read_header(spark, file.path), csv_files)
    return {file: header for file, header in zip(csv_files, headers) if header.columns}


def read_as_text(
    spark: SparkSession, headers: Mapping[FileInfo, Header]
) -> list[DataFrame]:
    """Read the files with all columns as strings, returning one DataFrame per distinct header."""
    paths_by_header = defaultdict(list)
    for file, header in headers.items():
        paths_by_header[header].append(files.escape_glob(file.path))
    return [
        _read_records(spark, header, paths) for header, paths in paths_by_header.items()
    ]


def infer_types(raw_df: DataFrame, columns: Collection[str]) -> dict[str, DataType]:
    """Infer the narrowest type that fits every value of each column, in one pass over all rows.

    ID columns are skipped so that they remain strings. All-null columns default to double.
    """
    candidates = [name for name in columns if name not in TEXT_IDS]
    if not candidates:
        return {}
    index_ranges = raw_df.selectExpr(
        *(
            f"array(min({expr}), max({expr}))"
            for expr in map(_type_index_sql, candidates)
        )
    ).first()
    return {
        name: _common_type(*index_range)
        for name, index_range in zip(candidates, index_ranges)
    }


def _type_index_sql(name: str) -> str:
    """Build SQL for a value's type index in `_CANDIDATE_TYPES`. Uses regexes because failed casts are very slow."""
    column = quoted(name)
    return f"""CASE
        WHEN {column} RLIKE {sql_text(_INTEGER_PATTERN)} THEN int(abs(bigint({column})) >= {2**31})
        WHEN {column} RLIKE {sql_text(_NUMBER_PATTERN)} THEN 2
        WHEN {column} RLIKE {sql_text(_BOOLEAN_PATTERN)} THEN 3
        WHEN {column} IS NOT NULL THEN 4
    END"""


def _common_type(min_index: int | None, max_index: int | None) -> DataType:
    if max_index is None:
        return DoubleType()
    return (
        _CANDIDATE_TYPES[max_index]
        if min_index == max_index
        or isinstance(_CANDIDATE_TYPES[max_index], NumericType)
        else StringType()
    )


def _read_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    dfs = read_as_text(
        spark, read_headers(spark, list(files.iter_data_files(spark, path)))
    )
    if not dfs:
        raise FileNotFoundError(f"{path} holds no CSV file with a header")
    missing_columns = [
        name for name in columns if any(name not in df.columns for df in dfs)
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return union_by_name(df.select(*map(quoted, columns)) for df in dfs)


def _read_header(spark: SparkSession, path: str) -> Header:
    line = files.read_bytes(spark, path, _MAX_HEADER_BYTES).split(b"\n", 1)[0]
    if len(line) == _MAX_HEADER_BYTES:
        raise ValueError(f"{path} does not begin with a header line")
    columns = next(csv.reader([line.decode("utf-8-sig")]), [])
    return Header(tuple(columns), "\r\n" if line.endswith(b"\r") else "\n")


def _read_records(spark: SparkSession, header: Header, paths: list[str]) -> DataFrame:
    value = F.col("value")
    has_quote = F.col("value").contains('"')
    lines = spark.read.text(paths, lineSep="\n").select(
        value,
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        (has_quote & value.rlike(_ENDS_INSIDE_QUOTES)).alias("opens"),
        (has_quote & ~F.concat(F.lit('"'), value).rlike(_ENDS_INSIDE_QUOTES)).alias(
            "closes"
        ),
    )
    if lines.filter("opens").isEmpty():
        reader = spark.read.schema(header.text_schema)
        return reader.options(**_DIALECT, header=True, lineSep=header.line_ending).csv(
            paths
        )
    return (
        _merge_multiline_records(lines)
        .select(F.regexp_replace(value, r"\r\z", "").alias("record"))
        .filter(F.col("record").rlike(r"[^\x00-\x20]"))
        .select(F.inline(F.array(F.from_csv("record", header.text_schema, _DIALECT))))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Return one `value` per record, skipping the header and concatenating the lines of multiline records."""
    is_boundary = F.col("opens") | F.col("closes")
    annotated_lines = lines.filter(~is_boundary).unionByName(
        _with_quote_state(lines.filter(is_boundary)), allowMissingColumns=True
    )
    ends_record = F.expr("int(leaves_open <=> false)")
    aggregates = {
        "line_no": running_count(),
        "ends": running_sum(ends_record),
        "last_turn": running_max(F.when(is_boundary, F.struct("place", "leaves_open"))),
    }
    data_lines = with_running_aggregates(
        annotated_lines, ["place"], aggregates, by=["file"]
    ).filter("line_no > 1")
    needs_merge = is_boundary | F.col("last_turn.leaves_open").eqNullSafe(True)
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    merged_df = (
        data_lines.filter(needs_merge)
        .groupBy("file", F.col("ends") - ends_record)
        .agg(record.alias("value"))
    )
    return (
        data_lines.filter(~needs_merge).select("value").union(merged_df.select("value"))
    )


def _with_quote_state(boundary_lines: DataFrame) -> DataFrame:
    """Add a `leaves_open` column indicating whether each line ends inside a quoted field.

    `opens` applies if the line starts outside quotes, and `closes` if it starts inside. A line with only
    one flag sets the quote state regardless of earlier lines. A line with both flags toggles the state.
    """
    toggles_df = with_running_aggregates(
        boundary_lines,
        ["place"],
        {"flips": running_sum(F.expr("int(opens AND closes)"))},
        by=["file"],
    )
    state_reset = F.expr(
        "if(opens AND closes, NULL, struct(place, int(opens) + flips AS parity))"
    )
    state_df = with_running_aggregates(
        toggles_df, ["place"], {"settled": running_max(state_reset)}, by=["file"]
    )
    return state_df.selectExpr(
        *boundary_lines.columns,
        "(coalesce(settled.parity, 0) + flips) % 2 = 1 AS leaves_open",
    )
