"""Read and write named Parquet tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelmood.operators.frames import nan_to_null
from parcelmood.sources import files
from parcelmood.sources.schemas import SCHEMAS

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_ANY_AGE = "36500d"
_TRIGGER_BYTES_PER_CORE = 64 * 2**20


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema, if any, and convert NaN to null."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return nan_to_null(reader.parquet(table_path(folder, name)))


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream existing and new Parquet files at or under paths matching `pattern`, converting NaN to null.

    Files are read regardless of age. A backlog is processed in micro-batches of about one split per core,
    or of `files_per_batch` files, to limit how much is reprocessed after a failure.
    """
    if files_per_batch is None:
        options["maxBytesPerTrigger"] = str(
            _TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    else:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_ANY_AGE, recursiveFileLookup=True, **options
    )
    return nan_to_null(reader.parquet(pattern))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files using its declared schema. Each file must contain all the columns."""
    # The file source accepts a single file only if its path is a glob pattern.
    return stream_files(
        spark,
        table_path(files.escape_glob(folder), f"{{{name}}}"),
        SCHEMAS[name],
        files_per_batch,
    )


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table `name` with `df`, and return the stored rows."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_inputs(
    spark: SparkSession, folder: str, names: Iterable[str], suffix: str = ".parquet"
) -> None:
    """Fail fast if any inputs are missing, listing all of them in the error."""
    missing_inputs = [
        name + suffix
        for name in names
        if not files.exists(spark, f"{folder}/{name}{suffix}")
    ]
    if missing_inputs:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing_inputs)}")
