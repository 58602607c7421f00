"""Incremental loading of pending inbox deliveries into the dataset."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from parcelmood.functions.orders import LABEL
from parcelmood.operators.frames import cast_columns, union_by_name
from parcelmood.operators.sampling import sample_exact_size
from parcelmood.parallel import map_jobs
from parcelmood.plans.assembly import aggregate_to_orders
from parcelmood.plans.orders import DELIVERED, ESTIMATED, PURCHASED, with_time_features
from parcelmood.plans.transactions import (
    AMOUNTS,
    PAYMENT_COLUMNS,
    TransactionState,
    select_feature_columns,
)
from parcelmood.scratch import materialize_if_needed
from parcelmood.sources import files
from parcelmood.sources.batches import BATCH_ID
from parcelmood.sources.csv_files import Header, infer_types, read_as_text, read_headers
from parcelmood.sources.dataset import KEY, ROUTE, read_processed_orders
from parcelmood.sources.inbox import CSV, PARQUET, Delivery, Inbox
from parcelmood.sources.lake import Lake
from parcelmood.sources.schemas import RAW_SCHEMAS, get_column_types

logger = logging.getLogger(__name__)

RAW_CSV_ROUTE = "raw_csv"
PROCESSED_CSV_ROUTE = "processed_csv"
PARQUET_ROUTE = "parquet"

RAW_REQUIRED_COLUMNS = (KEY, PURCHASED, DELIVERED, ESTIMATED, *AMOUNTS)
_RAW_TYPES = get_column_types(*RAW_SCHEMAS.values()) | dict.fromkeys(
    PAYMENT_COLUMNS, DoubleType()
)

SAMPLE_ROWS = 400
SAMPLE_SEED = 42


def prepare_raw_delivery(raw_df: DataFrame) -> tuple[DataFrame, TransactionState]:
    """Build item-level features from a raw CSV of order lines read as strings.

    Medians and category levels are fitted on this delivery only. Returns the features and the fitted state.
    """
    missing_columns = [
        name for name in RAW_REQUIRED_COLUMNS if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"The raw delivery lacks the columns {', '.join(missing_columns)}"
        )
    lines = materialize_if_needed(
        select_feature_columns(with_time_features(cast_columns(raw_df, _RAW_TYPES)))
    )
    state = TransactionState.fit(lines, top_states=None)
    return state.features(lines), state


def build_order_features_from_state(lake: Lake, lines: DataFrame) -> DataFrame:
    """Build order-level features for new order lines using the saved imputation and encoding state.

    Nothing is fitted on `lines`, so an order's features do not depend on the other orders in its batch.
    """
    return aggregate_to_orders(TransactionState.load(lake).features(lines))


def load_inbox(lake: Lake) -> int:
    """Append new orders from pending deliveries to the dataset as one batch; return the number of rows added.

    The load is idempotent: files are marked done only after their rows are written, and a retry
    skips orders that are already stored, so no rows are lost or duplicated.
    """
    deliveries = lake.inbox.pending()
    if not deliveries:
        return 0
    added_count = lake.dataset.append_new_orders(
        read_deliveries(lake.spark, deliveries, lake.dataset.batches.schema())
    )
    lake.inbox.mark_done(deliveries)
    logger.info("Loaded %d new rows from %d deliveries", added_count, len(deliveries))
    return added_count


def read_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], stored_schema: StructType
) -> DataFrame:
    """Read all deliveries as feature rows, each tagged with its ingestion `route`.

    Column types come from `stored_schema` first, then from Parquet or prepared raw deliveries. Only the
    remaining processed CSV columns are inferred. Pass-through files are read in one scan per schema.
    """
    parts = [
        *_read_parquet_parts(spark, deliveries),
        *_read_csv_parts(spark, deliveries),
    ]
    for route, df in parts:
        if KEY not in df.columns:
            raise ValueError(f"A delivery on the route {route} lacks the column {KEY}")
    known_schemas = [df.schema for route, df in parts if route != PROCESSED_CSV_ROUTE]
    types = get_column_types(stored_schema, *known_schemas)
    untyped_dfs = [df for route, df in parts if route == PROCESSED_CSV_ROUTE]
    if untyped_dfs:
        csv_df = union_by_name(untyped_dfs)
        types |= infer_types(
            csv_df, [name for name in csv_df.columns if name not in types]
        )
    empty_df = spark.range(0).select(F.lit("").alias(KEY))
    return union_by_name(
        [
            empty_df,
            *(
                cast_columns(df, types).withColumn(ROUTE, F.lit(route))
                for route, df in parts
            ),
        ]
    )


def deliver_sample(
    dataset: DataFrame,
    inbox: Inbox,
    day: date,
    size: int = SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
    key: str | None = None,
) -> DataFrame:
    """Write a random sample of the dataset to the inbox with new order IDs to simulate an incremental load.

    IDs have the form `inc-YYYYMMDD-NNNNNN`, numbered from 000000. `key` names a unique column of the
    dataset, if it has one. Returns the delivered rows.
    """
    if dataset.isEmpty():
        raise ValueError("The dataset has no rows to sample")
    prefix = f"inc-{day:%Y%m%d}"
    sample = sample_exact_size(dataset.drop(BATCH_ID), size, seed, key)
    rekeyed = sample.withColumn(
        KEY, F.format_string(f"{prefix}-%06d", F.col("rank_no") - 1)
    ).drop("rank_no")
    return inbox.put(rekeyed, prefix)


def increment_sample(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    day: date = date(2025, 2, 1),
) -> DataFrame:
    """Write a sample of the feature rows to the lake's inbox and return it with the source row IDs."""
    dataset = read_processed_orders(spark, tables_dir)
    delivered = deliver_sample(dataset, Lake(spark, lake_root).inbox, day, key="row_id")
    return delivered.select(
        KEY,
        F.col("row_id").alias("source_row_id"),
        LABEL,
        "delivery_days",
        "total_price",
    )


def _read_csv_parts(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> list[tuple[str, DataFrame]]:
    """Read the CSV files as (route, DataFrame) pairs.

    Files with a purchase timestamp column are raw and are transformed together per delivery. Others pass through.
    """
    headers = read_headers(
        spark, [file for delivery in deliveries for file in delivery.of_format(CSV)]
    )
    raw_headers = {
        file: headers.pop(file)
        for file in list(headers)
        if PURCHASED in headers[file].columns
    }
    raw_deliveries = [
        {file: raw_headers[file] for file in delivery.files if file in raw_headers}
        for delivery in deliveries
    ]

    def read_raw_part(
        delivery_headers: dict[files.FileInfo, Header],
    ) -> tuple[str, DataFrame]:
        return (
            RAW_CSV_ROUTE,
            prepare_raw_delivery(union_by_name(read_as_text(spark, delivery_headers)))[
                0
            ],
        )

    processed_parts = [(PROCESSED_CSV_ROUTE, df) for df in read_as_text(spark, headers)]
    return [
        *processed_parts,
        *map_jobs(spark, read_raw_part, filter(None, raw_deliveries)),
    ]


def _read_parquet_parts(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> list[tuple[str, DataFrame]]:
    paths = [
        file.path for delivery in deliveries for file in delivery.of_format(PARQUET)
    ]
    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths, map_jobs(spark, lambda path: files.parquet_schema(spark, path), paths)
    ):
        paths_by_schema[schema].append(files.escape_glob(path))
    return [
        (PARQUET_ROUTE, spark.read.schema(schema).parquet(*group))
        for schema, group in paths_by_schema.items()
    ]
