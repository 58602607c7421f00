"""Assemble the order-level training dataset from the staged transactions and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.literals import quoted
from parcelmood.functions.orders import LABEL, freight_ratio
from parcelmood.operators.imputation import fill_with_indicator
from parcelmood.operators.joins import lookup_join
from parcelmood.operators.quality import enforce_checks
from parcelmood.parallel import run_jobs
from parcelmood.plans.gates import check_structure
from parcelmood.plans.orders import (
    CALENDAR_COLUMNS,
    DELIVERY_COLUMNS,
    DEFAULT_SKEW_DETECTORS,
    SkewDetectors,
)
from parcelmood.plans.reviews import (
    DEFAULT_STOP_LISTS,
    STAGED_REVIEWS,
    StopLists,
    stage_reviews,
)
from parcelmood.plans.transactions import (
    INDICATOR_PREFIXES,
    PAYMENT_COLUMNS,
    STAGED_TRANSACTIONS,
    TransactionState,
    stage_transactions,
)
from parcelmood.scratch import cached
from parcelmood.sources.dataset import KEY
from parcelmood.sources.lake import Lake
from parcelmood.sources.schemas import PRODUCT_MEASURES


def aggregate_to_orders(transactions: DataFrame) -> DataFrame:
    """Roll up item-level features to one row per order in a single aggregation.

    An order with no items has one staged row, so its `items_count` is 1. The price bin comes from the
    first item. All other indicator columns, as well as the delivery and payment columns, are constant
    within an order.
    """
    input_cols = transactions.columns
    order_cols = [
        name
        for name in (*DELIVERY_COLUMNS, *CALENDAR_COLUMNS, *PAYMENT_COLUMNS)
        if name in input_cols
    ]

    def build_indicator_agg(name: str) -> str:
        column = quoted(name)
        if name.startswith("price_bin_"):
            return f"min_by({column}, coalesce(order_item_id, 0)) AS {column}"
        return f"max({column}) AS {column}"

    return transactions.groupBy(KEY).agg(
        F.count("*").alias("items_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.avg("freight_ratio").alias("avg_freight_ratio"),
        *(F.expr(f"max({name}) AS {name}") for name in order_cols),
        *(
            F.expr(f"avg({name}) AS avg_{name}")
            for name in PRODUCT_MEASURES
            if name in input_cols
        ),
        freight_ratio(F.sum("freight_value"), F.sum("price")).alias(
            "freight_to_price_ratio"
        ),
        *(
            F.expr(build_indicator_agg(name))
            for name in input_cols
            if name.startswith(INDICATOR_PREFIXES)
        ),
    )


def stage_transactions_and_reviews(
    lake: Lake,
    stop_lists: StopLists = DEFAULT_STOP_LISTS,
    finders: SkewDetectors = DEFAULT_SKEW_DETECTORS,
) -> list[DataFrame]:
    """Stage transactions and reviews concurrently and return both staged tables."""
    return run_jobs(
        lake.spark,
        lambda: stage_transactions(lake, finders),
        lambda: stage_reviews(lake, stop_lists, finders),
    )


def assemble_dataset(
    lake: Lake, finders: SkewDetectors = DEFAULT_SKEW_DETECTORS
) -> DataFrame:
    """Overwrite the dataset's initial batch with one row per staged review that matches a staged order.

    The inputs and the result are validated before anything is written. Returns the written rows.
    """
    transactions = lake.staged(STAGED_TRANSACTIONS)
    reviews = lake.staged(STAGED_REVIEWS)
    enforce_checks(
        check_structure(transactions, STAGED_TRANSACTIONS, KEY).unionByName(
            check_structure(reviews, STAGED_REVIEWS, KEY)
        )
    )
    return store_initial_batch(lake, transactions, reviews, finders)


def store_initial_batch(
    lake: Lake,
    transactions: DataFrame,
    reviews: DataFrame,
    finders: SkewDetectors = DEFAULT_SKEW_DETECTORS,
) -> DataFrame:
    """Build, validate and write the initial batch, without the input checks of `assemble_dataset`."""
    orders = aggregate_to_orders(transactions)
    output_cols = dict.fromkeys([KEY, "review_id", *orders.columns, *reviews.columns])
    joined_df = lookup_join(reviews, orders, KEY, "inner", finder=finders.review_orders)
    with cached(joined_df.selectExpr(*map(quoted, output_cols))) as order_reviews:
        batch_df = fill_with_indicator(
            order_reviews, "avg_seller_distance_km", "has_seller_distance"
        )
        enforce_checks(check_structure(batch_df, "dataset", KEY, LABEL))
        return lake.dataset.replace_initial(batch_df)


def final_dataset(
    spark: SparkSession, tables_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the training dataset from the raw tables and return it with categories decoded to strings."""
    lake = Lake(spark, lake_root, raw_dir=tables_dir)
    finders = SkewDetectors.for_one_build()
    stage_transactions_and_reviews(lake, finders=finders)
    dataset = assemble_dataset(lake, finders)
    return TransactionState.load(lake).encoding.decode(dataset)
