"""Data quality gates for the daily build. Pass check results to `enforce_checks` to raise on errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL
from parcelmood.operators.imputation import exact_medians, fill_numbers
from parcelmood.operators.joins import lookup_join
from parcelmood.operators.quality import (
    Check,
    enforce_checks,
    has_column,
    mostly_null,
    non_negative,
    not_empty,
    run_checks,
)
from parcelmood.plans.orders import with_time_features
from parcelmood.plans.reviews import STAGED_REVIEWS
from parcelmood.plans.transactions import STAGED_TRANSACTIONS
from parcelmood.scratch import checkpoint, materialize_if_needed
from parcelmood.sources.dataset import KEY, read_processed_orders
from parcelmood.sources.tables import read_table


def check_staging(
    transactions: DataFrame, reviews: DataFrame, warn_of_gaps: bool = False
) -> DataFrame:
    """Check that both staged tables are non-empty and have the key column, and validate transaction values.

    `delivery_days` must not be negative, and `price` must be non-null and non-negative. If `warn_of_gaps`
    is set, the same pass reports a warning for each column that is mostly null.
    """

    def validate(df: DataFrame, name: str, *value_checks: Check) -> DataFrame:
        null_checks = map(mostly_null, df.columns if warn_of_gaps else ())
        return run_checks(
            df,
            name,
            [
                not_empty(),
                has_column(df, KEY, "has_order_id"),
                *value_checks,
                *null_checks,
            ],
        )

    delivery = non_negative(
        transactions, "delivery_days", allow_null=True, name="negative_delivery_days"
    )
    price = non_negative(transactions, "price", allow_null=False, name="bad_price")
    return validate(transactions, STAGED_TRANSACTIONS, delivery, price).unionByName(
        validate(reviews, STAGED_REVIEWS)
    )


def check_structure(df: DataFrame, table_name: str, *required_cols: str) -> DataFrame:
    """Check that the table is non-empty and has the required columns, and warn on mostly null columns."""
    return run_checks(df, table_name, _structure_checks(df, *required_cols))


def check_dataset(dataset: DataFrame) -> DataFrame:
    """Check the structure, delivery times and prices of a dataset, including all incremental batches."""
    checks = [
        *_structure_checks(dataset, KEY, LABEL),
        non_negative(dataset, "delivery_days", allow_null=True),
        non_negative(dataset, "total_price", allow_null=False),
    ]
    return run_checks(dataset, "dataset", checks)


def staging_gates(
    spark: SparkSession, tables_dir: str, enforcing: bool = False
) -> DataFrame:
    """Dry-run the staging checks against the raw tables without staging them."""
    orders = with_time_features(read_table(spark, tables_dir, "shop_orders"))
    joined_df = lookup_join(
        read_table(spark, tables_dir, "order_items"), orders, KEY, "right"
    )
    line_items = materialize_if_needed(joined_df.select(KEY, "delivery_days", "price"))
    scored_reviews = read_table(spark, tables_dir, "order_reviews").filter(
        F.col("review_score").isNotNull()
    )
    results = check_staging(
        fill_numbers(line_items, exact_medians(line_items, ["price"])), scored_reviews
    )
    return _report_check_results(results, enforcing).select(
        "table_name", "check_name", "observed", "passed"
    )


def dataset_validation(
    spark: SparkSession, tables_dir: str, enforcing: bool = False
) -> DataFrame:
    """Validate the processed order features. If `enforcing` is set, raise on errors and log warnings."""
    return _report_check_results(
        check_dataset(read_processed_orders(spark, tables_dir)), enforcing
    ).drop("table_name")


def _structure_checks(df: DataFrame, *required_cols: str) -> list[Check]:
    return [
        not_empty(),
        *(has_column(df, name) for name in required_cols),
        *map(mostly_null, df.columns),
    ]


def _report_check_results(results: DataFrame, enforcing: bool) -> DataFrame:
    if enforcing:
        results = checkpoint(results)
        enforce_checks(results)
    return results
