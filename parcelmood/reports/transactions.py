"""Exploratory report on orders, items and payments.

Each section can also run as a standalone query. Sections on reviewed orders optionally accept a precomputed
`labelled_orders` DataFrame, and otherwise join only the tables they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmood.functions.numbers import round_half_even
from parcelmood.functions.orders import LABEL, price_bin
from parcelmood.operators import profiling
from parcelmood.operators.frames import union_by_name
from parcelmood.operators.quantiles import column_medians
from parcelmood.operators.ranking import most_frequent_values, value_proportions
from parcelmood.operators.running import running_count, with_running_aggregates
from parcelmood.plans.orders import (
    aggregate_items_per_order,
    labelled_orders,
    payment_rollup,
    join_labelled_reviews,
    with_customer_state,
    with_label,
    with_product_measures,
    with_time_features,
)
from parcelmood.reports.publishing import publish_report
from parcelmood.scratch import materialize
from parcelmood.sources.schemas import RAW_SCHEMAS
from parcelmood.sources.tables import read_table

DELIVERY_BINS = 40
# Longer deliveries are outliers that would compress the rest of the histogram into a few bins.
MAX_PLAUSIBLE_DELIVERY_DAYS = 200
CORRELATED_COLUMNS = (
    "price",
    "freight_value",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
COMPARED_MEASURES = (
    "delivery_days",
    "delivery_delay_days",
    "items_count",
    "total_price",
    "freight_to_price_ratio",
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the shape and missing values of each raw table, ranking its columns by descending null count."""
    profiles = union_by_name(
        profiling.profile_columns(read_table(spark, tables_dir, name)).withColumn(
            "table_name", F.lit(name)
        )
        for name in RAW_SCHEMAS
    )
    table_window = Window.partitionBy("table_name")
    return profiles.select(
        "table_name",
        "column_name",
        "row_count",
        F.count("*").over(table_window).cast("int").alias("column_count"),
        F.col("null_count").alias("missing"),
        F.try_divide("null_count", "row_count").alias("missing_share"),
        F.sum("null_count").over(table_window).alias("table_missing"),
        F.row_number()
        .over(table_window.orderBy(F.desc("null_count"), "column_name"))
        .alias("rank_no"),
    )


def describe_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric item columns."""
    items = read_table(spark, tables_dir, "order_items")
    return profiling.describe(items, ["order_item_id", "price", "freight_value"])


def delivery_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of delivery days weighted by item count, excluding negative and implausibly long times."""
    orders = with_time_features(read_table(spark, tables_dir, "shop_orders")).select(
        "order_id", "delivery_days"
    )
    item_counts = (
        read_table(spark, tables_dir, "order_items").groupBy("order_id").count()
    )
    deliveries = orders.join(item_counts, "order_id").filter(
        F.col("delivery_days").between(0, MAX_PLAUSIBLE_DELIVERY_DAYS - 1)
    )
    return profiling.compute_histogram(
        deliveries, "delivery_days", DELIVERY_BINS, weight="count"
    )


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, freight, weight and dimensions across all order items."""
    items = with_product_measures(
        read_table(spark, tables_dir, "order_items"),
        read_table(spark, tables_dir, "shop_products"),
    )
    return profiling.compute_correlations(items, CORRELATED_COLUMNS)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute value counts and shares for order status, payment type, review score and label.

    Review scores are sorted by ascending value, and the other columns by descending count.
    """
    reviews = with_label(read_table(spark, tables_dir, "order_reviews"))
    sources = {
        "order_status": read_table(spark, tables_dir, "shop_orders"),
        "payment_type": read_table(spark, tables_dir, "order_payments"),
        "review_score": reviews,
        LABEL: reviews,
    }
    counts = union_by_name(
        value_proportions(df, column).selectExpr(
            f"'{column}' AS column_name",
            f"string({column}) AS level",
            "row_count",
            "share",
        )
        for column, df in sources.items()
    )
    sort_key = F.expr("if(column_name = 'review_score', bigint(level), -row_count)")
    return counts.orderBy("column_name", sort_key, "level")


def top_states(
    spark: SparkSession, tables_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Return the top states by customer count, geolocation point count and review count."""
    customers = read_table(spark, tables_dir, "shop_customers")
    if labelled_df is None:
        orders = with_customer_state(
            read_table(spark, tables_dir, "shop_orders"), customers
        )
        labelled_df = join_labelled_reviews(spark, tables_dir, orders)
    rankings = {
        "customers": (customers.select("customer_state"), 15),
        "points": (
            read_table(spark, tables_dir, "geolocation").select("geolocation_state"),
            15,
        ),
        "reviewed_orders": (labelled_df.select("customer_state"), 10),
    }
    return union_by_name(
        most_frequent_values(states.toDF("state"), "state", limit).select(
            F.lit(ranking).alias("ranking"), "rank_no", "state", "row_count"
        )
        for ranking, (states, limit) in rankings.items()
    )


def class_medians(
    spark: SparkSession, tables_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Compute the median delivery time, delay, item count, total price and freight-to-price ratio per label."""
    if labelled_df is None:
        totals = aggregate_items_per_order(read_table(spark, tables_dir, "order_items"))
        orders = with_time_features(read_table(spark, tables_dir, "shop_orders")).join(
            totals, "order_id", "left"
        )
        labelled_df = materialize(
            join_labelled_reviews(spark, tables_dir, orders).select(
                LABEL, *COMPARED_MEASURES
            )
        )
    label_counts = labelled_df.groupBy(LABEL).agg(F.count("*").alias("reviews"))
    return label_counts.join(
        column_medians(labelled_df, COMPARED_MEASURES, [LABEL]), LABEL, "left"
    ).withColumns({name: round_half_even(F.col(name), 2) for name in COMPARED_MEASURES})


def satisfaction_by_lateness(
    spark: SparkSession, tables_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Compute the satisfaction rate for late deliveries and for all other orders."""
    if labelled_df is None:
        labelled_df = _read_reviewed_deliveries(spark, tables_dir)
    return (
        labelled_df.groupBy("is_late_delivery")
        .agg(F.count("*").alias("reviews"), F.sum(LABEL).alias("satisfied"))
        .withColumn("satisfaction_rate", _rate("satisfied", "reviews"))
    )


def delay_box_stats(
    spark: SparkSession, tables_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Compute box plot statistics of delivery delay per label."""
    if labelled_df is None:
        labelled_df = materialize(
            _read_reviewed_deliveries(spark, tables_dir).select(
                LABEL, "delivery_delay_days"
            )
        )
    return profiling.compute_box_stats(labelled_df, "delivery_delay_days", LABEL)


def price_bin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the number of same-order item-review pairs and their satisfaction rate per price bin.

    Both sides are pre-aggregated per order and their counts multiplied to avoid a many-to-many join.
    """
    items = (
        read_table(spark, tables_dir, "order_items")
        .filter(F.col("price") > 0)
        .groupBy("order_id", price_bin(F.col("price")).alias("price_bin"))
        .agg(F.count("*").alias("items"))
    )
    reviews = (
        with_label(read_table(spark, tables_dir, "order_reviews"))
        .groupBy("order_id")
        .agg(F.count("*").alias("reviews"), F.sum(LABEL).alias("satisfied_reviews"))
    )
    return (
        items.join(reviews, "order_id")
        .groupBy("price_bin")
        .agg(
            F.sum(F.col("items") * F.col("reviews")).alias("item_rows"),
            F.sum(F.col("items") * F.col("satisfied_reviews")).alias("satisfied"),
        )
        .withColumn("satisfaction_rate", _rate("satisfied", "item_rows"))
    )


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank dominant payment types by reviewed order count, with satisfaction rate and median value and installments."""
    median_aliases = {
        "total_payment_value": "median_value",
        "max_installments": "median_installments",
    }
    joined = join_labelled_reviews(
        spark,
        tables_dir,
        payment_rollup(spark, tables_dir).dropna(subset="payment_type"),
    )
    payments = materialize(joined.select("payment_type", LABEL, *median_aliases))
    counts = payments.groupBy("payment_type").agg(
        F.count("*").alias("order_rows"), F.sum(LABEL).alias("satisfied")
    )
    ranked = with_running_aggregates(
        counts, [F.desc("order_rows"), "payment_type"], {"rank_no": running_count()}
    )
    return (
        ranked.join(
            column_medians(payments, list(median_aliases), ["payment_type"]),
            "payment_type",
            "left",
        )
        .select(
            "payment_type",
            F.col("rank_no").cast("int"),
            "order_rows",
            _rate("satisfied", "order_rows").alias("satisfaction_rate"),
            *(
                round_half_even(F.col(column), 3).alias(name)
                for column, name in median_aliases.items()
            ),
        )
        .orderBy("rank_no")
    )


SECTIONS = {
    null_profile: None,
    describe_items: None,
    delivery_histogram: None,
    correlation_matrix: None,
    value_counts: None,
    top_states: labelled_orders,
    class_medians: labelled_orders,
    satisfaction_by_lateness: labelled_orders,
    delay_box_stats: labelled_orders,
    price_bin_summary: None,
    payment_summary: None,
}


def transactions_report(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write each section as a table in `report_dir` and return the row count per section."""
    return publish_report(spark, tables_dir, SECTIONS, report_dir)


def _read_reviewed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_labelled_reviews(
        spark,
        tables_dir,
        with_time_features(read_table(spark, tables_dir, "shop_orders")),
    )


def _rate(numerator: str, denominator: str) -> Column:
    return round_half_even(F.col(numerator) / F.col(denominator), 3)
