"""Order transformations shared by features and reports. No imputation is applied here."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.numbers import sum_or_zero
from parcelmood.functions.orders import (
    LABEL,
    clipped_freight_ratio,
    late_flag,
    satisfaction_label,
)
from parcelmood.functions.times import days_between, parse_time
from parcelmood.operators.joins import (
    SkewDetector,
    lookup_join,
    make_shared_skew_detector,
)
from parcelmood.sources.schemas import PRODUCT_MEASURES
from parcelmood.sources.tables import read_table

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

DELIVERY_COLUMNS = (
    "delivery_days",
    "estimated_days",
    "delivery_delay_days",
    "is_late_delivery",
)
CALENDAR_COLUMNS = ("purchase_dayofweek", "purchase_month", "purchase_hour")


@dataclass(frozen=True)
class SkewDetectors:
    """Shared skew detectors for the three join keys used twice per build. If unset, each join detects skew itself."""

    item_orders: SkewDetector | None = None
    order_customers: SkewDetector | None = None
    review_orders: SkewDetector | None = None

    @classmethod
    def for_one_build(cls) -> SkewDetectors:
        return cls(
            make_shared_skew_detector(),
            make_shared_skew_detector(),
            make_shared_skew_detector(),
        )


DEFAULT_SKEW_DETECTORS = SkewDetectors()


def with_time_features(orders: DataFrame) -> DataFrame:
    """Parse the order's timestamp strings and add the delivery and calendar columns. Monday is day 0."""
    purchased_at = F.col(PURCHASED)
    return (
        orders.withColumns(
            {
                name: parse_time(F.col(name))
                for name in (PURCHASED, DELIVERED, ESTIMATED)
            }
        )
        .withColumns(
            {
                "delivery_days": days_between(purchased_at, F.col(DELIVERED)),
                "estimated_days": days_between(purchased_at, F.col(ESTIMATED)),
                "purchase_dayofweek": F.weekday(purchased_at),
                "purchase_month": F.month(purchased_at),
                "purchase_hour": F.hour(purchased_at),
            }
        )
        .withColumn(
            "delivery_delay_days", F.col("delivery_days") - F.col("estimated_days")
        )
        .withColumn("is_late_delivery", late_flag(F.col("delivery_delay_days")))
    )


def with_customer_state(
    orders: DataFrame, customers: DataFrame, skew_detector: SkewDetector | None = None
) -> DataFrame:
    return lookup_join(
        orders,
        customers.select("customer_id", "customer_state"),
        "customer_id",
        finder=skew_detector,
    )


def with_product_measures(items: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_join(
        items, products.select("product_id", *PRODUCT_MEASURES), "product_id"
    )


def with_label(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(LABEL, satisfaction_label(F.col("review_score")))


def aggregate_payments_per_order(payments: DataFrame) -> DataFrame:
    """Compute each order's payment count, total value, maximum installments and the type of its largest payment.

    Ties on value are broken by payment type in ascending order; null values and types sort last.
    """
    value = F.col("payment_value")
    payment_type = F.col("payment_type")
    sort_key = F.struct(value.isNull(), -value, payment_type.isNull(), payment_type)
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        sum_or_zero(value).alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.min(sort_key)["payment_type"].alias("payment_type"),
    )


def aggregate_items_per_order(items: DataFrame) -> DataFrame:
    """Compute each order's totals, mean item price and freight ratio. `items_count` is the highest line number."""
    totals = items.groupBy("order_id").agg(
        F.max("order_item_id").alias("items_count"),
        sum_or_zero("price").alias("total_price"),
        sum_or_zero("freight_value").alias("total_freight"),
        F.avg("price").alias("avg_item_price"),
    )
    return totals.withColumn(
        "freight_to_price_ratio",
        clipped_freight_ratio(F.col("total_freight"), F.col("total_price")),
    )


def payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate payments to one row per paid order to avoid fan-out when joining with items."""
    return aggregate_payments_per_order(read_table(spark, tables_dir, "order_payments"))


def item_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join each order item to its order, product and translated category; unmatched keys yield nulls."""
    items = read_table(spark, tables_dir, "order_items")
    orders = with_time_features(read_table(spark, tables_dir, "shop_orders"))
    products = lookup_join(
        read_table(spark, tables_dir, "shop_products"),
        read_table(spark, tables_dir, "category_translation"),
        "product_category_name",
    )
    return lookup_join(
        lookup_join(items, products, "product_id"), orders, "order_id", keys_from=items
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
        "customer_id",
        "order_status",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "delivery_days",
    )


def join_labelled_reviews(
    spark: SparkSession, tables_dir: str, orders: DataFrame
) -> DataFrame:
    """Label the reviews and inner join them to the order-level rows in `orders` on `order_id`."""
    return lookup_join(
        with_label(read_table(spark, tables_dir, "order_reviews")),
        orders,
        "order_id",
        "inner",
    )


def labelled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the analysis table: one row per review of a known order, with the order's unimputed features."""
    orders = with_customer_state(
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "shop_customers"),
    )
    totals = aggregate_items_per_order(read_table(spark, tables_dir, "order_items"))
    return join_labelled_reviews(
        spark, tables_dir, with_time_features(orders).join(totals, "order_id", "left")
    ).select(
        "order_id",
        "review_id",
        LABEL,
        "customer_state",
        *totals.columns[1:],
        *DELIVERY_COLUMNS,
        *CALENDAR_COLUMNS,
    )
