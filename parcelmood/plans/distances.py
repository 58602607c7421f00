"""Seller-to-customer distances for each order, based on zip prefix centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.geo import haversine_km
from parcelmood.operators.joins import lookup_join
from parcelmood.plans.orders import DEFAULT_SKEW_DETECTORS, SkewDetectors
from parcelmood.scratch import materialize_if_needed
from parcelmood.sources.tables import read_table


def zip_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the point count and mean latitude and longitude per zip prefix, including duplicate points."""
    return (
        read_table(spark, tables_dir, "geolocation")
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
        .agg(
            F.count("*").alias("points"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
        .filter(F.col("zip_prefix").isNotNull())
    )


def item_distances(
    spark: SparkSession,
    tables_dir: str,
    finders: SkewDetectors = DEFAULT_SKEW_DETECTORS,
) -> DataFrame:
    """Return each order item with its seller and customer coordinates and the distance between them.

    The distance is null if either location cannot be resolved, and exactly 0 within the same zip prefix.
    """
    centroids = materialize_if_needed(zip_centroids(spark, tables_dir).drop("points"))
    sellers = _with_coordinates(
        read_table(spark, tables_dir, "shop_sellers"), "seller", centroids
    )
    customers = _with_coordinates(
        read_table(spark, tables_dir, "shop_customers"), "customer", centroids
    )
    orders = lookup_join(
        read_table(spark, tables_dir, "shop_orders").select("order_id", "customer_id"),
        customers,
        "customer_id",
        finder=finders.order_customers,
    )
    items = read_table(spark, tables_dir, "order_items").select(
        "order_id", "order_item_id", "seller_id"
    )
    coordinate_cols = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    prefixes_differ = (F.col("seller_prefix") != F.col("customer_prefix")).cast("int")
    items_with_sellers = lookup_join(items, sellers, "seller_id")
    return lookup_join(
        items_with_sellers,
        orders,
        "order_id",
        keys_from=items,
        finder=finders.item_orders,
    ).select(
        "order_id",
        "order_item_id",
        *coordinate_cols,
        (prefixes_differ * haversine_km(*map(F.col, coordinate_cols))).alias(
            "distance_km"
        ),
    )


def order_distance(
    spark: SparkSession,
    tables_dir: str,
    finders: SkewDetectors = DEFAULT_SKEW_DETECTORS,
) -> DataFrame:
    """Return the mean seller distance for each order with items, ignoring null distances."""
    return (
        item_distances(spark, tables_dir, finders)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_rows"),
            F.count("distance_km").alias("located_rows"),
            F.avg("distance_km").alias("avg_seller_distance_km"),
        )
    )


def _with_coordinates(df: DataFrame, role: str, centroids: DataFrame) -> DataFrame:
    addresses = df.select(
        f"{role}_id", F.col(f"{role}_zip_code_prefix").alias("zip_prefix")
    )
    return lookup_join(addresses, centroids, "zip_prefix").withColumnsRenamed(
        {"zip_prefix": f"{role}_prefix", "lat": f"{role}_lat", "lng": f"{role}_lng"}
    )
