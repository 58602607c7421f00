"""Schemas for the marketplace's exports and the scoring service's requests and logs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()

# Numeric product columns. The "lenght" misspelling matches the export.
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
    "product_name_lenght",
    "product_description_lenght",
)

# ID columns remain strings even when their values look numeric.
TEXT_IDS = ("order_id", "customer_id", "product_id", "seller_id", "review_id")


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Timestamps in the exports are strings and may be malformed.
RAW_SCHEMAS = {
    "shop_orders": _schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TEXT,
        order_approved_at=_TEXT,
        order_delivered_carrier_date=_TEXT,
        order_delivered_customer_date=_TEXT,
        order_estimated_delivery_date=_TEXT,
    ),
    "order_items": _schema(
        order_id=_TEXT,
        order_item_id=_INT,
        product_id=_TEXT,
        seller_id=_TEXT,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "order_payments": _schema(
        order_id=_TEXT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    "order_reviews": _schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TEXT,
        review_answer_timestamp=_TEXT,
    ),
    "shop_customers": _schema(
        customer_id=_TEXT, customer_zip_code_prefix=_LONG, customer_state=_TEXT
    ),
    "shop_sellers": _schema(seller_id=_TEXT, seller_zip_code_prefix=_LONG),
    "shop_products": _schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, _DOUBLE),
    ),
    "category_translation": _schema(
        product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=_LONG,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_state=_TEXT,
    ),
}

SERVICE_SCHEMAS = {
    "inference_requests": _schema(
        msg_offset=_LONG, msg_partition=_INT, msg_time=_TIME, payload=_TEXT
    ),
    "request_log": _schema(
        log_id=_LONG,
        ts=_TIME,
        endpoint=_TEXT,
        http_response_code=_INT,
        status=_TEXT,
        latency_seconds=_DOUBLE,
        content_size=_LONG,
    ),
}

SCHEMAS = RAW_SCHEMAS | SERVICE_SCHEMAS


def get_column_types(*schemas: StructType) -> dict[str, DataType]:
    """Map column names to data types. On conflict, the first schema takes precedence."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema:
            types.setdefault(field.name, field.dataType)
    return types
