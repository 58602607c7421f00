"""What the batch jobs compute, restated in plain DuckDB SQL over the tables. The tests compare the two."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from parcelmood.functions.stopwords import ENGLISH, PORTUGUESE_FULL
from parcelmood.sources.schemas import PRODUCT_MEASURES

NOT_SPACE = r"[^\t-\r\x{85}\p{Z}]"
SATISFIED = "coalesce(review_score >= 4, false)::INT"


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def word_list_sql(words: Collection[str]) -> str:
    return format_each("'{0}'", sorted(words))


def nan_to_null_sql(table: str, *columns: str) -> str:
    replaced = format_each("if(isnan({0}), NULL, {0}) AS {0}", columns)
    return f"(SELECT * REPLACE ({replaced}) FROM {table})"


def parse_timestamp_sql(column: str) -> str:
    layout = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"CASE WHEN regexp_full_match({column}, '{layout}') THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"


def price_bin_sql(price: str) -> str:
    return f"""CASE WHEN {price} > 500 THEN 'premium' WHEN {price} > 150 THEN 'high'
        WHEN {price} > 50 THEN 'medium' WHEN {price} > 0 THEN 'low' END"""


def review_terms_sql(stop_words: Collection[str]) -> str:
    """Every review with a number `doc`, its lower-cased text with and without accents, and its terms."""
    return rf"""
    SELECT *, row_number() OVER () AS doc, {SATISFIED} AS is_satisfied,
        lower(concat(review_comment_title, ' ', review_comment_message)) AS raw_text,
        strip_accents(raw_text) AS full_text,
        [w FOR w IN regexp_extract_all(full_text, '[\p{{L}}\p{{N}}_]{{2,}}')
            IF w NOT IN ({word_list_sql(stop_words)})] AS terms
    FROM order_reviews"""


def tfidf_ctes_sql(stop_words: Collection[str]) -> str:
    """The common table expressions `documents`, `counts`, `vocabulary` and `weights`."""
    return f"""
    documents AS MATERIALIZED ({review_terms_sql(stop_words)}),
    counts AS (
        SELECT doc, term, count(*) AS term_count
        FROM (SELECT doc, unnest(terms) AS term FROM documents) GROUP BY ALL),
    vocabulary AS (
        SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count,
            ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY term HAVING doc_count >= 5 ORDER BY total_count DESC, term LIMIT 512),
    weights AS (
        SELECT doc, term, term_count, term_count * idf AS raw_weight FROM counts JOIN vocabulary USING (term))"""


def token_count_sql(text: str, stop_words: Collection[str]) -> str:
    tokens = f"regexp_extract_all({text}, '{NOT_SPACE}{{2,}}')"
    return f"len([t FOR t IN {tokens} IF t NOT IN ({word_list_sql(stop_words)})])::INT"


ITEMS = nan_to_null_sql("order_items", "price", "freight_value")
PRODUCTS = nan_to_null_sql("shop_products", *PRODUCT_MEASURES)
CALENDAR = ("purchase_dayofweek", "purchase_month", "purchase_hour")
DELIVERY = (
    "delivery_days",
    "estimated_days",
    "delivery_delay_days",
    "is_late_delivery",
)
FILLED_WITH_MEDIAN = (
    "coalesce({0}::DOUBLE, (SELECT median({0}::DOUBLE) FROM lines)) AS {0}"
)
FILLED_WITH_UNKNOWN = "coalesce({0}, 'unknown') AS {0}"
RESPONSE_HOURS = f"date_diff('second', {parse_timestamp_sql('review_creation_date')}, {parse_timestamp_sql('review_answer_timestamp')}) / 3600"

TIMED_ORDERS = f"""(
SELECT order_id, customer_id, order_status,
    {parse_timestamp_sql("order_purchase_timestamp")} AS bought,
    floor(date_diff('second', bought, {parse_timestamp_sql("order_delivered_customer_date")}) / 86400)::INT
        AS delivery_days,
    floor(date_diff('second', bought, {parse_timestamp_sql("order_estimated_delivery_date")}) / 86400)::INT
        AS estimated_days,
    delivery_days - estimated_days AS delivery_delay_days,
    coalesce(delivery_delay_days > 0, false)::INT AS is_late_delivery,
    (isodow(bought) - 1)::INT AS purchase_dayofweek,
    month(bought)::INT AS purchase_month,
    hour(bought)::INT AS purchase_hour
FROM shop_orders)"""

PAYMENT_ROLLUP = f"""
SELECT order_id, count(*) AS payments, coalesce(sum(payment_value), 0) AS total_payment_value,
    max(payment_installments) AS max_installments,
    first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_type NULLS LAST) AS payment_type
FROM {nan_to_null_sql("order_payments", "payment_value")}
GROUP BY order_id"""

ITEM_ENRICHMENT = f"""
SELECT order_id, order_item_id, product_id, price, freight_value, customer_id, order_status,
    product_category_name, product_category_name_english, product_weight_g, delivery_days
FROM {ITEMS}
LEFT JOIN {TIMED_ORDERS} USING (order_id)
LEFT JOIN {PRODUCTS} USING (product_id)
LEFT JOIN category_translation USING (product_category_name)"""

LABELLED_ORDERS = f"""
WITH totals AS (
    SELECT order_id, max(order_item_id) AS items_count, coalesce(sum(price), 0) AS total_price,
        coalesce(sum(freight_value), 0) AS total_freight, avg(price) AS avg_item_price
    FROM {ITEMS} GROUP BY order_id)
SELECT order_id, review_id, {SATISFIED} AS is_satisfied, customer_state, items_count, total_price,
    total_freight, avg_item_price, total_freight / greatest(total_price, 1) AS freight_to_price_ratio,
    {format_each("{0}", DELIVERY + CALENDAR)}
FROM order_reviews
JOIN {TIMED_ORDERS} USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN totals USING (order_id)"""

_PAYMENTS = ("total_payment_value", "max_installments")

TRANSACTION_FEATURES = f"""
WITH lines AS MATERIALIZED (
    SELECT * FROM {TIMED_ORDERS}
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN {ITEMS} USING (order_id)
    LEFT JOIN {PRODUCTS} USING (product_id)
    LEFT JOIN ({PAYMENT_ROLLUP}) USING (order_id)),
filled AS (
    SELECT * REPLACE (
        {format_each(FILLED_WITH_MEDIAN, (*CALENDAR, "price", "freight_value", *PRODUCT_MEASURES, *_PAYMENTS))},
        {format_each(FILLED_WITH_UNKNOWN, ("customer_id", "product_id"))},
        {format_each(FILLED_WITH_UNKNOWN, ("order_status", "customer_state", "payment_type"))})
    FROM lines),
top_states AS (SELECT customer_state FROM filled GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15)
SELECT order_id, order_item_id, customer_id, product_id, {format_each("{0}", DELIVERY + CALENDAR)},
    price, freight_value, freight_value / (price + 1e-6) AS freight_ratio,
    {format_each("{0}", PRODUCT_MEASURES + _PAYMENTS)}, order_status,
    if(customer_state IN (FROM top_states), customer_state, 'other') AS customer_state,
    {price_bin_sql("price")} AS price_bin, payment_type
FROM filled"""

ONE_HOT_CATEGORIES = f"""
WITH lines AS (
    SELECT order_id, order_item_id, {price_bin_sql("price")} AS price_bin,
        {format_each(FILLED_WITH_UNKNOWN, ("order_status", "customer_state", "payment_type"))}
    FROM {ITEMS}
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN ({PAYMENT_ROLLUP}) USING (order_id)),
top_states AS (SELECT customer_state FROM lines GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15),
capped AS (
    SELECT * REPLACE (if(customer_state IN (FROM top_states), customer_state, 'other') AS customer_state)
    FROM lines),
with_levels AS (
    SELECT *,
        (SELECT list_sort(list(DISTINCT order_status)) FROM capped) AS statuses,
        (SELECT list_sort(list(DISTINCT customer_state)) FROM capped) AS states,
        (SELECT list_sort(list(DISTINCT payment_type)) FROM capped) AS kinds
    FROM capped)
SELECT order_id, order_item_id, customer_state, flatten([
    [(v = order_status)::INT FOR v IN statuses],
    [(v = customer_state)::INT FOR v IN states],
    [(v IS NOT DISTINCT FROM price_bin)::INT FOR v IN ['low', 'medium', 'high', 'premium']],
    [(v = payment_type)::INT FOR v IN kinds]]) AS indicators
FROM with_levels"""

ZIP_CENTROIDS = f"""
SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS points,
    avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM {nan_to_null_sql("geolocation", "geolocation_lat", "geolocation_lng")}
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1"""

ITEM_DISTANCES = f"""
WITH centroids AS MATERIALIZED ({ZIP_CENTROIDS})
SELECT order_id, order_item_id,
    s.lat AS seller_lat, s.lng AS seller_lng, c.lat AS customer_lat, c.lng AS customer_lng,
    2 * 6371 * asin(sqrt(sin(radians(c.lat - s.lat) / 2) ** 2
        + cos(radians(s.lat)) * cos(radians(c.lat)) * (sin(radians(c.lng - s.lng) / 2) ** 2))) AS distance_km
FROM order_items
LEFT JOIN shop_sellers USING (seller_id)
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN centroids s ON s.zip_prefix = seller_zip_code_prefix
LEFT JOIN centroids c ON c.zip_prefix = customer_zip_code_prefix"""

ORDER_DISTANCE = f"""
SELECT order_id, count(*) AS item_rows, count(distance_km) AS located_rows,
    avg(distance_km) AS avg_seller_distance_km
FROM ({ITEM_DISTANCES})
GROUP BY order_id"""

_STOP_WORDS = ENGLISH | PORTUGUESE_FULL

REVIEW_TEXT_CLEANING = f"""
SELECT review_id, order_id, full_text, terms,
    coalesce(length(review_comment_message), 0)::INT AS message_length
FROM ({review_terms_sql(_STOP_WORDS)})"""

REVIEW_VOCABULARY = f"""
WITH {tfidf_ctes_sql(_STOP_WORDS)}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_count, total_count, idf
FROM vocabulary"""

TFIDF_WEIGHTS = f"""
WITH {tfidf_ctes_sql(_STOP_WORDS)}
SELECT review_id, order_id, term, term_count::INT AS term_count, raw_weight,
    raw_weight / sqrt(sum(raw_weight * raw_weight) OVER (PARTITION BY doc)) AS weight
FROM weights JOIN documents USING (doc)"""

REVIEW_FEATURES = f"""
WITH {tfidf_ctes_sql(_STOP_WORDS)}
SELECT review_id, order_id, review_score, is_satisfied,
    coalesce(regexp_matches(review_comment_title, '{NOT_SPACE}'), false)::INT AS has_title,
    coalesce(regexp_matches(review_comment_message, '{NOT_SPACE}'), false)::INT AS has_message,
    {token_count_sql("full_text", PORTUGUESE_FULL)} AS review_text_length,
    {RESPONSE_HOURS} AS response_hours,
    (doc IN (SELECT doc FROM weights))::DOUBLE AS tfidf_norm,
    avg_seller_distance_km
FROM documents LEFT JOIN ({ORDER_DISTANCE}) USING (order_id)
WHERE review_score IS NOT NULL"""

FINAL_DATASET = f"""
WITH per_order AS (
    SELECT order_id, count(*) AS items_count, sum(price) AS total_price, sum(freight_value) AS total_freight,
        avg(freight_ratio) AS avg_freight_ratio,
        {format_each("any_value({0}) AS {0}", DELIVERY + CALENDAR + _PAYMENTS)},
        {format_each("avg({0}) AS avg_{0}", PRODUCT_MEASURES)},
        total_freight / (total_price + 1e-6) AS freight_to_price_ratio,
        any_value(order_status) AS order_status, any_value(customer_state) AS customer_state,
        first(price_bin ORDER BY order_item_id) AS price_bin, any_value(payment_type) AS payment_type
    FROM ({TRANSACTION_FEATURES}) GROUP BY order_id),
pairs AS MATERIALIZED (SELECT * FROM per_order JOIN ({REVIEW_FEATURES}) USING (order_id))
SELECT order_id, review_id, * EXCLUDE (order_id, review_id, avg_seller_distance_km),
    coalesce(pairs.avg_seller_distance_km, (SELECT median(avg_seller_distance_km) FROM pairs))
        AS avg_seller_distance_km,
    (pairs.avg_seller_distance_km IS NOT NULL)::INT AS has_seller_distance
FROM pairs"""

STAGING_GATES = f"""
WITH lines AS (SELECT delivery_days, price FROM {TIMED_ORDERS} LEFT JOIN {ITEMS} USING (order_id)),
filled AS (SELECT delivery_days, {FILLED_WITH_MEDIAN.format("price")} FROM lines),
checks (table_name, check_name, observed) AS (
    SELECT 'transactions', 'not_empty', count(*) FROM filled
    UNION ALL SELECT 'transactions', 'has_order_id', 1
    UNION ALL SELECT 'transactions', 'negative_delivery_days', count(*) FROM filled WHERE delivery_days < 0
    UNION ALL SELECT 'transactions', 'bad_price', count(*) FROM filled WHERE price IS NULL OR price < 0
    UNION ALL SELECT 'reviews', 'not_empty', count(review_score) FROM order_reviews
    UNION ALL SELECT 'reviews', 'has_order_id', 1)
SELECT *, (observed > 0) = (check_name IN ('not_empty', 'has_order_id')) AS passed FROM checks"""

DATASET_VALIDATION = """
WITH gaps AS (
    UNPIVOT (SELECT coalesce(sum(coalesce(COLUMNS(*)::VARCHAR = 'nan', true)::INT), 0) FROM processed_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE observed),
offending (column_name, observed) AS (
    SELECT 'delivery_days', count(*) FROM processed_orders WHERE delivery_days < 0
    UNION ALL SELECT 'total_price', count(*) FROM processed_orders
    WHERE total_price IS NULL OR isnan(total_price) OR total_price < 0)
SELECT 'not_empty' AS check_name, '*' AS column_name, 'error' AS severity, count(*) AS observed,
    count(*) > 0 AS passed
FROM processed_orders
UNION ALL SELECT 'has_column', unnest(['order_id', 'is_satisfied']), 'error', 1, true
UNION ALL SELECT 'non_negative', column_name, 'error', observed, observed = 0 FROM offending
UNION ALL SELECT 'mostly_null', column_name, 'warning', observed::BIGINT,
    2 * observed <= (SELECT count(*) FROM processed_orders)
FROM gaps"""
