"""What the reports compute, restated in plain DuckDB SQL over the tables. The tests compare the two."""

from __future__ import annotations

from parcelmood.functions.latency import BUCKET_BOUNDS
from parcelmood.functions.stopwords import ENGLISH, PORTUGUESE_SHORT
from parcelmood.plans.sql import (
    ITEMS,
    LABELLED_ORDERS,
    NOT_SPACE,
    ORDER_DISTANCE,
    PAYMENT_ROLLUP,
    PRODUCTS,
    RESPONSE_HOURS,
    SATISFIED,
    TIMED_ORDERS,
    format_each,
    review_terms_sql,
    tfidf_ctes_sql,
    token_count_sql,
    nan_to_null_sql,
    word_list_sql,
)
from parcelmood.reports.service import SUMMARY_PERCENTILES
from parcelmood.reports.transactions import COMPARED_MEASURES, CORRELATED_COLUMNS
from parcelmood.sources.schemas import RAW_SCHEMAS

CALLS = nan_to_null_sql("request_log", "latency_seconds")

_STOP_WORDS = ENGLISH | PORTUGUESE_SHORT
_REVIEWS = f"({review_terms_sql(_STOP_WORDS)})"
_TOKEN_COUNT = token_count_sql("raw_text", PORTUGUESE_SHORT)


def _round_sql(value: str, decimals: int) -> str:
    return f"round_even(({value})::DOUBLE * {10**decimals}, 0) / {10**decimals}"


def _histogram(values: str, bins: int) -> str:
    return f"""
    WITH v AS (SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi FROM ({values}) t(x)),
    counts AS (
        SELECT if(lo = hi, {bins // 2}, least({bins} * (x - lo) // (hi - lo), {bins - 1})) AS bin_no,
            count(*) AS n
        FROM v GROUP BY 1),
    edges AS (
        SELECT unnest(range({bins}))::INT AS bin_no, if(lo = hi, lo - 0.5, lo)::DOUBLE AS lowest,
            greatest(hi - lo, 1) AS span
        FROM (SELECT DISTINCT lo, hi FROM v))
    SELECT bin_no, lowest + bin_no * span / {bins} AS bin_start,
        lowest + (bin_no + 1) * span / {bins} AS bin_end, coalesce(n, 0) AS row_count
    FROM edges LEFT JOIN counts USING (bin_no)"""


def _box_stats_sql(values: str) -> str:
    return f"""
    WITH v AS MATERIALIZED (
        SELECT is_satisfied, x::DOUBLE AS x FROM ({values}) t(is_satisfied, x) WHERE x IS NOT NULL),
    boxes AS (
        SELECT is_satisfied, count(*) AS n,
            quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
        FROM v GROUP BY 1)
    SELECT boxes.*, min(x) AS whisker_low, max(x) AS whisker_high
    FROM boxes JOIN v USING (is_satisfied)
    WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    GROUP BY ALL"""


def _section_counts_sql(**sections: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS section, count(*) AS row_count FROM ({sql})"
        for name, sql in sections.items()
    )


def cumulative_buckets_sql(template: str) -> str:
    """A list of the counts at or below each latency bound; `template` wraps each count."""
    counts = (
        f"count(*) FILTER (latency_seconds <= '{bound}'::DOUBLE)"
        for bound in (*BUCKET_BOUNDS, "inf")
    )
    return f"[{format_each(template, counts)}]"


def histogram_quantile_sql(fraction: float) -> str:
    """The quantile in seconds that the list `buckets` implies."""
    rank = f"{fraction}::DOUBLE * buckets[-1]"
    at = f"list_position([n >= {rank} FOR n IN buckets], true)"
    bounds = f"{[0.0, *BUCKET_BOUNDS]}::DOUBLE[]"
    below = f"list_prepend(0, buckets)[{at}]"
    progress = f"({rank} - {below}) / (buckets[{at}] - {below})"
    within = (
        f"({bounds})[{at}] + (({bounds})[{at} + 1] - ({bounds})[{at}]) * {progress}"
    )
    return f"CASE WHEN buckets[-1] > 0 THEN coalesce({within}, {BUCKET_BOUNDS[-1]}) END"


_MISSING_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        {len(schema)} AS column_count,
        count(*) FILTER ({field.name} IS NULL OR typeof({field.name}) = 'DOUBLE' AND {field.name}::TEXT = 'nan')
            AS missing
    FROM {table}"""
    for table, schema in RAW_SCHEMAS.items()
    for field in schema
)

NULL_PROFILE = f"""
SELECT *, missing / nullif(row_count, 0) AS missing_share,
    (sum(missing) OVER (PARTITION BY table_name))::BIGINT AS table_missing,
    (row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name))::INT AS rank_no
FROM ({_MISSING_PER_COLUMN})"""

DESCRIBE_ITEMS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM {ITEMS})"""
    for name in ("order_item_id", "price", "freight_value")
)

DELIVERY_HISTOGRAM = _histogram(
    f"""SELECT delivery_days FROM order_items JOIN {TIMED_ORDERS} USING (order_id)
    WHERE delivery_days BETWEEN 0 AND 199""",
    40,
)

CORRELATION_MATRIX = f"""
WITH sold AS MATERIALIZED (SELECT * FROM {ITEMS} LEFT JOIN {PRODUCTS} USING (product_id))
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM sold WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in CORRELATED_COLUMNS
    for b in CORRELATED_COLUMNS
)

VALUE_COUNTS = f"""
WITH seen (column_name, level) AS (
    SELECT 'order_status', order_status FROM shop_orders
    UNION ALL SELECT 'payment_type', payment_type FROM order_payments
    UNION ALL SELECT 'review_score', review_score::TEXT FROM order_reviews
    UNION ALL SELECT 'is_satisfied', {SATISFIED}::TEXT FROM order_reviews)
SELECT column_name, level, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM seen WHERE level IS NOT NULL GROUP BY 1, 2"""

TOP_STATES = """
WITH seen (ranking, state) AS (
    SELECT 'customers', customer_state FROM shop_customers
    UNION ALL SELECT 'points', geolocation_state FROM geolocation
    UNION ALL SELECT 'reviewed_orders', customer_state
    FROM order_reviews JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id))
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, state))::INT AS rank_no,
    state, count(*) AS row_count
FROM seen WHERE state IS NOT NULL GROUP BY ranking, state
QUALIFY rank_no <= if(ranking = 'reviewed_orders', 10, 15)"""

CLASS_MEDIANS = f"""
SELECT is_satisfied, count(*) AS reviews, {format_each(_round_sql("median({0})", 2) + " AS {0}", COMPARED_MEASURES)}
FROM ({LABELLED_ORDERS}) GROUP BY 1"""

SATISFACTION_BY_LATENESS = f"""
SELECT is_late_delivery, count(*) AS reviews, sum(is_satisfied)::BIGINT AS satisfied,
    {_round_sql("sum(is_satisfied) / count(*)", 3)} AS satisfaction_rate
FROM ({LABELLED_ORDERS}) GROUP BY 1"""

DELAY_BOX_STATS = _box_stats_sql(
    f"SELECT is_satisfied, delivery_delay_days FROM ({LABELLED_ORDERS})"
)

PRICE_BIN_SUMMARY = f"""
SELECT CASE WHEN price <= 50 THEN 'low' WHEN price <= 150 THEN 'medium' WHEN price <= 500 THEN 'high'
        ELSE 'premium' END AS price_bin,
    count(*) AS item_rows, sum({SATISFIED})::BIGINT AS satisfied,
    {_round_sql(f"sum({SATISFIED}) / count(*)", 3)} AS satisfaction_rate
FROM {ITEMS} JOIN order_reviews USING (order_id) WHERE price > 0 GROUP BY 1"""

PAYMENT_SUMMARY = f"""
SELECT payment_type, (row_number() OVER (ORDER BY count(*) DESC, payment_type))::INT AS rank_no,
    count(*) AS order_rows, {_round_sql(f"sum({SATISFIED}) / count(*)", 3)} AS satisfaction_rate,
    {_round_sql("median(total_payment_value)", 3)} AS median_value,
    {_round_sql("median(max_installments)", 3)} AS median_installments
FROM ({PAYMENT_ROLLUP}) JOIN order_reviews USING (order_id) WHERE payment_type IS NOT NULL GROUP BY 1"""

TRANSACTIONS_REPORT = _section_counts_sql(
    null_profile=NULL_PROFILE,
    describe_items=DESCRIBE_ITEMS,
    delivery_histogram=DELIVERY_HISTOGRAM,
    correlation_matrix=CORRELATION_MATRIX,
    value_counts=VALUE_COUNTS,
    top_states=TOP_STATES,
    class_medians=CLASS_MEDIANS,
    satisfaction_by_lateness=SATISFACTION_BY_LATENESS,
    delay_box_stats=DELAY_BOX_STATS,
    price_bin_summary=PRICE_BIN_SUMMARY,
    payment_summary=PAYMENT_SUMMARY,
)

MESSAGE_LENGTH_HISTOGRAM = _histogram(
    "SELECT length(review_comment_message) FROM order_reviews WHERE review_comment_message <> ''",
    50,
)

REVIEW_TEXT_SUMMARY = f"""
SELECT is_satisfied, count(*) AS reviews,
    {_round_sql("count(nullif(review_comment_title, '')) / count(*)", 2)} AS has_title_rate,
    {_round_sql("count(nullif(review_comment_message, '')) / count(*)", 2)} AS has_message_rate,
    {_round_sql("median(token_count)", 2)} AS median_token_count,
    {_round_sql("median(response_hours)", 2)} AS median_response_hours
FROM (SELECT *, {_TOKEN_COUNT} AS token_count, {RESPONSE_HOURS} AS response_hours FROM {_REVIEWS})
GROUP BY 1"""

TEXT_PRESENCE_SHARES = """
WITH flags AS (
    SELECT unnest([if(review_score >= 4, 'satisfied', 'unsatisfied'), 'all']) AS review_group,
        coalesce(review_comment_title, '') <> '' AS has_title,
        coalesce(review_comment_message, '') <> '' AS has_message,
        NOT has_message AS empty_message
    FROM order_reviews)
SELECT review_group, feature, count(*) FILTER (holds) AS reviews, avg(holds::INT) AS share
FROM (UNPIVOT flags ON has_title, has_message, empty_message INTO NAME feature VALUE holds)
GROUP BY 1, 2"""

TOKEN_COUNT_BOX_STATS = _box_stats_sql(
    f"SELECT * FROM (SELECT is_satisfied, {_TOKEN_COUNT} AS n FROM {_REVIEWS}) WHERE n > 0"
)

DISTANCE_BOX_STATS = _box_stats_sql(
    f"SELECT {SATISFIED}, avg_seller_distance_km FROM order_reviews JOIN ({ORDER_DISTANCE}) USING (order_id)"
)

VOCABULARY_SWEEP = f"""
WITH {tfidf_ctes_sql(_STOP_WORDS)},
frequencies AS (SELECT term, count(*) AS doc_count FROM counts GROUP BY term),
sweep AS (
    SELECT min_df, (SELECT count(*) FROM frequencies WHERE doc_count >= min_df) AS eligible_terms
    FROM unnest([2, 5, 10, 20]) t(min_df))
SELECT *, least(eligible_terms, 2048) AS vocabulary_size FROM sweep"""

TFIDF_NORM_SUMMARY = f"""
WITH {tfidf_ctes_sql(_STOP_WORDS)},
norms AS (SELECT doc, sqrt(sum(raw_weight * raw_weight)) AS raw_norm FROM weights GROUP BY doc)
SELECT is_satisfied, count(*) AS reviews, avg((raw_norm IS NULL)::INT) AS zero_norm_share,
    median((raw_norm IS NOT NULL)::DOUBLE) AS median_norm, avg(coalesce(raw_norm, 0)) AS mean_raw_norm
FROM documents LEFT JOIN norms USING (doc) GROUP BY 1"""

_TOKENS = f"""
tokens (text_form, token) AS (
    SELECT 'raw', unnest(regexp_extract_all(raw_text, '{NOT_SPACE}+')) FROM {_REVIEWS}
    UNION ALL SELECT 'folded', unnest(regexp_extract_all(full_text, '{NOT_SPACE}+')) FROM {_REVIEWS})"""

TOP_TOKENS = f"""
WITH {_TOKENS}
SELECT text_form, (row_number() OVER (PARTITION BY text_form ORDER BY count(*) DESC, token))::INT AS rank_no,
    token, count(*) AS occurrences
FROM tokens GROUP BY text_form, token QUALIFY rank_no <= 20"""

STOPWORD_HITS = f"""
WITH {_TOKENS}
SELECT text_form, count(token) AS tokens, count(*) FILTER (token IN ({word_list_sql(PORTUGUESE_SHORT)})) AS hits
FROM unnest(['raw', 'folded']) forms(text_form) LEFT JOIN tokens USING (text_form) GROUP BY 1"""

REVIEWS_REPORT = _section_counts_sql(
    message_length_histogram=MESSAGE_LENGTH_HISTOGRAM,
    geolocation_sample="SELECT * FROM geolocation LIMIT 8000",
    review_text_summary=REVIEW_TEXT_SUMMARY,
    text_presence_shares=TEXT_PRESENCE_SHARES,
    token_count_box_stats=TOKEN_COUNT_BOX_STATS,
    distance_box_stats=DISTANCE_BOX_STATS,
    vocabulary_sweep=VOCABULARY_SWEEP,
    tfidf_norm_summary=TFIDF_NORM_SUMMARY,
    top_tokens=TOP_TOKENS,
    stopword_hits=STOPWORD_HITS,
)

LOAD_TEST_SUMMARY = f"""
WITH calls AS (SELECT *, coalesce(endpoint, 'unknown') AS called, latency_seconds * 1000 AS ms FROM {CALLS}),
span AS (SELECT nullif(date_diff('microsecond', min(ts), max(ts)), 0) / 1e6 FROM request_log)
SELECT grouping(called) = 1 AS is_total, coalesce(called, 'Aggregated') AS endpoint,
    count(*) AS requests, count(*) FILTER (status = 'error') AS failures,
    requests / (FROM span) AS requests_per_second, failures / (FROM span) AS failures_per_second,
    avg(content_size) AS mean_content_size, avg(ms) AS mean_ms, min(ms) AS min_ms, max(ms) AS max_ms,
    {", ".join(f"quantile_cont(ms, {q}) AS {name}" for name, q in SUMMARY_PERCENTILES.items())}
FROM calls GROUP BY ROLLUP (called)"""

LOAD_TEST_HISTORY = f"""
WITH history AS (
    SELECT second_start,
        sum(count(*)) OVER recent / 10 AS requests_per_second,
        sum(count(*) FILTER (status = 'error')) OVER recent / 10 AS failures_per_second,
        (sum(count(*)) OVER so_far)::BIGINT AS total_requests,
        (sum(count(*) FILTER (status = 'error')) OVER so_far)::BIGINT AS total_failures,
        sum(sum(content_size)) OVER so_far / sum(count(content_size)) OVER so_far AS mean_content_size,
        1000 * sum(sum(latency_seconds)) OVER so_far / sum(count(latency_seconds)) OVER so_far AS mean_ms,
        1000 * min(min(latency_seconds)) OVER so_far AS min_ms,
        1000 * max(max(latency_seconds)) OVER so_far AS max_ms,
        {cumulative_buckets_sql("sum({0}) OVER so_far")} AS buckets
    FROM (SELECT *, date_trunc('second', ts) AS second_start FROM {CALLS})
    GROUP BY second_start
    WINDOW so_far AS (ORDER BY second_start),
        recent AS (ORDER BY second_start RANGE BETWEEN INTERVAL 9 SECONDS PRECEDING AND CURRENT ROW))
SELECT * EXCLUDE (buckets), 1000 * {histogram_quantile_sql(0.5)} AS p50_ms, 1000 * {histogram_quantile_sql(0.95)} AS p95_ms,
    1000 * {histogram_quantile_sql(0.99)} AS p99_ms
FROM history"""
