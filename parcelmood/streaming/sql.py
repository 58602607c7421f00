"""Reference DuckDB queries over the source tables, used by the tests to verify the streaming results."""

from parcelmood.functions.latency import BUCKET_BOUNDS
from parcelmood.reports.sql import CALLS, cumulative_buckets_sql, histogram_quantile_sql


def _window_ends_sql(time_col: str) -> str:
    """Return SQL for the end times of the twelve sliding windows that contain a timestamp."""
    return f"time_bucket(INTERVAL 5 SECONDS, {time_col}) + to_seconds(unnest(range(5, 65, 5))) AS window_end"


DECODED_MESSAGES = """(
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(coalesce(payload, 'null')) THEN coalesce(payload, 'null')::JSON END AS body
    FROM inference_requests),
fields AS (
    SELECT *, coalesce(json_type(body) IN ('OBJECT', 'NULL'), false) AS is_object,
        if(json_type(body, '$.features[0]') = 'ARRAY',
            json_extract(body, '$.features[*]'), [json_extract(body, '$.features')]) AS matrix
    FROM parsed),
classified AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN coalesce(json_type(body, '$.features'), 'NULL') = 'NULL' THEN 'no_features'
        WHEN list_bool_and([
            json_array_length(line) = 62
                AND len([kind FOR kind IN json_type(line, '$[*]') IF kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) = 62
            FOR line IN matrix]) THEN 'ok'
        ELSE 'bad_shape' END AS outcome
    FROM fields)
SELECT msg_partition, msg_offset, msg_time,
    coalesce(json_extract_string(body, '$.id'), 'unknown') AS request_id, outcome,
    if(outcome = 'ok', 'ok', 'error') AS status,
    CASE WHEN outcome = 'ok' THEN len(matrix)::INT END AS row_count,
    CASE WHEN outcome = 'ok' THEN [line::DOUBLE[]::FLOAT[] FOR line IN matrix] END AS features
FROM classified)"""

DECODE_REQUESTS = f"SELECT * EXCLUDE (msg_time, status) FROM {DECODED_MESSAGES}"

STATUS_COUNTS = f"""
SELECT status, count(*) AS messages, coalesce(sum(row_count), 0)::BIGINT AS feature_rows
FROM {DECODED_MESSAGES} GROUP BY 1"""

STATUS_RATES = f"""
SELECT window_end, status, count(*) AS messages, count(*) / 60 AS messages_per_second
FROM (SELECT {_window_ends_sql("msg_time")}, status FROM {DECODED_MESSAGES}) GROUP BY 1, 2"""

REQUEST_RATES = f"""
SELECT window_end, coalesce(endpoint, 'unknown') AS endpoint,
    coalesce(http_response_code, 0) AS http_response_code,
    count(*) AS requests, count(*) / 60 AS requests_per_second
FROM (SELECT {_window_ends_sql("ts")}, * FROM request_log) GROUP BY 1, 2, 3"""

LATENCY_HISTOGRAM = f"""
WITH buckets AS (
    SELECT generate_subscripts(bounds, 1)::INT AS bucket_no, unnest(bounds) AS upper_bound
    FROM (SELECT list_append({list(BUCKET_BOUNDS)}::DOUBLE[], NULL) AS bounds))
SELECT *,
    (SELECT count(*) FROM {CALLS} WHERE latency_seconds <= coalesce(upper_bound, 'inf')) AS cumulative_count,
    (SELECT count(latency_seconds) FROM {CALLS}) AS total_count,
    (SELECT coalesce(sum(latency_seconds), 0) FROM {CALLS}) AS total_seconds
FROM buckets"""

LATENCY_QUANTILES = f"""
WITH windows AS (
    SELECT window_end, count(*) AS requests, {cumulative_buckets_sql("{0}")} AS buckets
    FROM (SELECT {_window_ends_sql("ts")}, latency_seconds FROM {CALLS} WHERE latency_seconds IS NOT NULL)
    GROUP BY 1)
SELECT window_end, requests,
    {histogram_quantile_sql(0.5)} AS p50, {histogram_quantile_sql(0.95)} AS p95, {histogram_quantile_sql(0.99)} AS p99
FROM windows"""

CALLS_IN_PROGRESS = """
WITH calls AS (
    SELECT coalesce(endpoint, 'unknown') AS endpoint, ts,
        ts + to_microseconds(floor(latency_seconds * 1e6 + 0.5)::BIGINT) AS ended
    FROM request_log WHERE latency_seconds > 0 AND isfinite(latency_seconds))
SELECT reading_time, endpoint, count(*) AS in_progress
FROM (SELECT *, unnest(range(time_bucket(INTERVAL 5 SECONDS, ts), ended, INTERVAL 5 SECONDS)) AS reading_time
    FROM calls)
WHERE reading_time >= ts GROUP BY 1, 2"""
