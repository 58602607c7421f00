"""Decode and validate prediction requests in batch or streaming DataFrames.

A request is a JSON object whose `features` is a non-empty list of numeric rows, or a single such row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelmood.scratch import create_scratch_dir
from parcelmood.sizing import repartition_for_parallelism
from parcelmood.sources.batches import BATCH_ID, BatchTable
from parcelmood.sources.tables import stream_table
from parcelmood.streaming.runner import start_stream

MESSAGE_KEY = ("msg_partition", "msg_offset")
# Number of features the served model expects, for jobs that validate requests without loading it.
SERVED_WIDTH = 62
UNKNOWN_ID = "unknown"
OK = "ok"
ERROR = "error"

DECODED_SCHEMA = (
    "msg_partition int, msg_offset bigint, request_id string, outcome string, row_count int, "
    "features array<array<float>>"
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_NESTED_LIST = r"\[\s*\["


def decode(messages: DataFrame, width: int) -> DataFrame:
    """Add `request_id`, `outcome` and, for valid messages, `row_count` and the `features` matrix.

    `outcome` is `ok`, `malformed` (not a JSON object), `no_features` or `bad_shape`. Invalid payloads never
    fail the job, and a null payload is treated as an empty object.
    """
    payload = F.coalesce("payload", F.lit("null"))
    # Most payloads match the first schema tried and are parsed once; only the rest use the fallback schemas.
    request = F.coalesce(
        F.when(
            payload.rlike(_NESTED_LIST),
            _parse_payload(payload, "array<array<float>>", lambda matrix: matrix),
        ),
        _parse_payload(payload, "array<float>", F.array),
        _parse_payload(
            payload, "string", lambda _: F.lit(None).cast("array<array<float>>")
        ),
    )
    # array_contains acts as a null check: JSON has no NaN, so it returns null if and only if an element is null.
    outcome = F.expr(f"""CASE
            WHEN _request IS NULL THEN 'malformed'
            WHEN NOT _request.has_features THEN 'no_features'
            WHEN size(_request.matrix) > 0
                AND forall(_request.matrix, row -> size(row) = {width})
                AND NOT array_contains(flatten(_request.matrix), float('NaN'))
            THEN '{OK}'
            ELSE 'bad_shape'
        END""")
    return (
        repartition_for_parallelism(messages)
        .withColumn("_request", _evaluate_once(request))
        .withColumn("request_id", F.coalesce("_request.id", F.lit(UNKNOWN_ID)))
        .withColumn("outcome", _evaluate_once(outcome))
        .withColumn(
            "features", F.when(F.col("outcome") == OK, F.col("_request.matrix"))
        )
        .select(
            *messages.columns,
            "request_id",
            "outcome",
            F.array_size("features").alias("row_count"),
            "features",
        )
    )


def status() -> Column:
    """Return a `status` column: `ok` if the decoded message can be scored, otherwise `error`."""
    return F.when(F.col("outcome") == OK, OK).otherwise(ERROR).alias("status")


def start_decoding(
    messages: DataFrame, width: int, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that decodes each message and appends it to the table in `output_dir` exactly once."""
    table = BatchTable(messages.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        decoded = decode(batch_df, width).select(
            *MESSAGE_KEY, "request_id", "outcome", "row_count", "features"
        )
        table.write(decoded, batch_id)

    return start_stream(messages, write_batch, output_dir, interval)


def decode_requests(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    width: int = SERVED_WIDTH,
) -> DataFrame:
    """Decode the available requests and return all messages decoded so far."""
    output_dir = output_dir or create_scratch_dir(spark, "decoded")
    start_decoding(
        stream_table(spark, tables_dir, "inference_requests"), width, output_dir
    ).awaitTermination()
    return BatchTable(spark, output_dir).read(DECODED_SCHEMA).drop(BATCH_ID)


def _parse_payload(
    payload: Column, features_type: str, to_matrix: Callable[[Column], Column]
) -> Column:
    """Parse the payload as an object with features of `features_type`. Return null unless the whole payload matches.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the payload is wrapped in
    an array and followed by a sentinel containing its hash. The sentinel is parsed as the second element only
    if there is no trailing content.
    """
    payload_hash = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit('{"parts":['), payload, F.lit(',{"id":"'), payload_hash, F.lit('"}]}')
    )
    schema = f"parts array<struct<id string, features {features_type}>>, damage string"

    def unwrap(envelope: Column) -> Column:
        request = F.get(envelope.parts, 0)
        sentinel = F.get(envelope.parts, 1)
        fields = F.struct(
            request.id.alias("id"),
            request.features.isNotNull().alias("has_features"),
            to_matrix(request.features).alias("matrix"),
        )
        return F.when(envelope.damage.isNull() & (sentinel.id == payload_hash), fields)

    return F.transform(F.array(F.from_json(wrapped, schema, _STRICT_JSON)), unwrap)[0]


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode_outer(F.array(expr))
