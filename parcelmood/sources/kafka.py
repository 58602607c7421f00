"""Kafka source for requests and sink for responses. Requires the `spark-sql-kafka` connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_TOPIC = "inference_requests"
RESPONSE_TOPIC = "inference_responses"

_TRIGGER_MESSAGES_PER_CORE = 50_000


def stream_messages(
    spark: SparkSession, servers: str, topic: str = REQUEST_TOPIC
) -> DataFrame:
    """Subscribe to the request topic. A job without a checkpoint starts at the latest offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    options["maxOffsetsPerTrigger"] = str(
        _TRIGGER_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the `inference_requests` schema, with timestamps in UTC."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL 1 MICROSECOND")
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias("msg_time"),
        F.col("value").cast("string").alias("payload"),
    )


def send_responses(
    responses: DataFrame, servers: str, topic: str = RESPONSE_TOPIC
) -> None:
    """Publish responses at least once, keyed by request partition and offset so that consumers can deduplicate."""
    records = responses.select(
        F.concat_ws(":", "msg_partition", "msg_offset").alias("key"),
        F.col("response").alias("value"),
    )
    records.write.format("kafka").options(
        **{"kafka.bootstrap.servers": servers, "topic": topic}
    ).save()
