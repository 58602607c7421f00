"""Batch and streaming scoring of prediction requests."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelmood.ml.experiments import train_for_serving
from parcelmood.ml.jobs import BASELINE
from parcelmood.ml.model import PROBABILITY, SatisfactionModel, Scorer
from parcelmood.ml.preparation import load_unsplit_orders
from parcelmood.ml.runs import RunStore
from parcelmood.parallel import run_jobs
from parcelmood.scratch import cached, create_scratch_dir
from parcelmood.sources.batches import BATCH_ID, BatchTable
from parcelmood.sources.tables import stream_table, table_path
from parcelmood.streaming.requests import ERROR, MESSAGE_KEY, OK, decode, status
from parcelmood.streaming.runner import start_stream

_KEY_SCHEMA = "msg_partition int, msg_offset bigint"
_TIMING_SCHEMA = (
    f"{_KEY_SCHEMA}, status string, ts timestamp_ntz, latency_seconds double"
)


def score_messages(messages: DataFrame, model: Scorer) -> DataFrame:
    """Return one row per feature row of each valid message, with `row_no` and `probability`. Needs no shuffle."""
    return _score_rows(decode(messages, model.width), model)


def encode_responses(scored_rows: DataFrame) -> DataFrame:
    """Build one JSON `response` per message, with the request id and its probabilities in row order.

    Rows are grouped by message partition and offset because request ids are not unique. Each group contains
    the rows of a single message.
    """
    probabilities = F.sort_array(F.collect_list(F.struct("row_no", PROBABILITY)))[
        PROBABILITY
    ]
    response = F.to_json(
        F.struct(F.col("request_id").alias("id"), probabilities.alias("prediction"))
    )
    return (
        scored_rows.groupBy(*MESSAGE_KEY, "request_id")
        .agg(response.alias("response"))
        .drop("request_id")
    )


class ScoringOutputs:
    """The tables that the scoring stream appends to: responses, failures, counts by status and timings.

    Timings are stored as a `request_log` table, so any latency monitor can read `root` like a service's logs.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.responses = BatchTable(spark, f"{root}/responses")
        self.failures = BatchTable(spark, f"{root}/failures")
        self.counts = BatchTable(spark, f"{root}/counts")
        self.timings = BatchTable(spark, table_path(root, "request_log"))

    def read_answers(self) -> DataFrame:
        """Return the scored messages, with `request_id` and `prediction` parsed from their responses."""
        response = F.from_json("response", "id string, prediction array<float>")
        return (
            self.responses.read(f"{_KEY_SCHEMA}, response string")
            .select(*MESSAGE_KEY, F.inline(F.array(response)))
            .withColumnRenamed("id", "request_id")
        )

    def read_failures(self) -> DataFrame:
        """Return the messages that could not be scored, with their failure reason and payload."""
        return self.failures.read(
            f"{_KEY_SCHEMA}, request_id string, outcome string, payload string"
        )

    def read_messages(self) -> DataFrame:
        """Return every processed message with its `status` and, if it was scored, its `prediction`."""
        scored = self.read_answers().select(
            *MESSAGE_KEY, "request_id", F.lit(OK).alias("status"), "prediction"
        )
        failed = self.read_failures().select(
            *MESSAGE_KEY, "request_id", F.lit(ERROR).alias("status")
        )
        return scored.unionByName(failed, allowMissingColumns=True)

    def read_timings(self, batch_ids: list[str] | None = None) -> DataFrame:
        """Return each message's `status`, `latency_seconds` and UTC completion time `ts`."""
        return self.timings.read(_TIMING_SCHEMA, batch_ids).drop(BATCH_ID)

    def read_counts(self) -> DataFrame:
        batch_counts = self.counts.read("status string, messages bigint")
        return batch_counts.groupBy("status").agg(F.sum("messages").alias("messages"))


def start_scoring(
    messages: DataFrame,
    model: Scorer,
    outputs: ScoringOutputs,
    interval: str | None = None,
    forward: Callable[[DataFrame], None] | None = None,
    on_timed: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Score a stream's valid messages and route the rest to the failures table, exactly once across restarts.

    `forward` receives each batch of stored responses for at-least-once delivery downstream, for example to Kafka.
    All messages in a micro-batch share one latency, measured from its start until its responses are delivered.
    `on_timed` receives the stored timings and their batch id, and must be idempotent.
    """

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        start_time = time.perf_counter()
        is_invalid = F.col("outcome") != OK
        decoded = decode(batch_df, model.width).withColumn(
            "payload", F.when(is_invalid, F.col("payload"))
        )
        with cached(decoded):
            failures = decoded.filter(is_invalid).select(
                *MESSAGE_KEY, "request_id", "outcome", "payload"
            )
            counts = decoded.groupBy(status()).agg(F.count("*").alias("messages"))
            responses, *_ = run_jobs(
                batch_df.sparkSession,
                lambda: outputs.responses.write(
                    encode_responses(_score_rows(decoded, model)), batch_id
                ),
                lambda: outputs.failures.write(failures, batch_id),
                lambda: outputs.counts.write(counts, batch_id),
            )
            if forward is not None:
                forward(responses)
            # Keep the original timings when a batch is replayed, since a monitor may have already read them.
            if not outputs.timings.has(batch_id):
                outputs.timings.write(
                    _build_timing_rows(decoded, time.perf_counter() - start_time),
                    batch_id,
                )
        if on_timed is not None:
            on_timed(outputs.read_timings([batch_id]), batch_id)

    return start_stream(messages, score_batch, outputs.root, interval)


def load_or_pin_model(
    spark: SparkSession, output_dir: str, model_factory: Callable[[], SatisfactionModel]
) -> SatisfactionModel:
    """Load the stream's model from `output_dir`, saving it there on the first run so that restarts reuse it."""
    path = f"{output_dir}/model"
    if not SatisfactionModel.is_saved(spark, path):
        model_factory().save(spark, path)
    return SatisfactionModel.load(spark, path)


def train_and_serve_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the baseline on all labelled rows, score the requests with the saved model, and return the scores."""
    output_dir = output_dir or create_scratch_dir(spark, "serving")

    def train() -> SatisfactionModel:
        return train_for_serving(
            load_unsplit_orders(spark, tables_dir),
            BASELINE,
            RunStore(spark, f"{output_dir}/runs"),
        )[1]

    outputs = ScoringOutputs(spark, output_dir)
    requests = stream_table(spark, tables_dir, "inference_requests")
    start_scoring(
        requests, load_or_pin_model(spark, output_dir, train), outputs
    ).awaitTermination()
    return outputs.read_answers().select(
        *MESSAGE_KEY, F.posexplode("prediction").alias("row_no", PROBABILITY)
    )


def _score_rows(decoded: DataFrame, model: Scorer) -> DataFrame:
    feature_rows = decoded.select(
        *MESSAGE_KEY,
        "request_id",
        F.posexplode("features").alias("row_no", "feature_row"),
    )
    scored = model.with_probability(feature_rows, "feature_row")
    return scored.select(
        *MESSAGE_KEY, "request_id", "row_no", F.col(PROBABILITY).cast("float")
    )


def _build_timing_rows(decoded: DataFrame, seconds: float) -> DataFrame:
    now = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
    return decoded.select(
        *MESSAGE_KEY, status(), now.alias("ts"), F.lit(seconds).alias("latency_seconds")
    )
