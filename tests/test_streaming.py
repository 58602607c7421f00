import json
import math
import os
import time
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from parcelmood.ml.model import LinearClassifier
from parcelmood.operators.frames import create_local_frame
from parcelmood.parallel import map_jobs
from parcelmood.sources import tables as table_sources
from parcelmood.sources.batches import format_batch_id
from parcelmood.sources.tables import read_table, stream_table
from parcelmood.streaming import monitoring, requests, scoring, sql, state, windows
from parcelmood.streaming.consumer import InstrumentedConsumer
from tests import brute_force, made_up
from tests.comparison import (
    assert_all_match_sql,
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)
from tests.made_up import timestamp_at, make_request_payload

EXPECTED_SQL = {
    requests.decode_requests: sql.DECODE_REQUESTS,
    monitoring.status_counts_stream: sql.STATUS_COUNTS,
    monitoring.status_rate_stream: sql.STATUS_RATES,
    monitoring.request_rate_stream: sql.REQUEST_RATES,
    monitoring.latency_histogram_stream: sql.LATENCY_HISTOGRAM,
    monitoring.latency_quantiles_stream: sql.LATENCY_QUANTILES,
    monitoring.requests_in_progress_stream: sql.CALLS_IN_PROGRESS,
}

LOG_SCHEMA = "ts timestamp_ntz, endpoint string, latency_seconds double"

# Synthetic payloads for a two-feature model. Most are deliberately invalid.
PAYLOADS = {
    '{"id": "a", "features": [[1, 2.5], [-0, 1e2]]}': ("a", "ok", [[1, 2.5], [0, 100]]),
    '\n{"meta": {"id": [[0]]}, "features": [1, 2], "id": 7} ': ("7", "ok", [[1, 2]]),
    '{"id": "\\u00fa\\"", "features": [ \n[1, 2]]}': ('ú"', "ok", [[1, 2]]),
    '{"id": null, "features": [1, 2]}': ("unknown", "ok", [[1, 2]]),
    **dict.fromkeys([None, "null", "{}"], ("unknown", "no_features", None)),
    '{"id": "a", "features": null}': ("a", "no_features", None),
    **{
        f'{{"features": {features}, "id": "a"}}': ("a", "bad_shape", None)
        for features in (
            *(
                "[]",
                "[[]]",
                "[1]",
                "[[1, 2], [3]]",
                "[[1, null]]",
                "[null, 2]",
                "[[1, 2], null]",
                "[[1, 2], 3]",
            ),
            *(
                '[["1", 2]]',
                '["NaN", 2]',
                "[true, 2]",
                "[[[1, 2]]]",
                '"[1, 2]"',
                '""',
                "5",
                '{"a": 1}',
            ),
        )
    },
    **dict.fromkeys(
        [
            *(
                "",
                " ",
                "ping",
                "5",
                '""',
                "[]",
                "[[1, 2]]",
                '[{"features": [1, 2]}]',
                '{"id": "a", "features": [[1,',
            ),
            *(
                '{"features": [1, 2]} x',
                '{"features": [1, 2]}}',
                '{"features": [1, 2]},{}',
                '{"features": [1, 2]}]}',
            ),
            *(
                "{'features': [1, 2]}",
                '{"features": [NaN, 2]}',
                '{"features": [1, 2,]}',
                '{"features": [01, 2]}',
            ),
        ],
        ("unknown", "malformed", None),
    ),
}


def stop(*_):
    raise InterruptedError("a stop made up for the test")


def backdate_file(path, days):
    os.utime(path, (time.time() - days * 86400,) * 2)


def test_decode_returns_expected_outcome_for_each_payload(spark):
    decoded = requests.decode(
        create_local_frame(spark, zip(PAYLOADS), "payload string"), width=2
    ).collect()
    assert {
        row.payload: (row.request_id, row.outcome, row.features) for row in decoded
    } == PAYLOADS


def test_streams_match_reference_sql(spark, small_tables):
    assert_all_match_sql(spark, EXPECTED_SQL, small_tables)


def test_streams_handle_empty_input(spark, empty_tables):
    assert_all_match_sql(spark, EXPECTED_SQL, empty_tables)


def test_streams_resume_and_process_late_rows_from_backdated_files(spark, tmp_path):
    table_dir = tmp_path / "tables"
    for part in (0, 1):
        for name in ("inference_requests", "request_log"):
            made_up.write_rows(
                table_dir / f"{name}.parquet/{part}.parquet",
                name,
                made_up.EDGE_CASE_ROWS[name][part::2],
            )
            backdate_file(table_dir / f"{name}.parquet/{part}.parquet", days=365 * part)
        results = map_jobs(
            spark,
            lambda job: job(spark, str(table_dir), f"{tmp_path}/{job.__name__}"),
            EXPECTED_SQL,
        )
    for result_df, expected_sql in zip(results, EXPECTED_SQL.values()):
        assert_matches_sql(result_df, expected_sql, str(table_dir))


def test_windowed_report_supports_batch_input(spark, odd_tables):
    report_df = monitoring.latency_report().compute(
        read_table(spark, odd_tables, "request_log")
    )
    assert_matches_sql(report_df, sql.LATENCY_QUANTILES, odd_tables)


@pytest.mark.parametrize("step", [state, windows], ids=["counts", "windows"])
def test_window_counts_are_idempotent_on_micro_batch_replay(
    spark, tmp_path, monkeypatch, step
):
    table_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    original_replace = state.replace_partitions
    for part in (0, 1):
        path = tmp_path / f"request_log.parquet/{part}.parquet"
        made_up.write_rows(path, "request_log", made_up.EDGE_CASE_ROWS["request_log"])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                step, "replace_partitions", lambda *args: stop(original_replace(*args))
            )
            monitoring.request_rate_stream(spark, table_dir, output_dir)
        assert_matches_sql(
            monitoring.request_rate_stream(spark, table_dir, output_dir),
            sql.REQUEST_RATES,
            table_dir,
        )


def test_file_count_is_stable_after_second_micro_batch_in_same_hour(spark, tmp_path):
    report = monitoring.rate_report("ts", {}, "calls")
    df = create_local_frame(spark, [(timestamp_at(600),)], "ts timestamp_ntz")
    file_counts = []
    for batch_number in range(6):
        report.publish(df, format_batch_id("stream", batch_number), str(tmp_path))
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert set(file_counts[1:]) == {file_counts[1]}
    assert [row.calls for row in report.read(spark, str(tmp_path)).collect()] == [
        6
    ] * 12


def test_calls_in_progress_includes_start_and_excludes_end(spark):
    calls = [
        (0, 5.0),
        (0, 5.0000005),
        (0.000001, 4.999999),
        (4, 11.5),
        (0, 0.0),
        (0, -1.0),
        (0, math.inf),
        (0, None),
    ]
    log_df = create_local_frame(
        spark,
        [(timestamp_at(start), None, latency) for start, latency in calls],
        LOG_SCHEMA,
    )
    expected = [
        (timestamp_at(second), "unknown", count)
        for second, count in [(0, 2), (5, 2), (10, 1), (15, 1)]
    ]
    assert_same_rows(monitoring.calls_in_progress(log_df).collect(), expected)


def test_percentiles_are_published_only_for_changed_endpoints(spark, tmp_path):
    for part, endpoints in enumerate([["/a", "/b"], ["/b"]]):
        rows = [
            (0, timestamp_at(0), endpoint, 200, "ok", 1.0 + part)
            for endpoint in endpoints
        ]
        made_up.write_rows(
            tmp_path / f"request_log.parquet/{part}.parquet", "request_log", rows
        )
        result_df = monitoring.latency_percentiles_approx(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_same_rows(
        result_df.select("endpoint", "n", "max_seconds").collect(),
        [("/a", 1, 1.0), ("/b", 2, 2.0)],
    )
    assert len(list(tmp_path.glob("out/percentiles/*/*/*.parquet"))) == 3


def test_consumer_records_latency_once_per_message_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_sources, "_TRIGGER_BYTES_PER_CORE", 1)
    input_rows = made_up.EDGE_CASE_ROWS["inference_requests"]
    for part in (0, 1):
        path = tmp_path / f"inference_requests.parquet/{part}.parquet"
        made_up.write_rows(path, "inference_requests", input_rows[part::2])
    messages_df = stream_table(spark, str(tmp_path), "inference_requests")
    model = LinearClassifier([0.0] * 62, 0.0)
    consumer = InstrumentedConsumer(spark, f"{tmp_path}/out")
    started_at = datetime.now(UTC).replace(tzinfo=None)
    with pytest.raises(StreamingQueryException):
        scoring.start_scoring(
            messages_df,
            model,
            consumer.outputs,
            on_timed=lambda *args: stop(consumer.publish(*args)),
        ).awaitTermination()
    consumer.start(messages_df, model).awaitTermination()

    rows = consumer.read_latencies().collect()
    assert len(consumer.outputs.timings.batch_ids()) == 2
    processed_messages = (
        consumer.outputs.read_messages()
        .select("msg_partition", "msg_offset", "status")
        .collect()
    )
    assert len(processed_messages) == len(input_rows)
    assert_same_rows([row[:3] for row in rows], processed_messages)
    for row in rows:
        assert (
            0
            < row.latency_seconds
            < (row.handled_at - started_at).total_seconds()
            < 600
        )
        assert 0 < (row.window_end - row.handled_at).total_seconds() <= 5
        assert row.requests == sum(
            0 < (row.window_end - other.handled_at).total_seconds() <= 60
            for other in rows
        )
    for monitoring_job, published_df in [
        (monitoring.latency_quantiles_stream, consumer.read_quantiles()),
        (monitoring.latency_histogram_stream, consumer.read_histogram()),
    ]:
        assert_same_rows(
            monitoring_job(spark, consumer.outputs.root).collect(),
            published_df.collect(),
        )


def test_approximate_percentiles_stay_accurate_across_restarts(spark, tmp_path):
    latencies = np.sort(np.random.default_rng(2).lognormal(size=60_000))
    for part, chunk in enumerate(np.array_split(latencies[::-1], 2)):
        rows = [
            (0, timestamp_at(0), None, 200, "ok", latency)
            for latency in [*chunk, made_up.NAN]
        ]
        made_up.write_rows(
            tmp_path / f"request_log.parquet/{part}.parquet", "request_log", rows
        )
        (row,) = monitoring.latency_percentiles_approx(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    assert (row.endpoint, row.n, row.max_seconds) == (
        "unknown",
        len(latencies),
        latencies[-1],
    )
    ranks = np.searchsorted(latencies, [row.p50, row.p95, row.p99]) / len(latencies)
    np.testing.assert_allclose(ranks, [0.5, 0.95, 0.99], atol=0.001)


def test_scoring_responds_exactly_once_per_message_after_failure(spark, tmp_path):
    model = LinearClassifier([1.0, 0.0], 0.0)
    outputs = scoring.ScoringOutputs(spark, f"{tmp_path}/out")
    payloads = [
        make_request_payload([[math.log(3), 9], [0, 9]], id="same"),
        "ping",
        make_request_payload([0, 9], id="same"),
    ]
    for offset, payload in enumerate(payloads):
        path = tmp_path / f"inference_requests.parquet/{offset}.parquet"
        made_up.write_rows(
            path, "inference_requests", [(offset, 0, timestamp_at(0), payload)]
        )
    messages_df = stream_table(
        spark, str(tmp_path), "inference_requests", files_per_batch=2
    )
    with pytest.raises(StreamingQueryException):
        scoring.start_scoring(
            messages_df, model, outputs, forward=stop
        ).awaitTermination()
    scoring.start_scoring(messages_df, model, outputs).awaitTermination()

    expected = [
        (0, 0, "same", "ok", [0.75, 0.5]),
        (0, 1, "unknown", "error", None),
        (0, 2, "same", "ok", [0.5]),
    ]
    assert_same_rows(outputs.read_messages().collect(), expected, tolerance=1e-6)
    assert dict(outputs.read_counts().collect()) == {"ok": 2, "error": 1}
    assert outputs.read_failures().select("outcome", "payload").collect() == [
        ("malformed", "ping")
    ]
    last_row = outputs.responses.read().where("msg_offset = 2").first()
    assert json.loads(last_row.response) == {"id": "same", "prediction": [0.5]}


def test_trained_model_is_served_and_reused_across_restarts(
    spark, tiny_tables, tmp_path, monkeypatch
):
    predictions = sorted(
        scoring.train_and_serve_stream(spark, tiny_tables, str(tmp_path)).collect()
    )
    features, labels = brute_force.load_labelled_features(tiny_tables)
    beta = brute_force.fit_logistic_regression(
        brute_force.standardize(features, features), labels
    )
    with create_duckdb_connection(tiny_tables) as connection:
        matrices = connection.sql(
            f"SELECT features FROM {sql.DECODED_MESSAGES} ORDER BY msg_partition, msg_offset"
        )
        inputs = pd.DataFrame(
            [row for (rows,) in matrices.fetchall() for row in rows or ()],
            columns=features.columns,
        )
    expected = brute_force.predict_probabilities(
        brute_force.standardize(inputs, features), beta
    )
    np.testing.assert_allclose(
        [row.probability for row in predictions], expected, atol=1e-4
    )

    monkeypatch.setattr(scoring, "train_for_serving", stop)
    assert (
        sorted(
            scoring.train_and_serve_stream(spark, tiny_tables, str(tmp_path)).collect()
        )
        == predictions
    )
