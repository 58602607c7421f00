"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from parcelmood.ml.experiments import GRID, Experiment, run_experiment, run_grid
from parcelmood.ml.families import FAMILIES
from parcelmood.ml.model import Scorer, score_table
from parcelmood.ml.preparation import FeatureRows, prepare_features
from parcelmood.ml.raw_scoring import score_raw_tables, train_on_history
from parcelmood.ml.runs import METRIC_COLUMNS, RunStore
from parcelmood.operators.quality import QualityError, enforce_checks
from parcelmood.plans.daily import run_daily_build
from parcelmood.plans.gates import check_dataset
from parcelmood.plans.increments import (
    SAMPLE_ROWS,
    SAMPLE_SEED,
    deliver_sample,
    load_inbox,
)
from parcelmood.plans.reviews import StopLists
from parcelmood.reports.reviews import reviews_report
from parcelmood.reports.service import load_test_history, load_test_summary
from parcelmood.reports.transactions import transactions_report
from parcelmood.session import build_session
from parcelmood.sources import files, kafka
from parcelmood.sources.batches import BatchTable
from parcelmood.sources.dataset import KEY, read_feature_rows
from parcelmood.sources.ingest import ingest_exports
from parcelmood.sources.lake import Lake
from parcelmood.sources.tables import replace_table, stream_table
from parcelmood.streaming import monitoring
from parcelmood.streaming.consumer import InstrumentedConsumer
from parcelmood.streaming.deliveries import (
    start_loading,
    start_loading_and_scoring,
    stream_inbox,
)
from parcelmood.streaming.scoring import load_or_pin_model

logger = logging.getLogger(__name__)

REPORTS = {
    "transactions": transactions_report,
    "reviews": reviews_report,
    "load-summary": load_test_summary,
    "load-history": load_test_history,
}
MONITORS = {
    "status-counts": monitoring.status_counts_stream,
    "status-rate": monitoring.status_rate_stream,
    "request-rate": monitoring.request_rate_stream,
    "in-progress": monitoring.requests_in_progress_stream,
    "latency-histogram": monitoring.latency_histogram_stream,
    "latency-quantiles": monitoring.latency_quantiles_stream,
    "latency-percentiles": monitoring.latency_percentiles_approx,
}

_MAX_DISPLAY_ROWS = 60
_ONNX_SUFFIX = ".onnx"
_BEST_RUN = "best"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Absent inputs and failed quality gates give the exit status 1 and one line of reason."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelmood").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(args.master), args)
    except (FileNotFoundError, QualityError) as failure:
        logger.error("%s", failure)
        return 1
    return 0


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the nine CSV exports in the raw layer."""
    _show(ingest_exports(spark, args.exports, args.lake))


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily build from the raw tables to the dataset."""
    print(
        f"The dataset has {run_daily_build(spark, args.lake, args.raw, _load_stop_lists(spark, args)).count()} rows"
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new orders of the pending deliveries to the dataset."""
    print(f"Added {load_inbox(Lake(spark, args.lake))} rows")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the inbox as a stream and, given a model, score the new orders."""
    lake = Lake(spark, args.lake)
    deliveries = stream_inbox(lake, spark.read.parquet(args.schema_of).schema)
    if args.model is None:
        query = start_loading(deliveries, lake.dataset, args.interval)
    else:
        model = _scorer(spark, args.model, lake.runs_dir)
        predictions = BatchTable(spark, lake.predictions_dir)
        query = start_loading_and_scoring(
            deliveries, lake.dataset, model, predictions, interval=args.interval
        )
    query.awaitTermination()


def sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put a sample of the dataset into the inbox under fresh order ids."""
    lake = Lake(spark, args.lake)
    print(
        f"Delivered {deliver_sample(lake.dataset.read(), lake.inbox, args.day, args.size, args.seed).count()} rows"
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if the dataset breaks a rule, and warn of mostly empty columns."""
    enforce_checks(check_dataset(read_feature_rows(spark, args.dataset)))
    print("The dataset is valid")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an exploratory or a load-test report."""
    _show(REPORTS[args.name](spark, args.tables, args.out))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate, save and log one model."""
    experiment = Experiment(args.family, dict(args.param), args.name)
    store = RunStore(spark, args.runs)
    run_id = run_experiment(
        _load_feature_rows(spark, args), experiment, store, with_curve=args.curve
    )
    _show(store.leaderboard(run_ids=[run_id]))


def grid(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the standard configurations on one split and rank them."""
    experiments = [
        experiment
        for experiment in GRID
        if args.family in (None, experiment.model_name)
    ]
    store = RunStore(spark, args.runs)
    _show(
        run_grid(
            _load_feature_rows(spark, args),
            store,
            experiments,
            args.metric,
            with_curves=args.curve,
        )
    )


def leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank all logged runs."""
    _show(RunStore(spark, args.runs).leaderboard(args.metric).orderBy("rank_no"))


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every row of a dataset into the table `scores`."""
    scores = score_table(
        read_feature_rows(spark, args.dataset),
        _scorer(spark, args.model, args.runs),
        args.keep,
    )
    print(f"Scored {replace_table(scores, args.out, 'scores').count()} rows")


def learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn the preparation and a model from raw tables, for `predict`."""
    train_on_history(spark, args.tables, args.out, _load_stop_lists(spark, args))


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the orders of raw tables, reviewed or not, into the table `predictions`."""
    print(
        f"Scored {score_raw_tables(spark, args.tables, args.model, args.out).count()} rows"
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the request stream, from a table or from Kafka, and track how long that takes."""
    provide = partial(_scorer, spark, args.model, args.runs)
    model = (
        provide()
        if args.model.endswith(_ONNX_SUFFIX)
        else load_or_pin_model(spark, args.out, provide)
    )
    if args.kafka:
        messages = kafka.stream_messages(spark, args.kafka)
        forward = partial(kafka.send_responses, servers=args.kafka)
    else:
        messages = stream_table(spark, args.tables, "inference_requests")
        forward = None
    consumer = InstrumentedConsumer(spark, args.out)
    consumer.start(messages, model, args.interval, forward).awaitTermination()
    _show(consumer.outputs.read_counts())


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one table of the service's dashboard up to date."""
    _show(MONITORS[args.name](spark, args.tables, args.out, args.interval))


def _load_feature_rows(spark: SparkSession, args: argparse.Namespace) -> FeatureRows:
    return prepare_features(
        read_feature_rows(spark, args.dataset), args.key, exclude=args.exclude
    )


def _scorer(spark: SparkSession, model: str, runs_dir: str | None) -> Scorer:
    if model.endswith(_ONNX_SUFFIX):
        # Imported here because onnxruntime is optional.
        from parcelmood.ml.onnx_model import OnnxClassifier

        return OnnxClassifier(spark, model)
    store = RunStore(spark, runs_dir)
    return store.load_model(store.best_run() if model == _BEST_RUN else model)


def _load_stop_lists(spark: SparkSession, args: argparse.Namespace) -> StopLists:
    paths = {"uncounted": args.uncounted_words, "no_terms": args.no_term_words}
    return StopLists(
        **{
            name: files.read_bytes(spark, path).decode().split()
            for name, path in paths.items()
            if path
        }
    )


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _parameter(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


# Options that several jobs share.
_OPTIONS: dict[str, dict[str, Any]] = {
    "--lake": {"required": True, "help": "root of the lake"},
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--dataset": {
        "required": True,
        "help": "a lake's dataset folder, or Parquet files of feature rows",
    },
    "--runs": {"required": True, "help": "folder of the run log and the models"},
    "--out": {"required": True, "help": "output folder"},
    "--interval": {
        "help": "keep running, for example every '5 seconds'; by default, stop when caught up"
    },
    "--key": {"help": "a unique bigint column of the dataset, which saves a shuffle"},
    "--exclude": {
        "nargs": "*",
        "default": (),
        "metavar": "COLUMN",
        "help": "columns that the models may not see",
    },
    "--metric": {
        "choices": METRIC_COLUMNS,
        "default": "test_f1",
        "help": "what to rank by",
    },
    "--curve": {
        "action": "store_true",
        "help": "also write the validation curve of each run",
    },
    "--uncounted-words": {
        "metavar": "FILE",
        "help": "stop words that a review's length leaves out",
    },
    "--no-term-words": {
        "metavar": "FILE",
        "help": "stop words that the vocabulary leaves out",
    },
}
_MODEL_HELP = f"a model folder, a run id, '{_BEST_RUN}' for the logged run with the highest test F1, or an ONNX file"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelmood")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        job: Callable[[SparkSession, argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for option in options:
            sub.add_argument(option, **_OPTIONS[option])
        return sub

    sub = command(ingest, "--lake")
    sub.add_argument(
        "--exports",
        required=True,
        help="folder with one <table>.csv file or folder per table",
    )

    sub = command(build, "--lake", "--uncounted-words", "--no-term-words")
    sub.add_argument(
        "--raw", help="folder of the raw tables, if they are not in the lake"
    )

    command(load, "--lake")

    sub = command(watch, "--lake", "--interval")
    sub.add_argument(
        "--schema-of",
        required=True,
        help="a Parquet delivery whose schema all deliveries have",
    )
    sub.add_argument("--model", help=_MODEL_HELP)

    sub = command(sample, "--lake")
    sub.add_argument("--size", type=int, default=SAMPLE_ROWS)
    sub.add_argument("--seed", type=int, default=SAMPLE_SEED)
    sub.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="the day in the new ids",
    )

    command(validate, "--dataset")

    sub = command(report, "--tables", "--out")
    sub.add_argument("name", choices=REPORTS)

    sub = command(train, "--dataset", "--runs", "--key", "--exclude", "--curve")
    sub.add_argument("--family", choices=FAMILIES, default="logistic")
    sub.add_argument(
        "--param", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    sub.add_argument(
        "--name", help="what to call the run in the log; by default its family"
    )

    sub = command(
        grid, "--dataset", "--runs", "--key", "--exclude", "--metric", "--curve"
    )
    sub.add_argument(
        "--family", choices=FAMILIES, help="run only this family's configurations"
    )

    command(leaderboard, "--runs", "--metric")

    sub = command(score, "--dataset", "--out")
    sub.add_argument("--model", required=True, help=_MODEL_HELP)
    sub.add_argument("--runs", help="where to look a run id up")
    sub.add_argument(
        "--keep",
        nargs="+",
        default=[KEY],
        metavar="COLUMN",
        help="columns to copy beside the score",
    )

    command(learn, "--tables", "--out", "--uncounted-words", "--no-term-words")

    sub = command(predict, "--tables", "--out")
    sub.add_argument("--model", required=True, help="a folder that `learn` has written")

    sub = command(serve, "--out", "--interval")
    sub.add_argument("--model", required=True, help=_MODEL_HELP)
    sub.add_argument("--runs", help="where to look a run id up")
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with the table inference_requests")
    source.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="bootstrap servers of the request and response topics",
    )

    sub = command(monitor, "--tables", "--out", "--interval")
    sub.add_argument("name", choices=MONITORS)
    return parser
