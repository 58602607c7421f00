"""Experiment tracking: the run log, plus the model and evaluation tables of each run."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.numbers import round_half_even
from parcelmood.ml.metrics import REPORTED_DECIMALS
from parcelmood.ml.model import SatisfactionModel
from parcelmood.ml.splits import TEST, VALIDATION
from parcelmood.operators.frames import create_local_frame
from parcelmood.operators.running import running_count, with_running_aggregates
from parcelmood.scratch import create_scratch_dir
from parcelmood.sources.batches import BATCH_ID, BatchTable
from parcelmood.sources.tables import read_table, replace_table

METRIC_PREFIXES = {VALIDATION: "val", TEST: "test"}
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
METRIC_COLUMNS = tuple(
    f"{prefix}_{metric}" for prefix in METRIC_PREFIXES.values() for metric in METRICS
)

_LOG_SCHEMA = (
    "run_name string, model_name string, setting string, params map<string,string>, finished_at timestamp, "
    + ", ".join(f"{name} double" for name in METRIC_COLUMNS)
)


def run_sort_order(metric: str) -> list[Column | str]:
    """Return the sort keys that order runs by `metric`, best first."""
    return [F.desc(metric), "model_name", "setting", "run_id"]


class RunStore:
    """Stores runs under `root`, which defaults to a scratch directory that lasts as long as the application.

    A run's log entry is written last, so every logged run is complete. Runs may be written concurrently.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_dir(spark, "runs")
        self._log = BatchTable(spark, f"{self.root}/log")

    def model_path(self, run_id: str) -> str:
        return f"{self.root}/{run_id}/model"

    def write_table(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{self.root}/{run_id}", name)

    def read_table(self, run_id: str, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.root}/{run_id}", name)

    def record(
        self,
        run_id: str,
        run_name: str,
        model_name: str,
        setting: str,
        params: Mapping[str, Any],
        metrics: Mapping[str, float],
    ) -> None:
        """Append a run to the log. Names need not be unique, and a run without a holdout set has no metrics."""
        string_params = {name: str(value) for name, value in params.items()}
        entry = (
            run_name,
            model_name,
            setting,
            string_params,
            datetime.now(UTC),
            *map(metrics.get, METRIC_COLUMNS),
        )
        self._log.write(create_local_frame(self.spark, [entry], _LOG_SCHEMA), run_id)

    def log(self) -> DataFrame:
        """Return the run log, with one row per completed run."""
        return self._log.read(_LOG_SCHEMA).withColumnRenamed(BATCH_ID, "run_id")

    def leaderboard(
        self, metric: str = "test_f1", run_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Rank all runs, or only `run_ids`, by descending `metric`. Metrics are rounded to four decimals."""
        runs_df = (
            self.log()
            if run_ids is None
            else self.log().filter(F.col("run_id").isin(list(run_ids)))
        )
        return with_running_aggregates(
            runs_df, run_sort_order(metric), {"rank_no": running_count()}
        ).select(
            "run_id",
            "run_name",
            "model_name",
            "setting",
            F.col("rank_no").cast("int"),
            *(
                round_half_even(F.col(name), REPORTED_DECIMALS).alias(name)
                for name in METRIC_COLUMNS
            ),
        )

    def best_run(self, metric: str = "test_f1") -> str:
        """Return the ID of the run with the highest `metric`. Raises `FileNotFoundError` if no run has it."""
        best = (
            self.log()
            .filter(F.col(metric).isNotNull())
            .orderBy(*run_sort_order(metric))
            .first()
        )
        if best is None:
            raise FileNotFoundError(f"{self.root} holds no evaluated run")
        return best.run_id

    def find_model(self, path_or_run_id: str) -> str:
        """Return the given path if it contains a saved model; otherwise resolve it as the ID of a logged run."""
        if SatisfactionModel.is_saved(self.spark, path_or_run_id):
            return path_or_run_id
        if path_or_run_id not in self._log.batch_ids():
            raise FileNotFoundError(
                f"{path_or_run_id} is neither a saved model nor a run in {self.root}"
            )
        return self.model_path(path_or_run_id)

    def load_model(self, path_or_run_id: str) -> SatisfactionModel:
        return SatisfactionModel.load(self.spark, self.find_model(path_or_run_id))
