"""Predicting satisfaction directly from raw tables, using a preprocessor and model fitted on historical data.

Training and scoring share the same feature code. Nothing is fitted on new orders,
so an order's score does not depend on the other orders in its batch.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL
from parcelmood.ml.experiments import PREDICTIONS, Experiment
from parcelmood.ml.features import ROW_ID, FeatureTransform, feature_names
from parcelmood.ml.jobs import BASELINE
from parcelmood.ml.model import PROBABILITY, SatisfactionModel, score_table
from parcelmood.ml.preparation import feature_rows
from parcelmood.ml.training import TrainingSet
from parcelmood.operators.encoding import CategoryEncoding
from parcelmood.operators.imputation import exact_medians, fill_numbers
from parcelmood.operators.joins import lookup_join
from parcelmood.operators.sampling import with_row_hash
from parcelmood.operators.tfidf import Vocabulary
from parcelmood.parallel import run_jobs
from parcelmood.plans.assembly import aggregate_to_orders
from parcelmood.plans.distances import order_distance
from parcelmood.plans.reviews import (
    DEFAULT_STOP_LISTS,
    StopLists,
    fit_vocabulary,
    build_text_features,
)
from parcelmood.plans.transactions import UNKNOWN, TransactionState, order_lines
from parcelmood.scratch import cached, materialize, materialize_if_needed
from parcelmood.sources import files
from parcelmood.sources.dataset import KEY
from parcelmood.sources.tables import read_table, replace_table

_DISTANCE = "avg_seller_distance_km"
# Output as strings alongside the scores, even for values with no one-hot column in the training data.
_SHOWN_CATEGORIES = ("customer_state", "payment_type")
_SHOWN = (
    *(
        KEY,
        "review_id",
        "items_count",
        "total_price",
        "total_payment_value",
        "avg_product_weight_g",
    ),
    *(
        "delivery_delay_days",
        *_SHOWN_CATEGORIES,
        "review_text_length",
        "tfidf_norm",
        _DISTANCE,
        "has_seller_distance",
    ),
)


@dataclass(frozen=True)
class OrderPreprocessor:
    """Preprocessing state fitted on historical data and used to build order features."""

    transactions: TransactionState
    stop_lists: StopLists
    vocabulary: Vocabulary
    median_distance: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OrderPreprocessor:
        state = files.read_json(spark, f"{folder}/preparation.json")
        medians = state["transactions"]["medians"]
        encoding = CategoryEncoding(**state["transactions"]["encoding"])
        text_state = StopLists(**state["stop_lists"]), Vocabulary(**state["vocabulary"])
        return cls(
            TransactionState(medians, encoding), *text_state, state["median_distance"]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        stop_lists = {
            name: sorted(words) for name, words in asdict(self.stop_lists).items()
        }
        files.write_json_atomic(
            spark,
            f"{folder}/preparation.json",
            {**asdict(self), "stop_lists": stop_lists},
        )

    def features(
        self, lines_df: DataFrame, tables_dir: str, with_ids: bool = False
    ) -> DataFrame:
        """Build one feature row per review of each order in `lines_df`, or a single row if it has no reviews.

        `with_ids` assigns each review a `row_id` before the join, while rows are still narrow and cheap to shuffle.
        """
        spark = lines_df.sparkSession
        categories_df = self.transactions.encoding.cap(lines_df.fillna(UNKNOWN))
        orders_df = (
            aggregate_to_orders(self.transactions.features(lines_df))
            .join(categories_df.select(KEY, *_SHOWN_CATEGORIES).distinct(), KEY)
            .join(order_distance(spark, tables_dir).select(KEY, _DISTANCE), KEY, "left")
            .withColumn("has_seller_distance", F.col(_DISTANCE).isNotNull().cast("int"))
        )
        reviews_df = read_table(spark, tables_dir, "order_reviews")
        text_features_df = build_text_features(
            reviews_df, self.vocabulary, self.stop_lists
        )
        if with_ids:
            text_features_df = with_row_hash(
                materialize_if_needed(text_features_df), ROW_ID
            )
        joined_df = lookup_join(text_features_df, orders_df, KEY, "right", reviews_df)
        return fill_numbers(joined_df, {_DISTANCE: self.median_distance})


def train_on_history(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str,
    stop_lists: StopLists = DEFAULT_STOP_LISTS,
    experiment: Experiment = BASELINE,
) -> None:
    """Fit the preprocessor on the raw tables and a model on all rated reviews, and save both to a new directory.

    If either class is missing from the data, no model can be trained and only the preprocessor is saved.
    """
    reviews_df = read_table(spark, tables_dir, "order_reviews")
    with _cache_order_lines(spark, tables_dir) as lines_df:
        state, vocab = run_jobs(
            spark,
            lambda: TransactionState.fit(lines_df),
            lambda: fit_vocabulary(reviews_df, stop_lists),
        )
        preprocessor = OrderPreprocessor(state, stop_lists, vocab)
        labelled_df = preprocessor.features(lines_df, tables_dir, with_ids=True).dropna(
            subset="review_score"
        )
        features_df = materialize(
            labelled_df.drop(KEY, "review_id", *_SHOWN_CATEGORIES)
        )
    medians = exact_medians(features_df, [_DISTANCE])
    if features_df.select(LABEL).distinct().count() == 2:
        names = feature_names(features_df)
        train_df = feature_rows(fill_numbers(features_df, medians), names, ROW_ID)
        experiment.fit(
            TrainingSet(train_df, FeatureTransform.fit_filling(train_df, names))
        ).save(spark, model_dir)
    replace(preprocessor, median_distance=medians[_DISTANCE]).save(spark, model_dir)


def score_raw_tables(
    spark: SparkSession, tables_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score each raw order and review with the artifacts saved by `train_on_history`, and write `predictions`.

    An order without a review gets one row, with its review features imputed by the model. If no model was
    saved, the probability is null.
    """
    preprocessor = OrderPreprocessor.load(spark, model_dir)
    with _cache_order_lines(spark, tables_dir) as lines_df:
        features_df = preprocessor.features(lines_df, tables_dir)
        if SatisfactionModel.is_saved(spark, model_dir):
            scored_df = score_table(
                features_df, SatisfactionModel.load(spark, model_dir), _SHOWN, "double"
            )
        else:
            scored_df = features_df.select(
                *_SHOWN, F.lit(None).cast("double").alias(PROBABILITY)
            )
        return replace_table(scored_df, output_dir, PREDICTIONS)


def _cache_order_lines(
    spark: SparkSession, tables_dir: str
) -> AbstractContextManager[DataFrame]:
    """Cache the order lines, dropping long, unused id columns so that downstream joins do not shuffle them."""
    return cached(order_lines(spark, tables_dir).drop("customer_id", "product_id"))
