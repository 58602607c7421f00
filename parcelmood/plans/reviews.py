"""The review branch of the daily build: the label, text features, response time and distance."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions import text
from parcelmood.functions.orders import LABEL
from parcelmood.functions.stopwords import ENGLISH, PORTUGUESE_FULL
from parcelmood.functions.times import hours_between, parse_time
from parcelmood.operators.joins import lookup_join
from parcelmood.operators.tfidf import (
    Vocabulary,
    term_frequencies,
    build_vocabulary_table,
)
from parcelmood.parallel import run_jobs
from parcelmood.plans.distances import order_distance
from parcelmood.plans.orders import DEFAULT_SKEW_DETECTORS, SkewDetectors, with_label
from parcelmood.sizing import repartition_for_parallelism
from parcelmood.sources.lake import Lake
from parcelmood.sources.tables import read_table, replace_table

STAGED_REVIEWS = "reviews"
REJECTED_REVIEWS = "rejected_reviews"

TITLE = "review_comment_title"
MESSAGE = "review_comment_message"
FULL_TEXT = "full_text"


@dataclass(frozen=True)
class StopLists:
    """Stop words excluded from the review token count (`uncounted`) and from TF-IDF terms (`no_terms`).

    Words must be lowercase and without accents.
    """

    uncounted: Collection[str] = PORTUGUESE_FULL
    no_terms: Collection[str] = ENGLISH | PORTUGUESE_FULL


DEFAULT_STOP_LISTS = StopLists()


def lowercase_review_text() -> Column:
    """Concatenate and lowercase the title and message, preserving accents."""
    return text.concat_lowercase(F.col(TITLE), F.col(MESSAGE))


def with_full_text(reviews: DataFrame) -> DataFrame:
    """Add `full_text` with accents stripped, so composed and decomposed Unicode forms match."""
    return repartition_for_parallelism(reviews).withColumn(
        FULL_TEXT, text.strip_accents(lowercase_review_text())
    )


def response_hours() -> Column:
    """Return the hours from a review's creation to its answer, or null unless both timestamps are valid."""
    return hours_between(
        parse_time(F.col("review_creation_date")),
        parse_time(F.col("review_answer_timestamp")),
    )


def fit_vocabulary(reviews: DataFrame, stop_lists: StopLists) -> Vocabulary:
    return Vocabulary.fit(with_full_text(reviews), FULL_TEXT, stop_lists.no_terms)


def build_text_features(
    reviews: DataFrame, vocabulary: Vocabulary, stop_lists: StopLists
) -> DataFrame:
    """Compute the label and the review features that require no joins.

    `tfidf_norm` is the L2 norm of the review's normalized TF-IDF vector: 1, or 0 if it has no vocabulary terms.
    """
    return with_full_text(with_label(reviews)).select(
        "review_id",
        "order_id",
        "review_score",
        LABEL,
        text.has_content(F.col(TITLE)).cast("int").alias("has_title"),
        text.has_content(F.col(MESSAGE)).cast("int").alias("has_message"),
        text.content_token_count(F.col(FULL_TEXT), stop_lists.uncounted).alias(
            "review_text_length"
        ),
        response_hours().alias("response_hours"),
        vocabulary.has_term(FULL_TEXT).cast("double").alias("tfidf_norm"),
    )


def stage_reviews(
    lake: Lake,
    stop_lists: StopLists = DEFAULT_STOP_LISTS,
    skew_detectors: SkewDetectors = DEFAULT_SKEW_DETECTORS,
) -> DataFrame:
    """Overwrite the staged reviews and their preview, and return the staged rows.

    Reviews without a score have no label. They are used to fit the vocabulary, but are written
    to the `rejected_reviews` table instead.
    """
    reviews = read_table(lake.spark, lake.raw_dir, "order_reviews")
    has_score = F.col("review_score").isNotNull()

    def stage_scored_reviews() -> DataFrame:
        features = build_text_features(
            reviews.filter(has_score), fit_vocabulary(reviews, stop_lists), stop_lists
        )
        distances = order_distance(lake.spark, lake.raw_dir, skew_detectors)
        enriched = lookup_join(
            features,
            distances,
            "order_id",
            keys_from=reviews,
            finder=skew_detectors.review_orders,
        )
        return lake.stage(
            enriched.select(*features.columns, "avg_seller_distance_km"), STAGED_REVIEWS
        )

    def write_rejected_reviews() -> None:
        replace_table(reviews.filter(~has_score), lake.staging_dir, REJECTED_REVIEWS)

    return run_jobs(lake.spark, stage_scored_reviews, write_rejected_reviews)[0]


def review_features(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    stop_lists: StopLists = DEFAULT_STOP_LISTS,
) -> DataFrame:
    """Stage review features from the raw tables and return the staged rows."""
    return stage_reviews(Lake(spark, lake_root, raw_dir=tables_dir), stop_lists)


def read_review_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all reviews, including unscored ones, and add `full_text`."""
    return with_full_text(read_table(spark, tables_dir, "order_reviews"))


def review_text_cleaning(
    spark: SparkSession, tables_dir: str, stop_lists: StopLists = DEFAULT_STOP_LISTS
) -> DataFrame:
    """Return each review's normalized text, terms with stop words removed, and message length."""
    return read_review_documents(spark, tables_dir).select(
        "review_id",
        "order_id",
        FULL_TEXT,
        text.terms(F.col(FULL_TEXT), stop_lists.no_terms).alias("terms"),
        text.text_length(F.col(MESSAGE)).alias("message_length"),
    )


def review_vocabulary(
    spark: SparkSession, tables_dir: str, stop_lists: StopLists = DEFAULT_STOP_LISTS
) -> DataFrame:
    """Return the vocabulary terms used by the review features, with their frequencies."""
    reviews = read_table(spark, tables_dir, "order_reviews")
    return build_vocabulary_table(
        reviews,
        term_frequencies(with_full_text(reviews), FULL_TEXT, stop_lists.no_terms),
    )


def tfidf_weights(
    spark: SparkSession, tables_dir: str, stop_lists: StopLists = DEFAULT_STOP_LISTS
) -> DataFrame:
    """Compute the sparse TF-IDF matrix of all reviews: one row per review and vocabulary term it contains."""
    documents = read_review_documents(spark, tables_dir).select(
        "review_id", "order_id", FULL_TEXT
    )
    return Vocabulary.fit(documents, FULL_TEXT, stop_lists.no_terms).weight_rows(
        documents, FULL_TEXT
    )
