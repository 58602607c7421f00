"""Exploratory report on review text and geolocation.

All reviews are included, and a review with no score is labelled unsatisfied. Each section can also run as a
standalone query. Sections that tokenize text optionally accept their precomputed input DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions import text
from parcelmood.functions.numbers import round_half_even, sum_or_zero
from parcelmood.functions.orders import LABEL
from parcelmood.functions.stopwords import ENGLISH, PORTUGUESE_SHORT
from parcelmood.operators import profiling
from parcelmood.operators.frames import create_local_frame
from parcelmood.operators.quantiles import column_medians
from parcelmood.operators.ranking import top_k_rows
from parcelmood.operators.sampling import sample_exact_size
from parcelmood.operators.tfidf import (
    Vocabulary,
    term_frequencies,
    build_vocabulary_table,
)
from parcelmood.plans.distances import order_distance
from parcelmood.plans.orders import join_labelled_reviews, with_label
from parcelmood.plans.reviews import (
    FULL_TEXT,
    MESSAGE,
    TITLE,
    lowercase_review_text,
    response_hours,
    with_full_text,
)
from parcelmood.reports.publishing import publish_report
from parcelmood.scratch import materialize
from parcelmood.sizing import repartition_for_parallelism
from parcelmood.sources.tables import read_table

REPORT_STOP_WORDS = ENGLISH | PORTUGUESE_SHORT
MESSAGE_LENGTH_BINS = 50
MAP_POINTS = 8000
MAP_SEED = 42
SWEPT_MIN_DOCUMENTS = (2, 5, 10, 20)
SWEPT_MAX_TERMS = 2048
TEXT_FORMS = ("raw", "folded")
TOP_TOKENS = 20


def review_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the label, title and message presence flags, token count and response time for each review."""
    return repartition_for_parallelism(
        _read_labelled_reviews(spark, tables_dir)
    ).select(
        LABEL,
        _is_present(TITLE).cast("int").alias("has_title"),
        _is_present(MESSAGE).cast("int").alias("has_message"),
        text.content_token_count(lowercase_review_text(), PORTUGUESE_SHORT).alias(
            "token_count"
        ),
        response_hours().alias("response_hours"),
    )


def review_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the document frequency and total count of each term in the reviews."""
    return term_frequencies(
        with_full_text(_read_labelled_reviews(spark, tables_dir)),
        FULL_TEXT,
        REPORT_STOP_WORDS,
    )


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count token occurrences with accents preserved (`raw`) and stripped (`folded`)."""
    return (
        repartition_for_parallelism(_read_labelled_reviews(spark, tables_dir))
        .select(lowercase_review_text().alias("raw"))
        .withColumn("folded", text.strip_accents(F.col("raw")))
        .unpivot([], list(TEXT_FORMS), "text_form", "text")
        .select("text_form", F.explode(text.tokens(F.col("text"))).alias("token"))
        .groupBy("text_form", "token")
        .agg(F.count("*").alias("occurrences"))
    )


def message_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of review message length in characters, excluding null and empty messages."""
    lengths = read_table(spark, tables_dir, "order_reviews").select(
        F.char_length(MESSAGE).alias("length")
    )
    return profiling.compute_histogram(
        lengths.filter(F.col("length") > 0), "length", MESSAGE_LENGTH_BINS
    )


def geolocation_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomly sample up to `MAP_POINTS` geolocation rows for plotting on a map."""
    return sample_exact_size(
        read_table(spark, tables_dir, "geolocation"), MAP_POINTS, MAP_SEED
    ).drop("rank_no")


def review_text_summary(
    spark: SparkSession, tables_dir: str, measures: DataFrame | None = None
) -> DataFrame:
    """Compute title and message presence rates, median token count and median response time per label."""
    if measures is None:
        measures = materialize(review_measures(spark, tables_dir))
    rates = measures.groupBy(LABEL).agg(
        F.count("*").alias("reviews"),
        *(
            round_half_even(F.avg(flag), 2).alias(f"{flag}_rate")
            for flag in ("has_title", "has_message")
        ),
    )
    median_columns = ("token_count", "response_hours")
    return rates.join(
        column_medians(measures, median_columns, [LABEL]), LABEL, "left"
    ).select(
        *rates.columns,
        *(
            round_half_even(F.col(name), 2).alias(f"median_{name}")
            for name in median_columns
        ),
    )


def text_presence_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return long-format counts and shares of reviews with a title, a message or no message, per label and overall."""
    features = {
        "has_title": _is_present(TITLE),
        "has_message": _is_present(MESSAGE),
        "empty_message": ~_is_present(MESSAGE),
    }
    label_counts = (
        _read_labelled_reviews(spark, tables_dir)
        .groupBy(
            F.when(F.col(LABEL) == 1, "satisfied")
            .otherwise("unsatisfied")
            .alias("review_group")
        )
        .agg(
            F.count("*").alias("size"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in features.items()
            ),
        )
    )
    return (
        label_counts.rollup("review_group")
        .agg(*(F.sum(name).alias(name) for name in ("size", *features)))
        .fillna({"review_group": "all"})
        .unpivot(["review_group", "size"], list(features), "feature", "reviews")
        .select(
            "review_group",
            "feature",
            "reviews",
            (F.col("reviews") / F.col("size")).alias("share"),
        )
    )


def token_count_box_stats(
    spark: SparkSession, tables_dir: str, measures: DataFrame | None = None
) -> DataFrame:
    """Compute box plot statistics of token count per label, excluding reviews with no tokens."""
    if measures is None:
        measures = materialize(
            review_measures(spark, tables_dir).select(LABEL, "token_count")
        )
    return profiling.compute_box_stats(
        measures.filter(F.col("token_count") > 0), "token_count", LABEL
    )


def distance_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics of average seller-to-customer distance per label."""
    distances = join_labelled_reviews(
        spark, tables_dir, order_distance(spark, tables_dir)
    ).select(LABEL, "avg_seller_distance_km")
    return profiling.compute_box_stats(
        materialize(distances), "avg_seller_distance_km", LABEL
    )


def vocabulary_sweep(
    spark: SparkSession, tables_dir: str, frequencies: DataFrame | None = None
) -> DataFrame:
    """Compute the vocabulary size for each minimum document frequency in a single aggregation."""
    if frequencies is None:
        frequencies = review_term_frequencies(spark, tables_dir)
    threshold_counts = [
        F.struct(
            F.lit(min_docs).alias("min_df"),
            F.count_if(F.col("doc_count") >= min_docs).alias("eligible_terms"),
        )
        for min_docs in SWEPT_MIN_DOCUMENTS
    ]
    return (
        frequencies.agg(F.array(*threshold_counts).alias("settings"))
        .select(F.inline("settings"))
        .withColumn(
            "vocabulary_size", F.least("eligible_terms", F.lit(SWEPT_MAX_TERMS))
        )
    )


def tfidf_norm_summary(
    spark: SparkSession, tables_dir: str, frequencies: DataFrame | None = None
) -> DataFrame:
    """Summarize TF-IDF vector norms per label, including the share of reviews with no vocabulary terms."""
    if frequencies is None:
        frequencies = review_term_frequencies(spark, tables_dir)
    documents = _read_labelled_reviews(spark, tables_dir)
    vocabulary = Vocabulary.of(build_vocabulary_table(documents, frequencies))
    review_count = F.count("*")
    zero_norm_count = F.count_if(F.col("raw_norm") == 0)
    return (
        vocabulary.with_weights(with_full_text(documents), FULL_TEXT)
        .groupBy(LABEL)
        .agg(
            review_count.alias("reviews"),
            (zero_norm_count / review_count).alias("zero_norm_share"),
            # A normalized vector has norm 0 or 1, so the median is the majority value, or 0.5 on a tie.
            ((F.signum(review_count - 2 * zero_norm_count) + 1) / 2).alias(
                "median_norm"
            ),
            F.avg("raw_norm").alias("mean_raw_norm"),
        )
    )


def top_tokens(
    spark: SparkSession, tables_dir: str, tokens: DataFrame | None = None
) -> DataFrame:
    """Return the most frequent tokens before and after accent stripping."""
    if tokens is None:
        tokens = token_occurrences(spark, tables_dir)
    ranked = top_k_rows(
        tokens, [F.desc("occurrences"), "token"], TOP_TOKENS, by=["text_form"]
    )
    return ranked.select("text_form", "rank_no", "token", "occurrences")


def stopword_hits(
    spark: SparkSession, tables_dir: str, tokens: DataFrame | None = None
) -> DataFrame:
    """Count the tokens that match Portuguese stop words before and after accent stripping."""
    if tokens is None:
        tokens = token_occurrences(spark, tables_dir)
    text_forms = create_local_frame(spark, zip(TEXT_FORMS), "text_form string")
    hits = F.when(
        text.is_in_word_list(F.col("token"), PORTUGUESE_SHORT), F.col("occurrences")
    )
    return (
        tokens.unionByName(text_forms, allowMissingColumns=True)
        .groupBy("text_form")
        .agg(
            sum_or_zero("occurrences").alias("tokens"), sum_or_zero(hits).alias("hits")
        )
    )


SECTIONS = {
    message_length_histogram: None,
    geolocation_sample: None,
    review_text_summary: review_measures,
    text_presence_shares: None,
    token_count_box_stats: review_measures,
    distance_box_stats: None,
    vocabulary_sweep: review_term_frequencies,
    tfidf_norm_summary: review_term_frequencies,
    top_tokens: token_occurrences,
    stopword_hits: token_occurrences,
}


def reviews_report(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write each section as a table in `report_dir` and return the row count per section."""
    return publish_report(spark, tables_dir, SECTIONS, report_dir)


def _read_labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_label(read_table(spark, tables_dir, "order_reviews"))


def _is_present(column: str) -> Column:
    """Check for non-empty text. Unlike in the model features, whitespace-only text counts as present."""
    return text.text_length(F.col(column)) > 0
