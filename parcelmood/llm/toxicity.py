"""Toxicity scoring and filtering with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents. It uses only the text, and scores
each full document once, map-side. The thresholds are then calibrated on all labelled documents.
Labels are joined only to ids and scores, so the label join does not shuffle the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmood.llm import text_cnn
from parcelmood.llm.arrays import map_texts, release_memory
from parcelmood.llm.corpus import text_or_empty
from parcelmood.llm.word_features import prepare_training_texts
from parcelmood.operators.joins import lookup_join
from parcelmood.scratch import materialize
from parcelmood.sizing import repartition_for_parallelism

DEFAULT_THRESHOLD = 0.3
MAX_ROWS_PER_CLASS = 4000
MAX_BYTES_PER_CLASS = 16 * 2**20

_THRESHOLD_STEPS = 100
_MIN_ROWS_PER_CLASS = 20
_DEFAULT_PRIOR = 0.1


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, weights: text_cnn.Weights | None = None
) -> DataFrame:
    """Return `doc_id`, `score`, the language's `threshold` and `rejected` (score >= threshold) for each row.

    `labels` has `doc_id` and `toxic` columns. Labels other than 0 or 1, or with a null or unknown id, are
    ignored, and conflicting labels resolve to 1. They are used to calibrate the thresholds and, unless
    `weights` is given, to train the classifier. Null is treated as a separate language, and languages with
    too few labels use the default threshold. Rows are classified independently, so ids may be null or
    duplicated. Empty input returns an empty result.
    """
    classified = _score_and_classify(documents, ["doc_id"], labels, weights)
    return classified.select("document.doc_id", "score", "threshold", "rejected")


def drop_toxic(
    documents: DataFrame, labels: DataFrame, weights: text_cnn.Weights | None = None
) -> DataFrame:
    """Filter out the rows that `classify_toxicity` rejects, preserving all input columns."""
    return (
        _score_and_classify(documents, ["*"], labels, weights)
        .filter("NOT rejected")
        .select("document.*")
    )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
    config: text_cnn.TrainingConfig = text_cnn.TrainingConfig(),
) -> text_cnn.Weights:
    """Train the network on a seeded sample of deduplicated, untruncated, labelled texts.

    `config` bounds the network size. Each class is capped at `max_rows_per_class` texts and
    `max_bytes_per_class` total bytes. If either class is missing, all texts get the same score.
    With no labels at all, that score rejects nothing.
    """
    text = text_or_empty()
    hashed = documents.select(
        "doc_id", F.xxhash64(F.lit(config.seed), text).alias("draw"), text.alias("text")
    )
    sizes = materialize(
        _join_labels(
            hashed.select("doc_id", "draw", F.octet_length("text").alias("bytes")),
            labels,
        )
    )
    row_count, toxic_count = sizes.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    sample_keys = _sample_per_class(sizes, max_rows_per_class, max_bytes_per_class)
    sample = (
        hashed.drop("doc_id")
        .join(F.broadcast(sample_keys), "draw")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    classes = sample["toxic"].to_numpy()
    texts = prepare_training_texts(
        sample["text"].combine_chunks(), classes, config.max_features
    )
    return text_cnn.fit(
        texts, classes, (toxic_count + _DEFAULT_PRIOR) / (row_count + 1), config
    )


def toxicity_score(
    spark: SparkSession, weights: text_cnn.Weights, text: Column | str = "text"
) -> Column:
    """Return a column of toxicity scores from 0 to 1. Null text is scored as an empty string."""
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def convolve(texts: pa.Array) -> pa.Array:
        return pa.array(text_cnn.predict(broadcast_weights.value, texts))

    return map_texts(convolve, text, "double")


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Find the `threshold` that maximizes F1 for each language, in steps of 0.01.

    `scored` has `lang`, `toxic` and `score` columns. Ties go to the threshold closest to the default.
    Languages with too few labels in either class are omitted.
    """
    step = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    counts = scored.groupBy("lang", step.alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("rows")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    total_toxic = F.sum("toxic").over(lang_window)
    total_rows = F.sum("rows").over(lang_window)
    # Every threshold above the next lower score rejects the same documents.
    min_step = F.coalesce(F.lead("step").over(desc_window) + 1, F.lit(0))
    nearest_step = F.greatest(
        min_step, F.least("step", F.lit(round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)))
    )
    candidates = counts.select(
        "lang",
        (nearest_step / _THRESHOLD_STEPS).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + total_toxic)
        ).alias("f1"),
        F.least(total_toxic, total_rows - total_toxic).alias("rarer_class"),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.filter(F.col("rarer_class") >= _MIN_ROWS_PER_CLASS)
    return eligible.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


def _score_and_classify(
    documents: DataFrame,
    passthrough_cols: list[str],
    labels: DataFrame,
    weights: text_cnn.Weights | None,
) -> DataFrame:
    """Score each text once, materialize the scores with `passthrough_cols`, then calibrate and apply thresholds."""
    score = toxicity_score(
        documents.sparkSession, weights or train_classifier(documents, labels)
    )
    release_memory()
    scored = materialize(
        repartition_for_parallelism(documents).select(
            F.struct(*passthrough_cols).alias("document"), "lang", score.alias("score")
        )
    )
    thresholds = materialize(
        calibrate_thresholds(
            _join_labels(scored.select("document.doc_id", "lang", "score"), labels)
        )
    )
    null_safe_key = {"lang": F.to_json(F.array("lang"))}
    joined = lookup_join(
        scored.withColumns(null_safe_key), thresholds.withColumns(null_safe_key), "lang"
    )
    return joined.fillna(DEFAULT_THRESHOLD, "threshold").withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    return lookup_join(
        df,
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        "inner",
    )


def _sample_per_class(sizes: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return `draw` and `toxic` for the texts with the lowest hashes per class, within the row and byte limits."""
    samples = []
    for label in (0, 1):
        eligible = (
            sizes.drop("doc_id")
            .filter((F.col("toxic") == label) & (F.col("bytes") <= max_bytes))
            .distinct()
        )
        candidates = eligible.orderBy("draw").limit(max_rows).toArrow()
        samples.append(
            candidates.drop_columns("bytes").filter(
                np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
            )
        )
    return sizes.sparkSession.createDataFrame(
        pa.concat_tables(samples).combine_chunks()
    )
