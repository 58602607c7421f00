import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from parcelmood.llm import queries, text_cnn
from parcelmood.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_classifier,
)
from parcelmood.llm.word_features import lookup_embedding_rows, hash_words
from parcelmood.operators.frames import create_local_frame
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# A made-up insult used as synthetic toxic text.
INSULT = "You GRUMBLEWORT, you snarfle!"


def make_random_network(features):
    rng = np.random.default_rng(3)
    weights = text_cnn._initialize_weights(
        rng.normal(size=len(features)), 0.3, text_cnn.TrainingConfig(), rng
    )
    weights = {name: value.astype(float) for name, value in weights.items()}
    weights["embeddings"][1:] += rng.normal(size=weights["embeddings"][1:].shape)
    weights["output"] = rng.normal(0, 0.1, weights["output"].shape)
    weights["filter_bias"] -= 0.01
    return {**weights, "features": features}


def expected_score(weights, text):
    hashes, codes, _ = hash_words(pa.array([text]))
    vectors = weights["embeddings"][
        lookup_embedding_rows(weights["features"], hashes)[codes]
    ].sum(axis=1)
    padded = np.pad(vectors, [(2, 2), (0, 0)])
    conv_output = sum(
        padded[offset : len(padded) - 2 + offset] @ weights["filters"][:, offset].T
        for offset in range(3)
    )
    top_activations = -np.sort(
        -np.pad(np.maximum(conv_output + weights["filter_bias"], 0), [(0, 3), (0, 0)]),
        axis=0,
    )[:3]
    return brute_force.sigmoid(
        (top_activations.T * weights["output"]).sum() + weights["output_bias"][0]
    )


TEXTS = [generate_text(1, 30), "", "w1", generate_text(2, 9), "!?"]
FEATURES = np.unique(hash_words(pa.array(TEXTS)).hashes)[::2]


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {INSULT * (n % 8 == 0)} {generate_text(-n, 20)}",
            "en",
        )
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 8 == 0)) for n in range(240)),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return train_classifier(
        create_documents_df(spark, rows),
        create_local_frame(spark, labels, LABEL_SCHEMA),
    )


@pytest.fixture(scope="module")
def no_labels(spark):
    return create_local_frame(spark, [], LABEL_SCHEMA)


def test_batched_scores_match_naive_per_text_convolution():
    weights = make_random_network(FEATURES)
    texts = [*TEXTS, LONG_TEXT, *TEXTS]
    expected = [expected_score(weights, text) for text in texts]
    scores = text_cnn.predict(weights, pa.array(texts))
    np.testing.assert_allclose(scores, expected, atol=1e-6)
    assert scores[: len(TEXTS)].tolist() == scores[-len(TEXTS) :].tolist()


@pytest.mark.parametrize(
    "name", ["embeddings", "filters", "filter_bias", "output", "output_bias"]
)
def test_gradients_match_finite_differences(name):
    weights = make_random_network(FEATURES)
    labels = np.array([1, 0, 1, 0, 1])
    hashes, codes, lengths = hash_words(pa.array(TEXTS))
    gradient = text_cnn.compute_gradients(
        weights,
        lookup_embedding_rows(FEATURES, hashes)[codes],
        lengths,
        labels,
        np.ones(5),
    )[name]
    step = np.random.default_rng(0).normal(0, 1e-6, gradient.shape) * (
        weights[name] != 0
    )

    def compute_loss(value):
        scores = np.array(
            [expected_score({**weights, name: value}, text) for text in TEXTS]
        )
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    loss_delta = compute_loss(weights[name] + step) - compute_loss(weights[name] - step)
    assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3)


def test_classifies_holdout_documents_without_label_leakage(
    spark, small_tables, tmp_path
):
    labels = pd.read_parquet(f"{small_tables}/labels.parquet")
    is_holdout = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(toxic=labels.toxic ^ is_holdout.astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_tables}/documents.parquet")
    scores, flipped_label_scores = (
        queries.toxicity_scores(spark, tables_dir).toArrow()
        for tables_dir in (small_tables, str(tmp_path))
    )
    assert scores.sort_by("doc_id") == flipped_label_scores.sort_by("doc_id")
    holdout = scores.to_pandas().merge(labels).query("held_out")
    assert set(holdout.doc_id) == set(labels.doc_id[is_holdout])
    assert (holdout.predicted == (holdout.score >= 0.3)).all()
    assert brute_force.pairwise_auc(holdout.toxic, holdout.score) > 0.85
    assert (holdout.predicted == holdout.toxic).mean() > 0.9


def test_keeps_edge_case_documents_and_detects_trailing_insult(
    spark, weights, no_labels, odd_documents, either_plan
):
    toxic_df = create_documents_df(
        spark, [(20, f"{LONG_TEXT} {INSULT}", "en"), (None, INSULT.lower(), None)]
    )
    assert_same_rows(
        collect_without_conflicting_columns(
            drop_toxic(odd_documents.union(toxic_df), no_labels, weights)
        ),
        EDGE_CASE_DOCUMENTS,
    )


def test_calibration_selects_best_f1_threshold_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.55, 0.8), None: (0.02, 0.125)}
    rows = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20
    scored_df = create_local_frame(
        spark,
        [*rows, ("rare", 1, 0.01), ("rare", 0, 0.0)],
        "lang string, toxic int, score double",
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "en": 0.3,
        "de": 0.56,
        None: 0.12,
    }


def test_language_affects_threshold_but_not_score(spark, weights):
    """Only documents with a null language are labelled, half of them as toxic despite their benign text."""
    documents_df = create_documents_df(
        spark, [(n, "w1 w2", None if n else "de") for n in range(41)]
    )
    labels_df = create_local_frame(
        spark, [(n, n % 2) for n in range(1, 41)], LABEL_SCHEMA
    )
    rows = sorted(classify_toxicity(documents_df, labels_df, weights).collect())
    assert [row.score for row in rows] == pytest.approx([rows[0].score] * 41)
    assert [row[2:] for row in rows[:2]] == [
        (0.3, False),
        (int(100 * rows[0].score) / 100, True),
    ]


def test_training_sample_respects_size_limits(spark, monkeypatch):
    sampled_labels, original_fit = [], text_cnn.fit
    monkeypatch.setattr(
        text_cnn,
        "fit",
        lambda texts, labels, *args: sampled_labels.extend(labels)
        or original_fit(texts, labels, *args),
    )
    documents_df = create_documents_df(
        spark, [(n, f"{n:0{100 if n % 2 else 10}}") for n in range(60)]
    )
    labels_df = create_local_frame(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    train_classifier(documents_df, labels_df, 7, 350, text_cnn.TrainingConfig(steps=1))
    assert np.bincount(sampled_labels).tolist() == [7, 3]


def test_flags_nothing_when_labels_or_documents_are_empty(
    no_documents, no_labels, odd_documents
):
    assert (
        collect_without_conflicting_columns(drop_toxic(no_documents, no_labels)) == []
    )
    predictions = classify_toxicity(odd_documents, no_labels).collect()
    assert_same_rows(
        predictions,
        [(doc_id, 0.1, 0.3, False) for doc_id, *_ in EDGE_CASE_DOCUMENTS],
        tolerance=1e-6,
    )
