"""A small convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of the embeddings of the word's hashed features. Filters of several widths are
convolved over the full text. K-max pooling keeps each filter's top activations, and a logistic output layer
maps them to a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelmood.llm.arrays import lengths_to_offsets, segment_ids
from parcelmood.llm.word_features import (
    TrainingTexts,
    lookup_embedding_rows,
    hash_words,
)

WIDTHS = (1, 2, 3)
POOLED = 3

Weights = dict[str, np.ndarray]

_GAP = max(WIDTHS) - 1
_POSITIONS_AT_ONCE = 2**14
# Positive floats sort in the same order as their bit patterns, so each pair can be compared as one 64-bit integer.
_RESPONSE = np.dtype([("position", "<u4"), ("response", "<f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    dimensions: int = 8
    filters_per_width: int = 4
    max_features: int = 2**14
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.005
    weight_decay: float = 0.1
    word_dropout: float = 0.1
    seed: int = 0


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Score each text. Sums use double precision so that a text's position in the batch does not affect its score."""
    hashes, codes, lengths = hash_words(texts)
    vectors = weights["embeddings"][
        lookup_embedding_rows(weights["features"], hashes)
    ].sum(axis=1)
    vectors = np.concatenate([weights["embeddings"][:1], vectors], dtype=float)
    return _probabilities(
        weights, _pool(weights, vectors, *_pad_texts(codes + 1, lengths))[0]
    )


def fit(
    texts: TrainingTexts, labels: np.ndarray, prior: float, config: TrainingConfig
) -> Weights:
    """Train with Adam on class-balanced batches, reweighted to match the positive-class `prior`.

    One embedding dimension is initialized with each feature's class polarity, and one filter is initialized to
    read that dimension (Li et al., 2017). This lets the model learn from few labels without overfitting.
    """
    rng = np.random.default_rng(config.seed)
    weights = _initialize_weights(texts.leanings, prior, config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    samples_per_class = max(1, config.texts_per_step // 2)
    sample_weights = (
        np.repeat([1 - prior, prior], samples_per_class) / samples_per_class
    )
    moments = {
        name: np.zeros((2, *value.shape), np.float32) for name, value in weights.items()
    }
    for step in range(1, config.steps + 1 if all(map(len, class_indices)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, samples_per_class) for indices in class_indices]
        )
        feature_ids = np.concatenate([texts.rows[index] for index in batch_indices])
        feature_ids[rng.random(len(feature_ids)) < config.word_dropout] = 0
        lengths = np.array([len(texts.rows[index]) for index in batch_indices])
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in compute_gradients(
            weights, feature_ids, lengths, labels[batch_indices], sample_weights
        ).items():
            exp_avg, exp_avg_sq = moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            weights[name] -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-4)
            )
        for name in ("embeddings", "filters"):
            weights[name] *= 1 - lr * config.weight_decay
    return {**weights, "features": texts.features}


def compute_gradients(
    weights: Weights,
    feature_ids: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Weights:
    """Compute gradients of the weighted log loss. Only windows selected by pooling contribute."""
    feature_ids = np.concatenate(
        [np.zeros((1, feature_ids.shape[1]), feature_ids.dtype), feature_ids]
    )
    vectors = weights["embeddings"][feature_ids].sum(axis=1)
    sequence, window_counts = _pad_texts(np.arange(1, len(feature_ids)), lengths)
    pooled, positions = _pool(weights, vectors, sequence, window_counts)
    grad_logits = sample_weights * (_probabilities(weights, pooled) - labels)
    grad_conv = grad_logits[:, None, None] * weights["output"] * (pooled > 0)
    windows = sequence[positions[..., None] + np.arange(_GAP + 1)]
    grad_embeddings = np.zeros_like(weights["embeddings"])
    grad_words = grad_conv[..., None, None] * weights["filters"][:, None]
    np.add.at(
        grad_embeddings,
        feature_ids[windows],
        grad_words[..., None, :].astype(np.float32),
    )
    grad_embeddings[0] = 0
    return {
        "embeddings": grad_embeddings,
        "filters": np.einsum("tfp,tfpwd->fwd", grad_conv, vectors[windows])
        * _filter_mask(len(weights["filters"])),
        "filter_bias": grad_conv.sum(axis=(0, 2)),
        "output": np.einsum("t,tfp->fp", grad_logits, pooled),
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _initialize_weights(
    polarities: np.ndarray,
    prior: float,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Weights:
    num_filters = config.filters_per_width * len(WIDTHS)
    embeddings = rng.normal(0, 0.01, (len(polarities) + 1, config.dimensions))
    embeddings[0], embeddings[1:, 0] = 0, polarities / np.abs(polarities).max(initial=1)
    filters = rng.normal(
        0, 0.1, (num_filters, _GAP + 1, config.dimensions)
    ) * _filter_mask(num_filters)
    output = np.zeros((num_filters, POOLED))
    filters[0, 0, 0], output[0] = 2, 1
    weights = {
        "embeddings": embeddings,
        "filters": filters,
        "filter_bias": np.zeros(num_filters),
        "output": output,
    }
    weights["output_bias"] = np.array([np.log(prior / (1 - prior))])
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _filter_mask(filters: int) -> np.ndarray:
    """Return a mask of the window positions each filter covers, which keeps weights beyond its width at zero."""
    return (np.arange(_GAP + 1) < np.repeat(WIDTHS, filters // len(WIDTHS))[:, None])[
        ..., None
    ]


def _pad_texts(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad each text so no window spans two texts. Return the padded sequence and per-text window counts."""
    sequence = np.zeros(len(words) + _GAP * (len(lengths) + 1), np.int32)
    sequence[np.arange(len(words)) + _GAP * (segment_ids(lengths) + 1)] = words
    return sequence, lengths + _GAP


def _pool(
    weights: Weights,
    vectors: np.ndarray,
    sequence: np.ndarray,
    window_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ReLU activations for each text and filter, along with their window start positions."""
    candidates, text_indices = map(
        list,
        zip(
            *_iter_pooling_candidates(
                weights, vectors, sequence, lengths_to_offsets(window_counts)
            )
        ),
    )
    starts = (
        np.searchsorted(np.concatenate(text_indices), np.arange(len(window_counts)))
        * POOLED
    )
    merged = np.concatenate(candidates, axis=1).reshape(len(weights["filters"]), -1)
    top_activations = _pop_top_activations(merged, starts).swapaxes(0, 1)
    return np.maximum(top_activations["response"], 0), top_activations["position"]


def _iter_pooling_candidates(
    weights: Weights, vectors: np.ndarray, sequence: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Convolve in chunks, yielding the top activations and indices of the texts that overlap each chunk."""
    filters = weights["filters"].reshape(len(weights["filters"]), -1)
    for start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
        end = min(start + _POSITIONS_AT_ONCE, offsets[-1])
        words = np.lib.stride_tricks.sliding_window_view(
            sequence[start : end + _GAP], _GAP + 1
        )
        windows = vectors.take(words, axis=0).reshape(end - start, -1)
        activations = np.empty((len(filters), end - start), _RESPONSE)
        activations["response"] = filters @ windows.T + weights["filter_bias"][:, None]
        activations["position"] = np.arange(start, end)
        text_indices = np.arange(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        yield _pop_top_activations(
            activations, np.maximum(offsets[text_indices] - start, 0)
        ), text_indices


def _pop_top_activations(activations: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Extract the top `POOLED` activations per filter and column segment. Modifies `activations` in place."""
    keys = activations.view("<i8")
    sizes = np.diff(starts, append=activations.shape[1])
    maxima = []
    for _ in range(POOLED):
        if maxima:
            keys[keys == np.repeat(maxima[-1], sizes, axis=1)] = 0
        maxima.append(np.maximum.reduceat(keys, starts, axis=1))
    return np.stack(maxima, axis=2).view(_RESPONSE)


def _probabilities(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    logits = (
        np.einsum("tfp,fp->t", pooled.astype(float), weights["output"])
        + weights["output_bias"]
    )
    return 0.5 + 0.5 * np.tanh(logits / 2)
