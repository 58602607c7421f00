"""Word feature hashing and feature selection for the embedding table."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelmood.llm.arrays import (
    to_binary_array,
    slice_by_size,
    hash_strings,
    segment_ids,
    get_string_buffers,
    split_words,
)

# Prefixes of these lengths are hashed alongside the whole word, so inflected forms share features.
STEM_LENGTHS = (4, 6)

_ASCII_SYMBOLS_TO_SPACE = np.array(
    [b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)], np.uint8
)
# The prior assumes that about 1 in 8,000 features is associated with the label.
_PRIOR_LOG_ODDS = -9.0
_MIN_RELEVANCE = 0.02


class HashedWords(NamedTuple):
    """Feature hashes per distinct word, the vocabulary index of each token, and the token count of each text."""

    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


class TrainingTexts(NamedTuple):
    """Sorted hashes of the selected features, their association with class 1, and each text's embedding rows per token."""

    features: np.ndarray
    leanings: np.ndarray
    rows: list[np.ndarray]


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize on ASCII whitespace and punctuation, lowercase, keep letters and digits, and hash words and stems."""
    data, offsets = get_string_buffers(texts)
    words = split_words(
        to_binary_array(_ASCII_SYMBOLS_TO_SPACE[data], offsets).cast(pa.string())
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    features = [hash_strings(normalized)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        features.append(
            hash_strings(stems.dictionary)[stems.indices.to_numpy()] + np.uint64(length)
        )
    return HashedWords(
        np.stack(features, axis=1).view(np.int64), words.codes, words.lengths
    )


def lookup_embedding_rows(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the 1-based embedding row of each hash. Hashes not in `features` map to row 0."""
    indices = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    return (indices + 1).reshape(hashes.shape)


def prepare_training_texts(
    texts: pa.Array, labels: np.ndarray, max_features: int
) -> TrainingTexts:
    """Select features whose frequency differs significantly between classes, and encode the texts with them.

    Within a text, a feature is counted once per distinct word that has it. Giving every rare word an
    embedding would let the network overfit by memorizing its few examples.
    """
    batches = [
        (batch_slice, hash_words(texts[batch_slice]))
        for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy(), 2**20)
    ]
    if len(np.unique(labels)) < 2:
        return TrainingTexts(np.zeros(0, np.int64), np.zeros(0), [])
    candidates = np.unique(
        np.concatenate([words.hashes.ravel() for _, words in batches])
    )
    counts = np.zeros((2, len(candidates)))
    for batch_slice, words in batches:
        text_word_pairs = np.unique(segment_ids(words.lengths) << 32 | words.codes)
        feature_indices = np.searchsorted(candidates, words.hashes)[
            text_word_pairs & 0xFFFFFFFF
        ]
        np.add.at(
            counts,
            (labels[batch_slice][text_word_pairs >> 32, None], feature_indices),
            1,
        )
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = class_proportions * counts.sum(axis=0)
    # Compare a model with per-class rates against one with a single pooled rate.
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    relevance = 1 / (1 + np.exp(-log_likelihood_ratio - _PRIOR_LOG_ODDS))
    selected = np.argsort(-log_likelihood_ratio, kind="stable")[:max_features]
    selected = np.sort(selected[relevance[selected] >= _MIN_RELEVANCE])
    log_rates = np.log(counts / class_proportions + 1)
    features = candidates[selected]
    weighted_log_ratios = (relevance * (log_rates[1] - log_rates[0]))[selected]
    embedding_rows = []
    for _, words in batches:
        embedding_rows += np.split(
            lookup_embedding_rows(features, words.hashes)[words.codes],
            np.cumsum(words.lengths)[:-1],
        )
    return TrainingTexts(features, weighted_log_ratios, embedding_rows)
