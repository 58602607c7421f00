"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each sample selects one term from a weighted set and a quantized level of its weight. Two sets produce the same
sample with probability equal to their generalised Jaccard similarity, sum(min weights) / sum(max weights).
A fingerprint has four hex digits per sample. All random draws are derived from term hashes, so
fingerprints need no shuffle and can be compared across runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelmood.llm.arrays import (
    LARGE_BATCH_BYTES,
    lengths_to_offsets,
    hash_strings,
    map_texts,
    segment_ids,
    splitmix64,
    split_words,
)

# Bounds the standard error of a similarity estimate at 1/16.
NUM_SAMPLES = 64

_DIGITS = 4
_TERM_BATCH_SIZE = 2**14


def text_fingerprint(
    text: Column | str, num_samples: int = NUM_SAMPLES, seed: int = 0
) -> Column:
    """Compute a fingerprint of a text's ASCII-lowercased words, weighted by term frequency.

    Null texts and texts without words produce all zeros, which match no sample of a text with words.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        doc_terms, counts = np.unique(
            segment_ids(words.lengths) << 32 | words.codes, return_counts=True
        )
        # Deduplicate (term, count) pairs so that texts can share their random draws.
        term_counts, term_indices = np.unique(
            doc_terms << 32 | counts, return_inverse=True
        )
        terms = hash_strings(words.vocabulary)[term_counts >> 32]
        weights = term_counts & 0xFFFFFFFF
        return _weighted_minhash(
            terms,
            weights,
            term_indices,
            np.bincount(doc_terms >> 32, minlength=len(texts)),
            num_samples,
            seed,
        )

    return map_texts(fingerprint_texts, text, "string", LARGE_BATCH_BYTES)


def weights_fingerprint(
    weights: Column | str, num_samples: int = NUM_SAMPLES, seed: int = 0
) -> Column:
    """Compute a fingerprint of a term-to-weight map, such as TF-IDF. Only positive, finite weights are used."""

    @F.arrow_udf("string")
    def fingerprint_terms(terms: pa.Array, values: pa.Array) -> pa.Array:
        set_sizes = pc.list_value_length(terms).fill_null(0).to_numpy()
        hashes = hash_strings(terms.flatten())
        return _weighted_minhash(
            hashes,
            values.flatten().to_numpy(),
            np.arange(len(hashes)),
            set_sizes,
            num_samples,
            seed,
        )

    valid_weights = F.map_filter(
        weights, lambda _, weight: (weight > 0) & (weight < float("inf"))
    ).cast("map<string,double>")
    return fingerprint_terms(F.map_keys(valid_weights), F.map_values(valid_weights))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of matching samples. Null unless both fingerprints have the same length."""
    left_samples, right_samples = (
        F.regexp_extract_all(side, F.lit("." * _DIGITS), 0) for side in (left, right)
    )
    matches = F.zip_with(left_samples, right_samples, lambda x, y: (x == y).cast("int"))
    return F.try_divide(
        F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) * _DIGITS, F.length(left)
    )


def _weighted_minhash(
    terms: np.ndarray,
    weights: np.ndarray,
    term_indices: np.ndarray,
    set_sizes: np.ndarray,
    num_samples: int,
    seed: int,
) -> pa.Array:
    """Compute one fingerprint per set. Sets are consecutive segments of `term_indices` with lengths `set_sizes`."""
    # Sort terms by hash so that their indices break ties consistently across batches.
    order = np.argsort(terms)
    terms = terms[order]
    log_weights = np.log(weights[order]).astype(np.float32)
    term_indices = np.argsort(order)[term_indices]
    is_nonempty = set_sizes > 0
    starts = lengths_to_offsets(set_sizes)[:-1][is_nonempty]
    # Positive floats sort like their bit patterns, so a (place, value) pair can be compared as a single integer.
    candidates = np.zeros(len(terms), [("place", "<u4"), ("value", "<f4")])
    candidates["place"] = np.arange(len(terms))
    levels = np.zeros(len(terms), np.float32)
    signatures = np.zeros((len(set_sizes), num_samples), ">u2")
    for sample, key in enumerate(
        splitmix64(
            np.arange(1, num_samples + 1, dtype=np.uint64) + (seed % 2**32 << 32)
        )
    ):
        for start in range(0, len(terms), _TERM_BATCH_SIZE):
            batch = slice(start, start + _TERM_BATCH_SIZE)
            candidates["value"][batch], levels[batch] = _sample_terms(
                terms[batch] ^ key, log_weights[batch]
            )
        min_indices = (
            np.minimum.reduceat(candidates.view("<i8").take(term_indices), starts)
            & 0xFFFFFFFF
        )
        sample_hashes = splitmix64(
            splitmix64(terms[min_indices] + key)
            + levels[min_indices].astype(np.int64).view(np.uint64)
        )
        signatures[is_nonempty, sample] = 1 + sample_hashes % (16**_DIGITS - 1)
    return pa.array(
        [signature.tobytes().hex() for signature in signatures], pa.string()
    )


def _sample_terms(
    keys: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's sample value and level. A set selects its minimum value. Notation follows the paper."""
    bits = splitmix64(keys)
    halves = [
        word.view("<u4")[half::2]
        for word in (bits, splitmix64(bits))
        for half in (0, 1)
    ]
    uniform = [
        ((half >> 9).view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
        for half in halves
    ]
    beta = ((halves[0] & 511) << 9 | halves[1] & 511).view(np.int32).astype(
        np.float32
    ) * 2.0**-18
    # The sum of two exponential variables follows Gamma(2, 1).
    r = -np.log(uniform[0] * uniform[1])
    c = -np.log(uniform[2] * uniform[3])
    level = np.floor(log_weights / r + beta)
    return c * np.exp(r * (beta - level - 1)), level
