from collections import Counter

import numpy as np
import pytest

from parcelmood.llm.fingerprints import (
    NUM_SAMPLES,
    estimate_similarity,
    text_fingerprint,
    weights_fingerprint,
)
from parcelmood.operators.frames import create_local_frame
from tests.llm.made_up import LONG_TEXT, generate_text


def generalised_jaccard(left, right):
    return (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()


def test_sample_collision_rate_approximates_generalised_jaccard(spark):
    pairs = [
        (
            generate_text(n, 200),
            f"{generate_text(n, 20 * n)} {generate_text(99, 200 - 20 * n)}",
        )
        for n in range(11)
    ]
    pairs += [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a", "a a a"),
        ("a b", "c d"),
        (LONG_TEXT, LONG_TEXT[:100_000]),
    ]
    pairs_df = create_local_frame(spark, pairs, "one string, other string").coalesce(2)
    estimates = pairs_df.select(
        estimate_similarity(
            text_fingerprint("one", 2048), text_fingerprint("other", 2048)
        )
    ).collect()
    errors = np.ravel(estimates) - [
        generalised_jaccard(left.split(), right.split()) for left, right in pairs
    ]
    assert np.abs(errors).max() < 0.04 and abs(errors.mean()) < 0.015


def test_supports_fractional_weights_and_ignores_invalid_weights(spark):
    left = {"a": 0.1, "b": 2.5, "c": 0.7}
    right = {"a": 0.4, "b": 1.5, "d": 0.001}
    invalid_weights = {"w": None, "x": 0.0, "y": float("nan"), "z": -1.0}
    rows = [(left, right), (left, left | invalid_weights), (None, invalid_weights)]
    weights_df = create_local_frame(
        spark, rows, "one map<string,double>, other map<string,double>"
    ).coalesce(1)
    estimates = weights_df.select(
        estimate_similarity(
            weights_fingerprint("one", 2048), weights_fingerprint("other", 2048)
        )
    ).collect()
    assert np.ravel(estimates) == pytest.approx(
        [generalised_jaccard(left, right), 1, 1], abs=0.04
    )


def test_fingerprint_depends_only_on_text(odd_documents):
    single_partition, repartitioned = (
        set(df.select("text", text_fingerprint("text")).collect())
        for df in (odd_documents.coalesce(1), odd_documents.repartition(7))
    )
    fingerprints = dict(single_partition)
    assert single_partition == repartitioned and len(fingerprints) == len(
        single_partition
    )
    assert {fingerprints[None], fingerprints[""], fingerprints[" \t\n\x0b\x0c\r"]} == {
        "0000" * NUM_SAMPLES
    }
    assert len(set(fingerprints.values())) >= len(fingerprints) - 3


def test_similarity_is_null_for_null_or_unequal_length_fingerprints(spark):
    rows = [("0001ffff", "0001fffe"), ("0001", None), ("0001", "0001ffff")]
    fingerprints_df = create_local_frame(
        spark, rows, "one string, other string"
    ).coalesce(1)
    assert fingerprints_df.select(estimate_similarity("one", "other")).collect() == [
        (0.5,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_fingerprints(no_documents):
    assert no_documents.select(text_fingerprint("text")).collect() == []
