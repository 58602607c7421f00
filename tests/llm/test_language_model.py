import math
from collections import Counter

import pytest

from parcelmood.llm import queries, sql
from parcelmood.llm.language_model import (
    NgramModel,
    count_ngrams,
    score_corpus,
    score_documents,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text


def words_of(text):
    return tuple((text or "").encode().lower().split())


def ngram_counts(texts, order):
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(words_of, texts):
        counts.update(
            words[end - n : end]
            for end in range(1, len(words) + 1)
            for n in range(min(order, end) + 1)
        )
    return counts


def expected_score(text, get_count, order):
    words = words_of(text)
    log_score = 0.0
    num_unknown = 0
    num_full_matches = 0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        backoff_factor = 1.0
        while ngram and not get_count(ngram):
            ngram = ngram[1:]
            backoff_factor = backoff_factor * 0.4
        log_score += math.log10(
            backoff_factor
            * (
                get_count(ngram) / get_count(ngram[:-1])
                if ngram
                else 1 / max(get_count(()), 1)
            )
        )
        num_unknown = num_unknown + (not ngram)
        num_full_matches = num_full_matches + (backoff_factor == 1)
    return (
        len(words),
        num_unknown,
        num_full_matches,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def test_backoff_scores_match_reference_sql(spark, tiny_tables):
    assert_matches_sql(
        queries.backoff_scores(spark, tiny_tables), sql.BACKOFF_SCORES, tiny_tables
    )


def test_scores_edge_case_documents_with_leave_one_out_counts(
    spark, odd_documents, many_tasks
):
    corpus_counts = ngram_counts([row[1] for row in EDGE_CASE_DOCUMENTS], 3)
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        expected.append(
            (
                doc_id,
                *expected_score(
                    text, (corpus_counts - ngram_counts([text], 3)).__getitem__, 3
                ),
            )
        )
    original_conf = spark.conf.getAll
    assert_same_rows(score_corpus(odd_documents).collect(), expected)
    assert spark.conf.getAll == original_conf


def test_score_corpus_adds_one_shuffle_per_ngram_order(spark, many_tasks):
    # Synthetic rows: IDs are null or duplicated, and no trigram repeats, so the trigram table is empty.
    rows = [(1, "a b c"), (1, "a b d a"), (None, "b c e"), (None, None), (2, "")]

    def count_shuffles(order):
        counts = ngram_counts([text for _, text in rows], order)
        expected = [
            (
                doc_id,
                *expected_score(
                    text, (counts - ngram_counts([text], order)).__getitem__, order
                ),
            )
            for doc_id, text in rows
        ]
        start_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
        assert_same_rows(
            score_corpus(create_documents_df(spark, rows), order).collect(), expected
        )
        return spark.sparkContext._jsc.sc().newShuffleId() - start_shuffle_id

    assert count_shuffles(3) - count_shuffles(1) == 2


def test_saved_model_scores_another_corpus(spark, tmp_path):
    corpus = [generate_text(n, 300, vocabulary=12) for n in range(5)]
    count_ngrams(create_documents_df(spark, enumerate(corpus)), str(tmp_path), order=4)
    model = NgramModel.load(spark, str(tmp_path))
    counts = ngram_counts(corpus, 4)
    assert model.counts(spark, 4).count() == sum(len(ngram) == 4 for ngram in counts)
    texts = [corpus[0], generate_text(9, 300, vocabulary=30), "never seen"]
    rows = sorted(
        score_documents(create_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert_same_rows(
        rows,
        [
            (n, *expected_score(text, counts.__getitem__, 4))
            for n, text in enumerate(texts)
        ],
    )
    assert rows[0].perplexity < rows[1].perplexity < rows[2].perplexity


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_corpus_without_words(spark, rows):
    assert score_corpus(create_documents_df(spark, rows), order=2).collect() == [
        (1, 0, 0, 0, 0.0, None)
    ] * len(rows)
