"""Test physical plan properties that matter only at scale, whose regressions would not show up in query results."""

import re

import pytest

from parcelmood.ml.model import LinearClassifier
from parcelmood.ml.preparation import stratified_split
from parcelmood.plans import distances, orders, reviews, transactions
from parcelmood.reports.transactions import price_bin_summary, satisfaction_by_lateness
from parcelmood.sources.tables import read_table
from parcelmood.streaming.scoring import score_messages


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        transactions.order_lines,
        orders.labelled_orders,
        distances.order_distance,
        price_bin_summary,
    ],
)
def test_large_inputs_avoid_broadcast_and_single_partition(
    spark, tiny_tables, distributed, plan_of, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python", plan_of(job(spark, tiny_tables))
    )


@pytest.mark.parametrize(
    "job", [reviews.review_text_cleaning, reviews.tfidf_weights, stratified_split]
)
def test_row_wise_transformations_do_not_shuffle(
    spark, tiny_tables, distributed, plan_of, job
):
    assert not re.search("Exchange|Python", plan_of(job(spark, tiny_tables)))


def test_scans_prune_unused_columns(spark, tiny_tables, plan_of):
    plan = plan_of(satisfaction_by_lateness(spark, tiny_tables))
    assert "ReadSchema: struct<order_id:string,review_score:int>" in plan


def test_request_scoring_avoids_shuffles_and_repeated_json_parsing(
    spark, tiny_tables, plan_of
):
    messages = read_table(spark, tiny_tables, "inference_requests")
    plan = plan_of(score_messages(messages, LinearClassifier([0.1] * 62, 0.0)))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("from_json(") == 3
