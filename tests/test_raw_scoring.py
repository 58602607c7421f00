import numpy as np
import pytest

from parcelmood.ml import preparation, raw_scoring
from parcelmood.ml.raw_scoring import (
    OrderPreprocessor,
    score_raw_tables,
    train_on_history,
)
from parcelmood.plans import sql
from parcelmood.plans.reviews import StopLists, review_features
from parcelmood.scratch import materialize
from tests import brute_force, made_up
from tests.comparison import assert_same_rows, create_duckdb_connection

CATEGORICAL_COLUMNS = ["order_status", "customer_state", "price_bin", "payment_type"]
NEW_ORDERS = {
    **made_up.EDGE_CASE_ROWS,
    "shop_orders": [("quiet", "c9"), ("spoken", "c1")],
    "shop_customers": [("c1", 10, "va"), ("c9", None, "new state")],
    "order_items": [
        ("quiet", 1, "p9", "s9", None, None),
        ("spoken", 1, "p1", "s1", 7.0, 1.0),
    ],
    "order_payments": [("quiet", "new type", 1, 5.0)],
    "order_reviews": [("r", "spoken", None, None, "mine muito bom")] * 2,
}


def test_history_features_and_scores_match_reference_implementation(
    spark, tiny_tables, tmp_path
):
    train_on_history(spark, tiny_tables, f"{tmp_path}/model")
    scores = (
        score_raw_tables(spark, tiny_tables, f"{tmp_path}/model", str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    with create_duckdb_connection(tiny_tables) as connection:
        dataset = connection.sql(sql.FINAL_DATASET).df()
    one_hot = {
        f"{name}_{level}": dataset[name] == level
        for name in CATEGORICAL_COLUMNS
        for level in dataset[name].dropna()
    }
    non_feature_columns = [
        "order_id",
        "review_id",
        "review_score",
        "is_satisfied",
        *CATEGORICAL_COLUMNS,
    ]
    features = dataset.assign(**one_hot).drop(columns=non_feature_columns).astype(float)
    features = features.fillna(features.median())
    scaled = brute_force.standardize(features, features)
    beta = brute_force.fit_logistic_regression(scaled, dataset.is_satisfied)
    dataset["probability"] = brute_force.predict_probabilities(scaled, beta)

    merged = dataset.merge(scores.drop_duplicates(), on=["order_id", "review_id"])
    assert (
        len(merged) == len(dataset) < len(scores) and scores.probability.notna().all()
    )
    for name in scores.columns[2:]:
        if name in CATEGORICAL_COLUMNS:
            assert (merged[f"{name}_x"] == merged[f"{name}_y"]).all()
        else:
            np.testing.assert_allclose(
                merged[f"{name}_y"], merged[f"{name}_x"].astype(float), atol=1e-3
            )


def test_new_orders_are_scored_with_fitted_preprocessor(
    spark, odd_tables, tmp_path, distributed
):
    train_on_history(
        spark, odd_tables, f"{tmp_path}/model", StopLists(uncounted={"mine", "bom"})
    )
    preprocessor = OrderPreprocessor.load(spark, f"{tmp_path}/model")
    new_tables = made_up.write_tables(tmp_path / "new", NEW_ORDERS)
    scores = score_raw_tables(spark, new_tables, f"{tmp_path}/model", str(tmp_path))
    unreviewed, *reviewed = scores.orderBy("order_id").collect()
    assert (
        unreviewed.review_id,
        unreviewed.tfidf_norm,
        unreviewed.has_seller_distance,
    ) == (None, None, 0)
    assert (unreviewed.customer_state, unreviewed.payment_type) == ("other", "new type")
    assert unreviewed.total_price == preprocessor.transactions.medians["price"]
    assert unreviewed.avg_seller_distance_km == preprocessor.median_distance
    assert [
        (row.review_text_length, row.avg_seller_distance_km) for row in reviewed
    ] == [(1, 0)] * 2
    assert all(0 < row.probability < 1 for row in (unreviewed, *reviewed))


def test_probability_is_null_when_history_is_missing_a_class(
    spark, empty_tables, tmp_path
):
    train_on_history(spark, empty_tables, f"{tmp_path}/model")
    new_tables = made_up.write_tables(tmp_path / "new", NEW_ORDERS)
    scores = score_raw_tables(spark, new_tables, f"{tmp_path}/model", str(tmp_path))
    assert_same_rows(
        scores.select("order_id", "probability").collect(),
        [("quiet", None), *[("spoken", None)] * 2],
    )


@pytest.mark.parametrize(
    ("stop_lists", "expected"),
    [(StopLists(), (2, 1)), (StopLists((), {"bom", "muito"}), (3, 0))],
)
def test_review_features_use_custom_stop_lists(spark, tmp_path, stop_lists, expected):
    reviews = [("r", "spoken", 5, "muito", "bom bom")] * 5
    tables = made_up.write_tables(tmp_path, {**NEW_ORDERS, "order_reviews": reviews})
    features = review_features(spark, tables, stop_lists=stop_lists)
    assert set(features.select("review_text_length", "tfidf_norm").collect()) == {
        expected
    }


def test_training_materializes_features_once_with_row_id_as_only_id(
    spark, odd_tables, tmp_path, monkeypatch
):
    materialized = []
    for module in (raw_scoring, preparation):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized.append(materialize(df)) or materialized[-1],
        )
    train_on_history(spark, odd_tables, f"{tmp_path}/model")
    assert [
        [name for name in df.columns if name.endswith("_id")] for df in materialized
    ] == [["row_id"]]
    assert (
        materialized[0].select("row_id").distinct().count()
        == materialized[0].count()
        > 0
    )
