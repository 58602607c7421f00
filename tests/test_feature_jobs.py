import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from parcelmood.operators import joins
from parcelmood.operators.quality import QualityError
from parcelmood.plans import (
    assembly,
    distances,
    gates,
    orders,
    reviews,
    sql,
    transactions,
)
from parcelmood.plans.daily import run_daily_build
from parcelmood.scratch import cached
from parcelmood.sources.dataset import origin
from parcelmood.sources.lake import Lake
from tests import made_up
from tests.comparison import (
    assert_all_match_sql,
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)

EXPECTED_SQL = {
    assembly.final_dataset: sql.FINAL_DATASET,
    transactions.transaction_features: sql.TRANSACTION_FEATURES,
    transactions.one_hot_categories: sql.ONE_HOT_CATEGORIES,
    reviews.review_features: sql.REVIEW_FEATURES,
    reviews.review_text_cleaning: sql.REVIEW_TEXT_CLEANING,
    reviews.review_vocabulary: sql.REVIEW_VOCABULARY,
    reviews.tfidf_weights: sql.TFIDF_WEIGHTS,
    orders.payment_rollup: sql.PAYMENT_ROLLUP,
    orders.item_enrichment: sql.ITEM_ENRICHMENT,
    orders.labelled_orders: sql.LABELLED_ORDERS,
    distances.zip_centroids: sql.ZIP_CENTROIDS,
    distances.item_distances: sql.ITEM_DISTANCES,
    distances.order_distance: sql.ORDER_DISTANCE,
    gates.staging_gates: sql.STAGING_GATES,
    gates.dataset_validation: sql.DATASET_VALIDATION,
}


def test_jobs_match_reference_sql(spark, tiny_tables):
    assert_all_match_sql(spark, EXPECTED_SQL, tiny_tables)


def test_distributed_jobs_match_reference_sql_on_edge_cases(
    spark, odd_tables, distributed
):
    assert_all_match_sql(spark, EXPECTED_SQL, odd_tables)


def test_empty_tables_yield_empty_features_and_fail_final_dataset(spark, empty_tables):
    staging_sql = {
        job: query
        for job, query in EXPECTED_SQL.items()
        if job is not assembly.final_dataset
    }
    assert_all_match_sql(spark, staging_sql, empty_tables)
    with pytest.raises(QualityError, match="transactions: not_empty"):
        assembly.final_dataset(spark, empty_tables)


def test_enforced_quality_gates_raise_only_on_failure(spark, odd_tables):
    assert gates.staging_gates(spark, odd_tables, enforcing=True).count() == 6
    with pytest.raises(QualityError, match=r"non_negative\(total_price\) = 3"):
        gates.dataset_validation(spark, odd_tables, enforcing=True)


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_approx_median_imputes_only_missing_values(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    imputed_pdf = (
        transactions.impute_median_approx(spark, tables_dir).toArrow().to_pandas()
    )
    with create_duckdb_connection(tables_dir) as connection:
        source_pdf = connection.sql(
            f"FROM {sql.ITEMS} LEFT JOIN {sql.PRODUCTS} USING (product_id)"
        ).df()
    imputed_pdf, source_pdf = (
        pdf.sort_values(["order_id", "order_item_id"], ignore_index=True)
        for pdf in (imputed_pdf, source_pdf)
    )
    numeric_columns = list(imputed_pdf.columns[2:-1])
    assert (
        imputed_pdf.missing_values == source_pdf[numeric_columns].isna().sum(axis=1)
    ).all()
    for column in numeric_columns:
        not_null = source_pdf[column].notna()
        assert (imputed_pdf[column][not_null] == source_pdf[column][not_null]).all()
        if not_null.any():
            bounds = np.quantile(
                source_pdf[column][not_null], [0.499, 0.501], method="inverted_cdf"
            )
            assert imputed_pdf[column][~not_null].between(*bounds).all()
        else:
            assert imputed_pdf[column].isna().all()


def test_daily_build_is_idempotent_and_does_not_publish_on_quality_failure(
    spark, odd_tables, tmp_path
):
    root = tmp_path / "lake"
    lake = Lake(spark, str(root))
    made_up.write_rows(
        root / "inbox/one.parquet",
        "processed_orders",
        [(1, 1, "plain"), (2, 1, "new"), (3, 1, "new")],
    )

    def read_published_rows():
        return (
            lake.dataset.read()
            .select("order_id", origin(), "total_price", "payment_type_card")
            .collect()
        )

    run_daily_build(spark, lake.root, odd_tables)
    first_run_rows = read_published_rows()
    assert [row.order_id for row in first_run_rows if row.origin == "increment"] == [
        "new",
        "new",
    ]
    assert ("plain", "initial", 1000.0, 1) in first_run_rows
    assert {row.order_id for row in lake.dataset.index().read().collect()} == {
        row.order_id for row in first_run_rows
    }
    assert [
        row.review_id for row in lake.staged(reviews.REJECTED_REVIEWS).collect()
    ] == ["r3"]
    assert {path.name for path in (root / "preview").iterdir()} == {
        "transactions.csv",
        "reviews.csv",
    }

    run_daily_build(spark, lake.root, odd_tables)
    assert_same_rows(read_published_rows(), first_run_rows)

    negative_price_tables = {
        **made_up.EDGE_CASE_ROWS,
        "order_items": [("plain", 1, "p1", "s1", -5.0, 1.0)],
    }
    made_up.write_rows(
        root / "inbox/two.parquet", "processed_orders", [(4, 2, "newer")]
    )
    with pytest.raises(QualityError, match="bad_price"):
        run_daily_build(
            spark,
            lake.root,
            made_up.write_tables(tmp_path / "refund", negative_price_tables),
        )
    assert_same_rows(read_published_rows(), first_run_rows)
    assert [pending_file.name for pending_file in lake.inbox.pending()] == [
        "two.parquet"
    ]


def test_skewed_keys_are_detected_once_per_column_per_build(
    spark, distributed, tmp_path, monkeypatch
):
    original_heavy_keys, calls = joins.heavy_keys, []

    def spy_heavy_keys(fact_df, key):
        skewed_keys = original_heavy_keys(fact_df, key)
        calls.append((key, skewed_keys))
        return skewed_keys

    def run_build(name, extra_rows):
        calls.clear()
        tables = {
            table: [*base_rows, *extra_rows.get(table, ())]
            for table, base_rows in made_up.EDGE_CASE_ROWS.items()
        }
        lake = Lake(
            spark, str(tmp_path / "lake"), made_up.write_tables(tmp_path / name, tables)
        )
        published_df = run_daily_build(spark, lake.root, lake.raw_dir).drop("batch_id")
        decoded_df = transactions.TransactionState.load(lake).encoding.decode(
            published_df
        )
        assert_matches_sql(decoded_df, sql.FINAL_DATASET, lake.raw_dir)
        return sorted(
            (key, "bulk" in skewed_keys)
            for key, skewed_keys in calls
            if key in ("order_id", "customer_id")
        )

    monkeypatch.setattr(joins, "heavy_keys", spy_heavy_keys)
    # Synthetic data: an order with a null customer and duplicate items with null product and seller IDs.
    order_rows = {
        "shop_orders": [("bulk",)],
        "order_reviews": [("again", "bulk", 5)] * 30,
    }
    item_rows = {
        "order_items": [("bulk", n // 2, None, None, 2.0, 1.0) for n in range(60)]
    }
    assert run_build("first", order_rows | item_rows) == [
        ("customer_id", False),
        ("order_id", True),
        ("order_id", True),
    ]
    assert run_build("second", order_rows) == [
        ("customer_id", False),
        ("order_id", False),
        ("order_id", True),
    ]


def test_only_one_job_materializes_order_lines_cache(spark, odd_tables, monkeypatch):
    cache_loaded_states = []

    def track_cache_state(fit_fn):
        def wrapper(lines_df, *args):
            cache_entry = (
                spark._jsparkSession.sharedState()
                .cacheManager()
                .lookupCachedData(lines_df._jdf)
                .get()
            )
            cache_loaded_states.append(
                cache_entry.cachedRepresentation()
                .cacheBuilder()
                .isCachedColumnBuffersLoaded()
            )
            return fit_fn(lines_df, *args)

        return wrapper

    for name in ("fit_categories", "exact_medians"):
        monkeypatch.setattr(
            transactions, name, track_cache_state(getattr(transactions, name))
        )
    with cached(transactions.order_lines(spark, odd_tables)) as lines_df:
        transactions.TransactionState.fit(lines_df)
    assert cache_loaded_states == [False, True]


def test_transactions_preview_cutoff_requires_no_file_scan(
    spark, distributed, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    scanned_files = []
    original_first = dataframe_cls.first

    def spy_first(df):
        scanned_files.extend(df.inputFiles())
        return original_first(df)

    monkeypatch.setattr(dataframe_cls, "first", spy_first)
    # Synthetic data: more null order IDs than the preview row limit, plus one duplicate ID.
    order_ids = [*[None] * 60, "o00", *(f"o{n:02d}" for n in range(70))]
    tables = {
        **made_up.EDGE_CASE_ROWS,
        "shop_orders": [(order_id,) for order_id in order_ids],
    }
    lake = Lake(
        spark, str(tmp_path / "lake"), made_up.write_tables(tmp_path / "raw", tables)
    )
    transactions.stage_transactions(lake)
    assert scanned_files == []
    preview_df = spark.read.csv(f"{lake.preview_dir}/transactions.csv", header=True)
    assert [row.order_id for row in preview_df.collect()] == order_ids[60:110]


def test_user_models_can_still_score_after_build(spark, odd_tables):
    """A fitted model serializes its session via its summary, which fails if the session has used an `Observation`."""
    dataset_df = assembly.final_dataset(spark, odd_tables)
    train_df = dataset_df.select(
        "is_satisfied", array_to_vector(F.array("items_count"))
    ).toDF("label", "features")
    scored_df = (
        RandomForestClassifier(numTrees=1, maxDepth=1).fit(train_df).transform(train_df)
    )
    assert len(scored_df.collect()) == dataset_df.count()


def test_daily_build_fails_fast_and_lists_missing_tables(spark, tmp_path):
    raw_dir = made_up.write_tables(tmp_path / "raw", {"shop_orders": []})
    with pytest.raises(
        FileNotFoundError, match="order_items.parquet.*geolocation.parquet"
    ):
        run_daily_build(spark, str(tmp_path / "lake"), raw_dir)
    assert not (tmp_path / "lake").exists()
