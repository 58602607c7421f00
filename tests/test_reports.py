import csv
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from parcelmood.reports import features, reviews, service, sql, transactions
from parcelmood.sources.tables import read_table
from tests import made_up
from tests.comparison import assert_all_match_sql, assert_matches_sql, assert_same_rows

EXACT_SECTIONS = [
    section
    for section in (*transactions.SECTIONS, *reviews.SECTIONS)
    if section is not reviews.geolocation_sample
]
EXPECTED_SQL = {
    report: getattr(sql, report.__name__.upper())
    for report in (
        *EXACT_SECTIONS,
        service.load_test_summary,
        service.load_test_history,
    )
}


@pytest.mark.parametrize(
    ("report", "sections", "counts"),
    [
        (
            transactions.transactions_report,
            transactions.SECTIONS,
            sql.TRANSACTIONS_REPORT,
        ),
        (reviews.reviews_report, reviews.SECTIONS, sql.REVIEWS_REPORT),
    ],
    ids=["transactions", "reviews"],
)
def test_published_sections_match_reference_sql(
    spark, small_tables, tmp_path, report, sections, counts
):
    assert_matches_sql(report(spark, small_tables, str(tmp_path)), counts, small_tables)
    for section in set(sections) & set(EXPECTED_SQL):
        assert_matches_sql(
            read_table(spark, str(tmp_path), section.__name__),
            EXPECTED_SQL[section],
            small_tables,
        )


def test_distributed_reports_match_reference_sql_on_edge_cases(
    spark, odd_tables, distributed
):
    assert_all_match_sql(spark, EXPECTED_SQL, odd_tables)


def test_reports_on_empty_tables(spark, empty_tables):
    assert_all_match_sql(spark, EXPECTED_SQL, empty_tables)


def test_counts_are_sorted_descending_and_scores_ascending(spark, tiny_tables):
    rows = transactions.value_counts(spark, tiny_tables).collect()
    assert [row.level for row in rows if row.column_name == "review_score"] == list(
        "12345"
    )
    payment_counts = [
        row.row_count for row in rows if row.column_name == "payment_type"
    ]
    assert payment_counts == sorted(payment_counts, reverse=True)


def test_geolocation_sample_keeps_all_rows_of_small_input(spark, odd_tables):
    points = read_table(spark, odd_tables, "geolocation").collect()
    assert_same_rows(reviews.geolocation_sample(spark, odd_tables).collect(), points)


def test_geolocation_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    points = [(n, float(n), None, "ko") for n in range(9000)] + [
        (None, 1.0, 1.0, "va")
    ] * 3000
    input_dirs = [
        made_up.write_tables(tmp_path / str(step), {"geolocation": points[::step]})
        for step in (1, -1)
    ]
    first, second = (
        Counter(reviews.geolocation_sample(spark, input_dir).collect())
        for input_dir in input_dirs
    )
    assert first == second and first.total() == 8000 and first <= Counter(points)
    assert first[points[-1]] == pytest.approx(2000, abs=100)


@pytest.mark.parametrize(
    "report", [service.load_test_summary, service.load_test_history]
)
def test_load_test_reports_are_written_as_csv(spark, small_tables, tmp_path, report):
    result = report(spark, small_tables, str(tmp_path))
    assert_matches_sql(result, EXPECTED_SQL[report], small_tables)
    part_files = tmp_path.glob(f"{report.__name__}.csv/*.csv")
    csv_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(csv_rows) == result.count()
    assert list(csv_rows[0]) == result.columns


def test_approximate_quartiles_are_within_rank_tolerance(spark, feature_tables):
    source = pd.read_parquet(f"{feature_tables}/processed_orders.parquet")
    profile = features.feature_quartiles_approx(spark, feature_tables).collect()
    assert sorted(row.feature for row in profile) == sorted(
        [*source.iloc[:, 5:].select_dtypes("number")] * 2
    )
    for row in profile:
        values = np.sort(
            source.loc[source.is_satisfied == row.is_satisfied, row.feature].dropna()
        )
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean == pytest.approx(values.mean())
        for estimate, fraction in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert (
                values[int((fraction - 0.001) * row.n) - 1]
                <= estimate
                <= values[int((fraction + 0.001) * row.n)]
            )
