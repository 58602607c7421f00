import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelmood.operators import quantiles as module
from parcelmood.operators.frames import create_local_frame
from parcelmood.operators.imputation import exact_medians, fill_with_indicator
from parcelmood.operators.quantiles import (
    equal_frequency_bins,
    order_statistics,
    quantiles,
)
from tests.comparison import assert_same_rows

FRACTIONS = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "tail": 0.999, "highest": 1.0}
RNG = np.random.default_rng(7)
GROUPS = {
    "spread": RNG.normal(size=3000) * 1000,
    "one third equal": np.concatenate([np.full(1000, 2.5), RNG.exponential(3, 2000)]),
    "far from zero": 1e15 + RNG.integers(0, 4000, 1500) / 8,
    "extreme": np.array([-1e308, -1e300, -5e-324, 0.0, 1e-310, 1e295, 1e299, 1e307]),
    "single": np.array([4.0]),
    None: np.array([1.0, 1.0000001, 1.0000002, 4.0]),
}


@pytest.fixture
def values(spark):
    rows = [(name, value) for name, group in GROUPS.items() for value in group]
    return create_local_frame(
        spark, [*rows, ("spread", None), ("no values", None)], "name string, x double"
    )


def assert_matches_numpy_quantiles(result):
    expected = [
        (name, *np.quantile(group, list(FRACTIONS.values())).tolist())
        for name, group in GROUPS.items()
    ]
    assert_same_rows(result.collect(), expected, tolerance=1e-15)


def test_quantiles_match_numpy(values, either_plan):
    assert_matches_numpy_quantiles(quantiles(values, "x", FRACTIONS, ["name"]))


def test_quantiles_match_numpy_after_all_passes_without_broadcast(
    values, distributed, monkeypatch
):
    monkeypatch.setattr(module, "RESOLVED_BAND_ROWS", 1)
    monkeypatch.setattr(module, "MAX_BROADCAST_BANDS", 0)
    assert_matches_numpy_quantiles(quantiles(values, "x", FRACTIONS, ["name"]))


def test_order_statistics_match_sorted_values(values, either_plan):
    result = order_statistics(
        values, "x", lambda size: F.array(F.floor(size / 3), size - 1, size), ["name"]
    )
    expected = [
        (name, rank_no, sorted(group.tolist())[rank])
        for name, group in GROUPS.items()
        for rank_no, rank in enumerate([len(group) // 3, len(group) - 1])
    ]
    assert_same_rows(result.collect(), expected, tolerance=0)


def test_bins_have_equal_frequency_and_rare_value_gets_separate_bin(spark):
    rows = [*(("even", n) for n in range(400)), *[("flag", 0)] * 999, ("flag", 1)]
    bins = equal_frequency_bins(
        create_local_frame(spark, rows, "name string, x int"), "x", 4, ["name"]
    )
    uniform_bins = [("even", upper_bound, 100) for upper_bound in (99, 199, 299, 399)]
    assert sorted(bins.collect()) == [*uniform_bins, ("flag", 0, 999), ("flag", 1, 1)]


def test_nulls_are_imputed_with_median(spark, either_plan):
    df = create_local_frame(
        spark,
        [(1, None), (2, None), (3, None), (4, None), (None, None)],
        "x int, nothing double",
    )
    assert exact_medians(df, ["x", "nothing"]) == {"x": 2.5, "nothing": None}
    imputed_df = fill_with_indicator(df.select("x"), "x", "had_x")
    assert sorted(imputed_df.collect()) == [(1, 1), (2, 1), (2.5, 0), (3, 1), (4, 1)]
