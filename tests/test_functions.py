import math
import unicodedata
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelmood.functions import latency, numbers, orders, stopwords, text, times
from parcelmood.functions.geo import haversine_km
from parcelmood.functions.literals import double_array, sql_sum, sql_text
from parcelmood.operators.frames import create_local_frame


def evaluate(spark, column_fn, schema, rows):
    """Call `column_fn` with the input columns as arguments and return the result for each row."""
    df = create_local_frame(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [
        value for (value,) in df.select(column_fn(*map(F.col, df.columns))).collect()
    ]


def test_parse_time_accepts_only_one_format(spark):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-1-1 10:00:00",
        "pending",
        None,
    ]
    invalid += [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        " 2024-01-01 10:00:00",
        "0000-00-00 00:00:00",
    ]
    parsed = evaluate(
        spark, times.parse_time, "t string", ["2024-03-10 02:30:00", *invalid]
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30), *[None] * len(invalid)]


def test_time_differences_floor_days_and_ignore_dst(spark):
    intervals = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)),
        (datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 11)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30)),
        (None, datetime(2024, 1, 1)),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, times.days_between, schema, intervals) == [0, -1, 1, None]
    assert evaluate(spark, times.hours_between, schema, intervals) == [2, -1, 24, None]


def test_strips_accents_across_unicode_scripts(spark):
    samples = [
        "não está nº",
        "não",
        "καλά йод",
        "한국어",
        "ﬁ m² Ł ß",
        "❤️",
        "কোন",
        "が",
    ]
    expected = [
        "".join(
            char
            for char in unicodedata.normalize("NFD", sample)
            if unicodedata.category(char) != "Mn"
        )
        for sample in samples
    ]
    assert evaluate(spark, text.strip_accents, "t string", [*samples, None]) == [
        *expected,
        "",
    ]


def test_tokens_keep_punctuation_and_terms_do_not(spark):
    samples = ["de de, bom bom x", "straße m² 👍 👍👍 a_b", " "]
    assert evaluate(
        spark, lambda t: text.content_token_count(t, {"de"}), "t string", samples
    ) == [3, 4, 0]
    assert evaluate(spark, lambda t: text.terms(t, {"de"}), "t string", samples) == [
        ["bom", "bom"],
        ["straße", "m²", "a_b"],
        [],
    ]


def test_has_content_is_false_for_blank_or_null_text(spark):
    assert evaluate(spark, text.has_content, "t string", ["\t \n", "", None, " ."]) == [
        False,
        False,
        False,
        True,
    ]


def test_stopword_list_sizes():
    stopword_lists = (
        stopwords.PORTUGUESE_SHORT,
        stopwords.PORTUGUESE_FULL,
        stopwords.ENGLISH,
    )
    assert [len(words) for words in stopword_lists] == [103, 111, 45]


def test_haversine(spark):
    pairs = [
        (0.0, 0.0, 0.0, 1.0),
        (10.0, 20.0, 10.0, 20.0),
        (8.0, 0.0, -8.0, 180.0),
        (0.0, None, 0.0, 1.0),
    ]
    one_degree, same_point, antipode, missing = evaluate(
        spark, haversine_km, "a double, b double, c double, d double", pairs
    )
    assert one_degree == pytest.approx(111.195, abs=1e-3)
    assert antipode == pytest.approx(math.pi * 6371)
    assert (same_point, missing) == (0, None)


def test_price_bins_include_upper_bound(spark):
    bins = evaluate(
        spark,
        orders.price_bin,
        "p double",
        [None, -1.0, 0.0, 50.0, 50.01, 150.0, 500.0, 500.01],
    )
    assert bins == [None, None, None, "low", "medium", "medium", "high", "premium"]


def test_null_scores_and_delays_map_to_zero(spark):
    assert evaluate(spark, orders.satisfaction_label, "s int", [3, 4, None]) == [
        0,
        1,
        0,
    ]
    assert evaluate(spark, orders.late_flag, "d int", [0, 1, None]) == [0, 1, 0]


def test_clipped_freight_ratio_is_null_for_null_price(spark):
    amounts = [(5.0, 0.5), (5.0, 10.0), (5.0, None)]
    assert evaluate(
        spark, orders.clipped_freight_ratio, "f double, p double", amounts
    ) == [5, 0.5, None]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 1.015, -0.375, 2.675]
    assert evaluate(
        spark, lambda x: numbers.round_half_even(x, 2), "x double", values
    ) == list(np.round(values, 2))


@pytest.mark.parametrize("bits", [11, 25, 39])
def test_quantization_preserves_sort_order_of_doubles(spark, bits):
    rng = np.random.default_rng(1)
    wide_range_values = rng.normal(size=2000) * 10.0 ** rng.integers(-320, 300, 2000)
    values = sorted(
        [
            *wide_range_values,
            *(1 + rng.random(2000) * 2.0 ** (3 - bits)),
            -math.inf,
            0.0,
            math.inf,
        ]
    )
    quantized = evaluate(
        spark, lambda x: numbers.to_significant_bits(x, bits), "x double", values
    )
    assert quantized == sorted(quantized)
    assert len(set(quantized)) < 2100


def test_bucket_quantiles_interpolate_and_clamp_to_last_bound(spark):
    rows = [*[("even", 0.02)] * 10, ("slow", 11.0), ("first", 0.0), ("none", None)]
    count_exprs = [
        expr.alias(name) for name, expr in latency.bucket_counts(F.col("s")).items()
    ]
    buckets_df = (
        create_local_frame(spark, rows, "g string, s double")
        .groupBy("g")
        .agg(*count_exprs)
    )
    medians = dict(buckets_df.select("g", latency.bucket_quantile(0.5)).collect())
    assert medians == {
        "even": pytest.approx(0.0175),
        "slow": 10,
        "first": 0.0025,
        "none": None,
    }


def test_literals_round_trip_through_sql(spark):
    special_chars = "it's \\ ${spark.app.name} \n`"
    doubles = [0.1, -1e-300, 1e22, math.inf]
    long_sum_sql = sql_sum(["1"] * 3000)
    row = (
        spark.range(1)
        .select(
            F.expr(sql_text(special_chars)),
            double_array(doubles),
            F.expr(long_sum_sql).alias("n"),
        )
        .first()
    )
    assert tuple(row) == (special_chars, doubles, 3000)
