import logging
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from parcelmood.operators import profiling, quality, sampling
from parcelmood.operators.encoding import CategoryEncoding
from parcelmood.operators.frames import cast_columns, create_local_frame, union_by_name
from parcelmood.operators.ranking import most_frequent_values
from parcelmood.operators.running import (
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from parcelmood.operators.tfidf import Vocabulary
from tests.comparison import assert_same_rows
from tests.settings import MANY_TASKS, session_settings


def test_running_aggregates_match_window_functions(spark, either_plan):
    rng = np.random.default_rng(3)
    groups = ["big"] * 400 + [None] * 150 + [f"g{n}" for n in range(50)]
    rows = [
        (group, n, None if n > 330 else int(rng.integers(-9, 9)))
        for n, group in enumerate(groups)
    ]
    df = create_local_frame(spark, rows, "g string, n int, x int")
    aggs = {
        "place": running_count(),
        "total": running_sum("x"),
        "low": running_min("x"),
        "high": running_max("x"),
    }
    window = Window.partitionBy("g").orderBy(F.desc("n"))
    expected = df.select(
        "*",
        F.row_number().over(window),
        *(f("x").over(window) for f in (F.sum, F.min, F.max)),
    )
    with session_settings(spark, MANY_TASKS):
        assert_same_rows(
            with_running_aggregates(df, [F.desc("n")], aggs, ["g"]).collect(),
            expected.collect(),
        )


def test_frequency_ties_are_broken_by_smallest_value(spark):
    df = create_local_frame(
        spark,
        [(value,) for value in ["b", "b", "a", "B", None, None, None]],
        "v string",
    )
    assert sorted(
        most_frequent_values(df, "v", 2).select("rank_no", "v").collect()
    ) == [(1, "b"), (2, "B")]


def test_duplicate_rows_get_unique_hashes(spark, monkeypatch):
    rows = [(1.0, None)] * 25 + [(None, 1.0)] * 10 + [(None, None)]
    df = create_local_frame(spark, rows, "a double, b double")
    hashed_rows = sampling.with_row_hash(df, "id").collect()
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 10)
    assert_same_rows(
        sampling.with_row_hash(df.repartition(3), "id").collect(), hashed_rows
    )
    assert Counter((a, b) for a, b, _ in hashed_rows) == Counter(rows)
    assert len({row.id for row in hashed_rows}) == len(rows)


def test_sample_is_exact_size_unbiased_and_independent_of_partitioning(spark):
    df = create_local_frame(
        spark, [("copy",)] * 1000 + [(str(n),) for n in range(2000)], "v string"
    )
    sample = sampling.sample_exact_size(df, 300, seed=1).collect()
    assert sorted(row.rank_no for row in sample) == list(range(1, 301))
    assert 70 < sum(row.v == "copy" for row in sample) < 130
    assert sorted(
        sampling.sample_exact_size(df.repartition(5), 300, seed=1).collect()
    ) == sorted(sample)
    assert sorted(sampling.sample_exact_size(df, 300, seed=2).collect()) != sorted(
        sample
    )
    assert sampling.sample_exact_size(df, 5000, seed=1).count() == 3000


def test_encoding_round_trips_edge_case_levels(spark):
    levels = ["card", "Card", "a.b`c", "it's", "", "é"]
    df = create_local_frame(spark, enumerate([*levels, None]), "n int, kind string")
    encoding = CategoryEncoding.fit(df, ["kind"])
    assert encoding.levels == {"kind": sorted(levels)}
    assert "kind_card" in encoding.indicator_names
    assert len({name.lower() for name in encoding.indicator_names}) == len(levels)
    assert_same_rows(encoding.decode(encoding.encode(df)).collect(), df.collect())


def test_rare_and_unseen_values_map_to_other(spark):
    encoding = CategoryEncoding.fit(
        create_local_frame(spark, map(tuple, "zzzbac"), "s string"),
        ["s"],
        caps={"s": 2},
    )
    assert encoding.levels == {"s": ["a", "other", "z"]}
    encoded_df = encoding.encode(
        encoding.cap(create_local_frame(spark, map(tuple, "abq"), "s string"))
    )
    assert encoded_df.collect() == [(1, 0, 0), (0, 1, 0), (0, 1, 0)]


def test_every_level_is_kept_unless_the_caller_sets_a_limit(spark):
    df = create_local_frame(
        spark, [(f"{n:04d}", f"{n}") for n in range(1000)], "s string, capped string"
    )
    encoding = CategoryEncoding.fit(df, ["s", "capped"], caps={"capped": 2})
    assert list(map(len, encoding.levels.values())) == [1000, 3]
    assert encoding.encode(encoding.cap(df.filter("s = '0999'"))).collect() == [
        (*[0] * 999, 1, 0, 0, 1)
    ]
    with pytest.raises(ValueError, match="more than 999 levels"):
        CategoryEncoding.fit(df, ["s"], max_levels=999)


def test_capped_and_uncapped_levels_are_fitted_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rows = [
        ("a", "z"),
        ("b", "z"),
        ("c", "y"),
        ("d", "y"),
        ("d", "x"),
        ("", None),
        (None, None),
        (None, None),
    ]
    counting_rdd = spark.sparkContext.parallelize(rows, 2).map(
        lambda row: rows_read.add(1) or row
    )
    df = spark.createDataFrame(counting_rdd, "s string, capped string")
    encoding = CategoryEncoding.fit(df, ["s", "capped"], caps={"capped": 1})
    assert encoding.levels == {"s": ["", "a", "b", "c", "d"], "capped": ["other", "y"]}
    assert rows_read.value == len(rows)
    assert CategoryEncoding.fit(
        df.limit(0), ["s", "capped"], caps={"capped": 1}
    ).levels == {"s": [], "capped": []}


def test_strings_are_cast_leniently(spark):
    df = create_local_frame(
        spark,
        [(value,) * 2 for value in ["3", "3.0", "True", "NaN", "n/a"]],
        "i string, d string",
    )
    cast_df = cast_columns(df, {"i": IntegerType(), "d": DoubleType()})
    assert cast_df.collect() == [(3, 3), (3, 3), (1, 1), (None, None), (None, None)]


def test_union_aligns_columns_by_name(spark):
    dfs = [
        create_local_frame(spark, [(1, "x")], "a int, b string"),
        *[create_local_frame(spark, [("y", 2)], "b string, c int")] * 2,
    ]
    assert union_by_name(dfs).collect() == [
        (1, "x", None),
        (None, "y", 2),
        (None, "y", 2),
    ]


def test_histogram_edges(spark):
    def compute_bins(*values):
        return sorted(
            profiling.compute_histogram(
                create_local_frame(spark, zip(values), "x int"), "x", 4
            ).collect()
        )

    assert compute_bins(0, 2, 2, 8, None) == [
        (0, 0, 2, 1),
        (1, 2, 4, 2),
        (2, 4, 6, 0),
        (3, 6, 8, 1),
    ]
    assert compute_bins(3, 3) == [
        (0, 2.5, 2.75, 0),
        (1, 2.75, 3, 0),
        (2, 3, 3.25, 2),
        (3, 3.25, 3.5, 0),
    ]


def test_box_plot_whiskers_exclude_outliers(spark, either_plan):
    df = create_local_frame(
        spark, [(1, x) for x in (-1, 2, 3, 4, 8, None)], "g int, x int"
    )
    assert profiling.compute_box_stats(df, "x", "g").collect() == [
        (1, 5, 2, 3, 4, -1, 4)
    ]


def test_vocabulary_uses_document_frequency_and_weights_use_term_frequency(spark):
    texts = ["aa aa bb the", "aa bb the", "cc cc cc cc", "", None]
    documents = create_local_frame(spark, enumerate(texts), "doc int, text string")
    vocabulary = Vocabulary.fit(documents, "text", {"the"}, min_documents=2)
    idf = math.log(6 / 3) + 1
    assert vocabulary == Vocabulary(["aa", "bb"], pytest.approx([idf, idf]))
    expected = [(0, "aa", 2, 2 * idf, 2 / 5**0.5), (0, "bb", 1, idf, 1 / 5**0.5)]
    expected += [(1, term, 1, idf, 0.5**0.5) for term in ("aa", "bb")]
    assert_same_rows(vocabulary.weight_rows(documents, "text").collect(), expected)
    assert Vocabulary.fit(
        documents, "text", {"the"}, min_documents=1, max_terms=1
    ).terms == ["cc"]
    assert Vocabulary([], []).weight_rows(documents, "text").count() == 0


def test_quality_errors_raise_and_warnings_are_logged(spark, caplog):
    df = create_local_frame(
        spark, [(1, None, -1), (None, None, None)], "half int, blank int, days int"
    )
    warning_checks = [quality.mostly_null("half"), quality.mostly_null("blank")]
    with caplog.at_level(logging.WARNING):
        quality.enforce_checks(quality.run_checks(df, "t", warning_checks))
    assert "blank" in caplog.text and "half" not in caplog.text
    error_checks = [
        quality.not_empty(),
        quality.has_column(df, "id"),
        quality.non_negative(df, "days", False),
    ]
    with pytest.raises(
        quality.QualityError, match=r"has_column\(id\) = 0; t: non_negative\(days\) = 2"
    ):
        quality.enforce_checks(quality.run_checks(df, "t", error_checks))
