import pytest
from pyspark.sql import functions as F

from parcelmood.operators import joins
from parcelmood.operators.frames import create_local_frame
from tests.comparison import assert_same_rows
from tests.settings import MANY_TASKS, session_settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical, and a sixth have a null join key."""
    rows = (
        [("hot", 0)] * 400
        + [(None, 1)] * 200
        + [(f"k{n % 300}", n) for n in range(600)]
    )
    return create_local_frame(
        spark, [rows[n * 7 % 1200] for n in range(1200)], "key string, fact int"
    )


@pytest.fixture
def table(spark):
    return create_local_frame(
        spark,
        [("hot", -1), *((f"k{n}", n) for n in range(100, 400))],
        "key string, detail int",
    )


def test_detects_skewed_keys(facts):
    assert joins.heavy_keys(facts, "key") == ["hot", None]
    assert joins.heavy_keys(facts.filter("fact > 1"), "key") == []
    assert joins.heavy_keys(facts.filter("fact < 0"), "key") == []


@pytest.mark.parametrize("how", ["left", "inner", "right", "left_anti"])
def test_lookup_join_matches_plain_join(facts, table, how, either_plan):
    assert_same_rows(
        joins.lookup_join(facts, table, "key", how).collect(),
        facts.join(table, "key", how).collect(),
    )


def test_skewed_key_is_spread_across_partitions(spark, facts, table, distributed):
    with session_settings(spark, MANY_TASKS):
        joined = (
            joins.lookup_join(facts.union(facts), table, "key")
            .select("key", F.spark_partition_id())
            .collect()
        )
    assert len({partition_id for key, partition_id in joined if key == "hot"}) > 1


def test_skewed_key_from_single_input_partition_is_spread_across_partitions(
    spark, table, distributed
):
    facts = spark.range(0, 400, 1, 1).select(F.lit("hot").alias("key"), "id")
    with session_settings(spark, MANY_TASKS):
        partition_ids = (
            joins.lookup_join(facts, table, "key")
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(set(partition_ids)) > 3


def test_index_is_prefiltered_only_when_keys_fit_broadcast_limit(
    facts, table, distributed, monkeypatch
):
    assert joins.prefilter_index(table, facts, "key").count() == 201
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 100)
    assert joins.prefilter_index(table, facts, "key") is table
