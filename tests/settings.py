"""Helpers for temporarily overriding Spark session configuration in tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from parcelmood.sizing import SMALL_INPUT_SETTING

DISTRIBUTED = {SMALL_INPUT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_TASKS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
