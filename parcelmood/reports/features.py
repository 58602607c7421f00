"""Single-pass profiling of numeric features, for datasets too large to scan repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmood.functions.orders import LABEL
from parcelmood.ml.features import feature_names, filter_labelled
from parcelmood.operators.profiling import describe_approximately
from parcelmood.plans.transactions import INDICATOR_PREFIXES
from parcelmood.sources.dataset import read_processed_orders


def profile_measures(dataset: DataFrame) -> DataFrame:
    """Compute exact count, mean, min and max, plus approximate quartiles (0.1% rank error), per label and measure."""
    measures = [
        name
        for name in feature_names(dataset)
        if not name.startswith(INDICATOR_PREFIXES)
    ]
    return describe_approximately(
        filter_labelled(dataset), measures, [LABEL]
    ).withColumnRenamed("column_name", "feature")


def feature_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the numeric features of the processed orders."""
    return profile_measures(read_processed_orders(spark, tables_dir))
