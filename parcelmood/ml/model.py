"""Trained models: batch scoring, and saving and loading a model as a single artifact."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.literals import sql_double, sql_sum
from parcelmood.ml.blocks import as_matrix
from parcelmood.ml.features import FeatureTransform, feature_array, feature_names
from parcelmood.ml.trees import (
    Tree,
    predict_margins,
    predict_means_by_depth,
    rank_encode_trees,
    rank_encode_features,
)
from parcelmood.scratch import create_scratch_dir
from parcelmood.sources import files

PROBABILITY = "probability"
VECTOR = "vector"
# Maximum number of tree nodes in a model that is sent to the executors.
MAX_MODEL_NODES = 10_000_000


class Scorer(Protocol):
    """Interface for models that predict the probability of satisfaction from an array of `width` features."""

    @property
    def width(self) -> int: ...

    def with_probability(self, df: DataFrame, features: str) -> DataFrame:
        """Add a `probability` column computed from the named array column. Rows are scored independently."""


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression evaluated as a column expression. Null features are treated as 0."""

    weights: list[float]
    intercept: float

    @property
    def width(self) -> int:
        return len(self.weights)

    def importances(self) -> list[float]:
        """Return the absolute value of each coefficient."""
        return [abs(weight) for weight in self.weights]

    def with_probability(self, df: DataFrame, features: str) -> DataFrame:
        terms = [
            f"coalesce(get({features}, {i}), 0) * {sql_double(weight)}"
            for i, weight in enumerate(self.weights)
        ]
        return df.withColumn(
            PROBABILITY, _sigmoid(F.expr(sql_sum(terms)) + self.intercept)
        )

    def store(self, folder: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def restore(cls, state: dict[str, Any], folder: str) -> LinearClassifier:
        return cls(**state)


@dataclass(frozen=True)
class ForestClassifier:
    """Wrapper around an MLlib random forest model."""

    forest: RandomForestClassificationModel

    @property
    def width(self) -> int:
        return self.forest.numFeatures

    def importances(self) -> list[float]:
        """Return each feature's share of the total impurity reduction."""
        return self.forest.featureImportances.toArray().tolist()

    def with_probability(self, df: DataFrame, features: str) -> DataFrame:
        _validate_model_size(self.forest.totalNumNodes)
        scored_df = self.forest.transform(
            df.withColumn(VECTOR, array_to_vector(F.col(features)))
        )
        unused_cols = (
            VECTOR,
            self.forest.getRawPredictionCol(),
            self.forest.getPredictionCol(),
        )
        return scored_df.withColumn(
            PROBABILITY, vector_to_array(F.col(PROBABILITY))[1]
        ).drop(*unused_cols)

    def with_probabilities_by_depth(
        self, df: DataFrame, features: str, depths: Sequence[int]
    ) -> DataFrame:
        """Return one row per input row and depth, adding `depth` and `probability`. `depths` must be ascending.

        Splits are chosen top-down, so truncating a forest at a depth is equivalent to training it to that depth.
        """
        spark = df.sparkSession
        trees, thresholds = rank_encode_trees(self._as_trees(spark), self.width)
        trees_bc = spark.sparkContext.broadcast(list(map(tuple, trees)))

        @F.arrow_udf("array<double>")
        def predict_by_depth(batch: pa.Array) -> pa.Array:
            means = predict_means_by_depth(
                list(map(Tree._make, trees_bc.value)),
                depths,
                rank_encode_features(thresholds, as_matrix(batch)),
            )
            return pa.FixedSizeListArray.from_arrays(means.ravel(), len(depths)).cast(
                pa.list_(pa.float64())
            )

        probability_by_depth = F.map_from_arrays(
            F.lit(list(depths)), predict_by_depth(features)
        )
        return df.select(
            "*", F.explode(probability_by_depth).alias("depth", PROBABILITY)
        )

    def store(self, folder: str) -> dict[str, Any]:
        name = f"forest-{uuid.uuid4().hex}"
        self.forest.save(f"{folder}/{name}")
        return {"name": name}

    @classmethod
    def restore(cls, state: dict[str, Any], folder: str) -> ForestClassifier:
        return cls(RandomForestClassificationModel.load(f"{folder}/{state['name']}"))

    def _as_trees(self, spark: SparkSession) -> list[Tree]:
        """Extract the trees from MLlib's saved node table, with the class 1 probability at every node."""
        _validate_model_size(self.forest.totalNumNodes)
        folder = create_scratch_dir(spark, "forest")
        saved_df = spark.read.parquet(
            f"{folder}/{self.store(folder)['name']}/data"
        ).select("treeID", "nodeData.*")
        nodes_df = saved_df.selectExpr(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), double('inf'))",
            "impurityStats[1] / (impurityStats[0] + impurityStats[1])",
        )
        _, ids, *columns = (
            column.to_numpy() for column in nodes_df.orderBy("treeID", "id").toArrow()
        )
        trees = []
        for left, right, *fields in zip(
            *(np.split(column, np.flatnonzero(ids == 0)[1:]) for column in columns)
        ):
            # Reorder the nodes so that siblings are adjacent.
            order = np.append(0, np.column_stack([left, right])[left >= 0])
            feature, threshold, probability = (field[order] for field in fields)
            left_idx = np.argsort(order)[np.where(left[order] >= 0, left[order], order)]
            trees.append(
                Tree(
                    feature, threshold, left_idx, probability, self.forest.getMaxDepth()
                )
            )
        return trees


@dataclass(frozen=True)
class BoostedClassifier:
    """Gradient-boosted trees whose outputs are added to `prior_log_odds`, with the total split gain per feature."""

    trees: list[Tree]
    prior_log_odds: float
    gains: list[float]

    @property
    def width(self) -> int:
        return len(self.gains)

    def importances(self) -> list[float]:
        """Return each feature's share of the total loss reduction."""
        return [gain / (sum(self.gains) or 1) for gain in self.gains]

    def with_probability(self, df: DataFrame, features: str) -> DataFrame:
        trees = self.trees
        _validate_model_size(sum(len(tree.left) for tree in trees))

        @F.arrow_udf("double")
        def predict_boosted_margin(batch: pa.Array) -> pa.Array:
            return pa.array(predict_margins(trees, as_matrix(batch)))

        return df.withColumn(
            PROBABILITY,
            _sigmoid(predict_boosted_margin(features) + self.prior_log_odds),
        )

    def store(self, folder: str) -> dict[str, Any]:
        trees = [[np.asarray(field).tolist() for field in tree] for tree in self.trees]
        return {
            "trees": trees,
            "prior_log_odds": self.prior_log_odds,
            "gains": self.gains,
        }

    @classmethod
    def restore(cls, state: dict[str, Any], folder: str) -> BoostedClassifier:
        trees = [
            Tree(*map(np.array, node_fields), depth)
            for *node_fields, depth in state["trees"]
        ]
        return cls(trees, state["prior_log_odds"], state["gains"])


_CLASSIFIERS = {
    cls.__name__: cls for cls in (LinearClassifier, ForestClassifier, BoostedClassifier)
}


@dataclass(frozen=True)
class SatisfactionModel:
    """A classifier bundled with the feature order, imputation, scaling and selection used in training."""

    transform: FeatureTransform
    classifier: LinearClassifier | ForestClassifier | BoostedClassifier

    @property
    def width(self) -> int:
        return len(self.transform.names)

    def importances(self) -> dict[str, float]:
        return dict(
            zip(self.transform.used_names, self.classifier.importances(), strict=True)
        )

    def with_probability(self, df: DataFrame, features: str) -> DataFrame:
        scaled_df = df.withColumn("_scaled", self.transform.apply(features))
        return self.classifier.with_probability(scaled_df, "_scaled").drop("_scaled")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        if self.is_saved(spark, path):
            raise FileExistsError(f"{path} holds a model already")
        metadata = {
            "transform": asdict(self.transform),
            "kind": type(self.classifier).__name__,
            "classifier": self.classifier.store(path),
        }
        files.write_json_atomic(spark, f"{path}/model.json", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SatisfactionModel:
        metadata = files.read_json(spark, f"{path}/model.json")
        classifier = _CLASSIFIERS[metadata["kind"]].restore(
            metadata["classifier"], path
        )
        return cls(FeatureTransform(**metadata["transform"]), classifier)


def score_table(
    dataset: DataFrame, model: Scorer, keep: Sequence[str], output_type: str = "float"
) -> DataFrame:
    """Return each row's `keep` columns and `probability`, cast by default to the 32-bit float used for serving.

    A `SatisfactionModel` selects its features by name. Other scorers take the table's features in column
    order, and the feature count must match the model's width.
    """
    names = (
        model.transform.names
        if isinstance(model, SatisfactionModel)
        else feature_names(dataset)
    )
    if len(names) != model.width:
        raise ValueError(
            f"The model takes {model.width} features, but the table has {len(names)}"
        )
    features_df = dataset.select(
        *keep, feature_array(dataset, names).alias("_features")
    )
    return model.with_probability(features_df, "_features").select(
        *keep, F.col(PROBABILITY).cast(output_type)
    )


def _validate_model_size(nodes: int) -> None:
    if nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"A model of {nodes} nodes is too large to send to the executors; lower max_rows or max_depth"
        )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
