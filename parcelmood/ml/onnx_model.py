"""Scoring with an externally trained classifier in ONNX format.

Requires `onnxruntime` on the driver and the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import onnxruntime
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.ml.blocks import positive_class_scores
from parcelmood.ml.model import PROBABILITY
from parcelmood.sources import files

MAX_MODEL_BYTES = 512 * 2**20


class OnnxClassifier:
    """An ONNX model whose input is a float matrix with a dynamic batch size. Null features are treated as 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        model_bytes = files.read_bytes(spark, path, MAX_MODEL_BYTES + 1)
        if len(model_bytes) > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        shape = onnxruntime.InferenceSession(model_bytes).get_inputs()[0].shape
        if len(shape) != 2 or not isinstance(shape[1], int):
            raise ValueError(
                f"{path} must take a matrix with a fixed number of columns, not {shape}"
            )
        self.width: int = shape[1]
        self._content = spark.sparkContext.broadcast(model_bytes)

    def with_probability(self, df: DataFrame, features: str) -> DataFrame:
        model_bc, width = self._content, self.width

        @F.arrow_udf("float")
        def predict_onnx_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(model_bc.value, options)
            input_name = session.get_inputs()[0].name
            for batch in batches:
                matrix = (
                    batch.flatten().fill_null(0).to_numpy().reshape(len(batch), width)
                )
                yield pa.array(
                    positive_class_scores(session.run(None, {input_name: matrix}))
                )

        return df.withColumn(
            PROBABILITY, predict_onnx_probability(F.col(features).cast("array<float>"))
        )
