from __future__ import annotations

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from parcelmood.llm.tokenizing import default_vocabulary_path
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.settings import DISTRIBUTED, MANY_TASKS, session_settings


@pytest.fixture(scope="session")
def odd_documents(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = f"{tmp_path_factory.mktemp('odd-corpus')}/documents.parquet"
    create_documents_df(spark, EDGE_CASE_DOCUMENTS).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def given_documents(tiny_tables: str) -> list[dict]:
    return (
        pq.read_table(f"{tiny_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary_path())


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Force the execution plans for large inputs and keep rows distributed across all partitions."""
    with session_settings(spark, DISTRIBUTED | MANY_TASKS):
        yield
