"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the `documents` schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.llm.exact_dedup import drop_exact_duplicates
from parcelmood.llm.mixing import build_mixed_documents
from parcelmood.llm.packing import assemble_sequences, pack_documents
from parcelmood.llm.queries import MIX_RECIPE, PACKED_END_ID, training_labels
from parcelmood.llm.simhash import drop_near_duplicates
from parcelmood.llm.toxicity import drop_toxic
from parcelmood.scratch import materialize
from parcelmood.session import build_session
from parcelmood.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop documents that score at or above their language's threshold."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of SimHash matches."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears 0 to 3 times; empty ones are dropped."""
    return build_mixed_documents(docs, MIX_RECIPE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    return pack_documents(docs, PACKED_END_ID).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.out)


if __name__ == "__main__":
    main()
