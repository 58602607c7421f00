"""Predefined queries that apply each corpus operator to a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.llm.exact_dedup import find_exact_duplicates
from parcelmood.llm.language_model import score_corpus
from parcelmood.llm.mixing import MixConfig, cyclic_weights, plan_source_mix
from parcelmood.llm.packing import split_into_pieces, pack_pieces
from parcelmood.llm.simhash import find_near_duplicates
from parcelmood.llm.token_files import read_token_files, write_token_files
from parcelmood.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from parcelmood.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from parcelmood.llm.warc import read_records, resolve_revisits, write_archives
from parcelmood.scratch import create_scratch_dir
from parcelmood.sources.tables import read_table

PACKED_END_ID = 0
STORED_END_ID = 2
MIX_RECIPE = MixConfig(cyclic_weights(1, 2, 3), share=1.0, max_epochs=3)
URL_RULES = (
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        read_table(spark, tables_dir, "documents"), PACKED_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC and return record metadata, resolving revisits to their original payload."""
    output_dir = output_dir or create_scratch_dir(spark, "warc")
    records = read_records(
        write_archives(read_table(spark, tables_dir, "pages"), output_dir), output_dir
    )
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri",
    )
    return resolve_revisits(metadata, ["payload_bytes"]).select(*columns)


def stored_token_ids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files and return each document's offset, length and checksum."""
    output_dir = output_dir or create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, tables_dir, "documents"), output_dir, STORED_END_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents (leave-one-out)."""
    return score_corpus(read_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents")).drop(
        "identity"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the matching rule and the allow/block verdict for each page's URL."""
    verdicts = apply_url_rules(
        read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.drop("url")


def is_holdout() -> Column:
    """Flag a deterministic 25% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").filter(~is_holdout())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses the default threshold; `rejected` the per-language one."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    scored = classify_toxicity(documents, training_labels(spark, tables_dir))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    return plan_source_mix(
        read_table(spark, tables_dir, "documents"), MIX_RECIPE
    ).documents.drop("text_hash")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
