"""Indexed WARC archives that support random access without full scans.

The writer produces a Parquet index with the file, offset, length, URL and digest of every record. Readers select
index rows with any filter or join. The selected rows are sorted and nearby records are coalesced into one
range read, so cost scales with the selection and many tasks can read the same archive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from parcelmood.llm.arrays import BATCH_BYTES
from parcelmood.llm.corpus import get_shuffle_partitions, text_or_empty
from parcelmood.llm.storage import create_task_folder, resolve_task_folder
from parcelmood.llm.warc_records import RESPONSE, Record, make_record, parse, serialize
from parcelmood.operators.joins import lookup_join
from parcelmood.scratch import materialize
from parcelmood.sizing import repartition_for_parallelism

# Reading through a gap of up to this size is cheaper than another storage request.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 8 * 2**20

_INDEX_PATH = "_index/rows"
_PAGE_FIELDS = {
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        **_PAGE_FIELDS,
        "payload_digest": pa.string(),
    }
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "target_uri": pa.string(), **_PAGE_FIELDS}
    | {"payload_digest": pa.string(), "payload": pa.binary()}
)
_BYTES_PER_RECORD = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record for each row of `page_id`, `url` and `html` to an empty folder, and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisit records. Null html is written as an empty payload. Pages with
    a null id are always responses, duplicate rows each get a record, and empty input returns an empty index.
    """
    spark = pages.sparkSession
    target = create_task_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name, file = target.create(".warc.gz")
        with file:
            for batch in chain([first_batch], batches):
                entries = []
                for values in zip(*batch.columns):
                    page_id, url, payload, refers_to = (
                        value.as_py() for value in values
                    )
                    record, offset = (
                        make_record(page_id, url, payload, refers_to),
                        file.tell(),
                    )
                    location = {
                        "file": name,
                        "offset": offset,
                        "length": file.write(serialize(record, date)),
                    }
                    entries.append(
                        {**record._asdict(), "payload": None, "url": url, **location}
                    )
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    index_df = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write, from_arrow_schema(_INDEX_SCHEMA)
    )
    index_df.write.parquet(f"{folder}/{_INDEX_PATH}")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/{_INDEX_PATH}"
    )


def read_records(
    index_df: DataFrame,
    folder: str,
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the record for each row of `index_df`, validating payloads. Output columns match the `Record` fields."""
    source = resolve_task_folder(index_df.sparkSession, folder)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        entries = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for name, file_entries in groupby(entries, itemgetter(0)):
            with source.open(name) as file:
                for ranges in coalesce_ranges(
                    (entry[1:] for entry in file_entries), max_gap, max_read
                ):
                    start = ranges[0][0]
                    data = file.read_at(sum(ranges[-1]) - start, start)
                    yield from (
                        parse(data[offset - start : offset - start + length])
                        for offset, length in ranges
                    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(iter_records(batches))

    locations = index_df.select("file", "offset", "length")
    partitioned = locations.repartitionByRange(
        get_shuffle_partitions(locations), "file", "offset"
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, or with nulls if that is not in `records`."""
    is_response = F.col("record_type") == RESPONSE
    join_key = F.concat_ws(":", F.coalesce("refers_to", "page_id"), "payload_digest")
    keyed = materialize(records.withColumn("_original", join_key))
    responses = keyed.where(is_response)
    revisits = keyed.where(~is_response).drop(*columns)
    referenced = responses.join(
        revisits.select("_original").distinct(), "_original"
    ).select("_original", *columns)
    return responses.unionByName(
        lookup_join(revisits, referenced.dropDuplicates(["_original"]), "_original")
    ).drop("_original")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs into range reads. A record longer than `max_read` is read separately."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and `refers_to`, which links duplicate payloads to their smallest page id.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = text_or_empty("html").cast("binary")
    content_hash = F.sha2(payload, 256).alias("content")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        content_hash,
    )
    by_hash = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    ).where("first < last")
    joined = lookup_join(
        repartition_for_parallelism(hashed),
        materialize(duplicates.drop("last")),
        "content",
    )
    refers_to = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _to_record_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record._asdict())
        size += len(record.payload or b"") + _BYTES_PER_RECORD
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
