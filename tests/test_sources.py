import csv
import io
import itertools
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmood import scratch
from parcelmood.operators.frames import create_local_frame
from parcelmood.parallel import map_jobs
from parcelmood.sources import csv_files, files, kafka
from parcelmood.sources.csv_files import (
    read_csv,
    read_csv_columns,
    read_review_csv,
    write_csv,
)
from parcelmood.sources.dataset import Dataset, KeyIndex, read_feature_rows
from parcelmood.sources.inbox import Inbox
from parcelmood.sources.ingest import ingest_exports
from parcelmood.sources.lake import Lake
from parcelmood.sources.schemas import RAW_SCHEMAS
from parcelmood.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.settings import DISTRIBUTED, MANY_TASKS, session_settings


def create_orders_df(spark, *order_ids):
    return create_local_frame(spark, zip(order_ids), "order_id string")


@pytest.fixture(params=["whole", "split"])
def either_reader(request, spark):
    """Read each CSV file either in a single task or across many input splits, as for a large file."""
    is_split = request.param == "split"
    small_split_conf = {
        **DISTRIBUTED,
        **MANY_TASKS,
        "spark.sql.files.maxPartitionBytes": "9001",
    }
    with session_settings(spark, small_split_conf if is_split else {}):
        yield


@pytest.mark.parametrize("line_feed", ["\n", "n"], ids=["several lines", "one line"])
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path, either_reader, line_feed
):
    # Generate every short combination of characters that need special handling in CSV.
    alphabet = ['"', ",", "\\", line_feed, "\r", " ", "\t", "#", "é", "👍"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    df = create_local_frame(
        spark,
        [*rows, (None, None, None), ("", -1, "")],
        "first string, n int, last string",
    )
    result_df = read_csv(spark, write_csv(df, str(tmp_path), "texts"), df.schema)
    assert_same_rows(result_df.collect(), [*rows, (None, None, None), (None, -1, None)])


@pytest.mark.parametrize(
    "spanning",
    [[], ['"a\n\nb"', '"x,\n"', '"\n""y"",\n"']],
    ids=["one line", "several lines"],
)
def test_unescaped_quotes_are_read_literally_regardless_of_splits(
    spark, tmp_path, either_reader, spanning
):
    # This synthetic export deliberately violates CSV quoting rules.
    fields = ['5" disk', 'disk 3"', 'a""b', '"q,""r"', "plain", *spanning]
    content = (
        "a,b,c\n"
        + "".join(",".join(row) + "\n" for row in itertools.product(fields, repeat=3))
        * 3
    )
    (tmp_path / "a.csv").write_text(content)
    _, *expected = csv.reader(io.StringIO(content))
    result_df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("a string, b string, c string")
    )
    assert_same_rows(result_df.collect(), expected)


def test_files_with_same_header_load_into_one_dataframe_regardless_of_size(
    spark, tmp_path, either_reader
):
    (tmp_path / "short.csv").write_text('a\n"1\n"\n')
    (tmp_path / "long.csv").write_text("a\n" + "2\n" * 20_000)
    headers = csv_files.read_headers(
        spark, list(files.iter_data_files(spark, str(tmp_path)))
    )
    assert [df.count() for df in csv_files.read_as_text(spark, headers)] == [20_001]


def test_types_are_inferred_from_all_values(spark):
    rows = [
        ("1", "1", "1", "True", "true", None),
        ("-2", "3000000000", "1e3", "false", "1", None),
    ]
    raw_df = create_local_frame(
        spark, rows, ", ".join(f"{name} string" for name in "abcdef")
    )
    dtypes = [
        dtype.simpleString()
        for dtype in csv_files.infer_types(raw_df, raw_df.columns).values()
    ]
    assert dtypes == ["int", "bigint", "double", "boolean", "string", "double"]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path, either_reader):
    (tmp_path / "a.csv").write_bytes(
        b"order_id,price,units,note\n007,1.5,2,x\n1e5,NaN,3,\n"
    )
    (tmp_path / "b [2].csv").write_bytes(
        b'\xef\xbb\xbfunits,"note",price,order_id\r\n4,"y\r\nz",,010\r\n'
    )
    result_df = read_csv_columns(
        spark, str(tmp_path), ["order_id", "units", "price", "note"]
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "int",
        "double",
        "string",
    ]
    assert_same_rows(
        result_df.collect(),
        [("007", 2, 1.5, "x"), ("1e5", 3, None, None), ("010", 4, None, "y\r\nz")],
    )
    with pytest.raises(ValueError, match="lacks the columns weight"):
        read_csv_columns(spark, str(tmp_path), ["order_id", "weight"])


def test_ingest_stores_exports_unchanged(spark, odd_tables, tmp_path):
    export_dir = str(tmp_path / "exports")
    lake_dir = tmp_path / "lake"
    with pytest.raises(FileNotFoundError, match="shop_orders.csv, order_items.csv"):
        ingest_exports(spark, export_dir, str(lake_dir))
    assert not lake_dir.exists()

    map_jobs(
        spark,
        lambda name: write_csv(read_table(spark, odd_tables, name), export_dir, name),
        RAW_SCHEMAS,
    )
    ingest_exports(spark, export_dir, str(lake_dir))
    report = {
        row[:2]: row[2:]
        for row in ingest_exports(spark, export_dir, str(lake_dir)).collect()
    }
    assert report["shop_customers", "customer_state"] == (4, 1, 6)
    assert report["order_items", "freight_value"] == (68, 2, None)
    for name in ("order_reviews", "order_items"):
        expected_df = read_table(spark, odd_tables, name).replace("", None)
        assert_same_rows(
            read_table(spark, f"{lake_dir}/raw", name).collect(), expected_df.collect()
        )
    reviews_df = read_review_csv(spark, f"{export_dir}/order_reviews.csv").select(
        "order_id", "review_answer_timestamp"
    )
    assert {("plain", datetime(2024, 3, 10, 2, 30)), ("itemless", None)} < set(
        reviews_df.collect()
    )


def test_staging_overwrites_table_and_preview(spark, tmp_path, either_plan):
    lake = Lake(spark, str(tmp_path))
    order_ids = [f"{n:03d}" for n in range(120)]
    lake.stage(create_orders_df(spark, "earlier"), "orders")
    assert (
        lake.stage(create_orders_df(spark, *reversed(order_ids)), "orders").count()
        == 120
    )
    preview_df = read_csv(
        spark, f"{lake.preview_dir}/orders.csv", StructType.fromDDL("order_id string")
    )
    assert [row.order_id for row in preview_df.collect()] == order_ids[:50]


def test_batches_are_unioned_by_name_and_uncommitted_batches_are_skipped(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_feature_rows(spark, dataset.path)
    dataset.replace_initial(
        create_local_frame(
            spark, [("a", 1, 1.5)], "order_id string, flag int, price double"
        )
    )
    new_df = create_local_frame(
        spark,
        [(True, "b", 2), (True, "a", 3)],
        "flag boolean, order_id string, extra int",
    )
    assert dataset.append_new_orders(new_df) == 1
    uncommitted_dir = tmp_path / "batch_id=load-000000002"
    uncommitted_dir.mkdir()
    # Simulate a crashed write with a corrupt Parquet file.
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert_same_rows(
        read_feature_rows(spark, dataset.path).collect(),
        [("a", 1, 1.5, None, "initial"), ("b", 1, None, 2, "load-000000001")],
    )


def test_external_batch_keeps_its_columns_and_uncommitted_batch_is_logged(
    spark, tmp_path, caplog
):
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace_initial(create_orders_df(spark, "a"))
    for batch_id in ("compacted", "unfinished"):
        (tmp_path / f"batch_id={batch_id}").mkdir()
        pq.write_table(
            pa.table({"order_id": ["b"], "wallet": [True]}),
            tmp_path / f"batch_id={batch_id}/data.parquet",
        )
    (tmp_path / "batch_id=compacted/_SUCCESS").touch()
    assert_same_rows(
        dataset.read().collect(), [("a", None, "initial"), ("b", True, "compacted")]
    )
    assert "Batch unfinished" in caplog.text


def test_failed_rebuild_preserves_existing_batch(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    failing_df = spark.range(1).select(
        F.raise_error("a failure made up for the test").cast("string").alias("order_id")
    )
    for order_id in "abc":
        dataset.replace_initial(create_orders_df(spark, order_id))
        with pytest.raises(SparkRuntimeException):
            dataset.replace_initial(failing_df)
        assert dataset.read().collect() == [(order_id, "initial")]


@pytest.mark.parametrize(
    "stops", [False, True], ids=["whole", "stopped after the switch"]
)
def test_rebuild_supersedes_incrementally_loaded_orders(spark, tmp_path, stops):
    dataset = Dataset(spark, str(tmp_path))
    dataset.append_new_orders(create_orders_df(spark, "b", "c"))
    rebuilt_df = create_local_frame(
        spark, [("a", 1), ("b", 0), ("b", 1)], "order_id string, is_satisfied int"
    )
    if stops:
        dataset.batches.write(rebuilt_df, "initial")
    else:
        dataset.replace_initial(rebuilt_df)
    expected = [
        ("a", 1, "initial"),
        ("b", 0, "initial"),
        ("b", 1, "initial"),
        ("c", None, "load-000000001"),
    ]
    assert_same_rows(dataset.read().collect(), expected)
    assert sorted(row.order_id for row in dataset.index().read().collect()) == [
        "a",
        "b",
        "c",
    ]
    assert_same_rows(dataset.batches.read().collect(), expected)


def test_lake_does_not_modify_session_config(spark, tiny_tables, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.maxFields")
    original_conf = session.conf.getAll
    Lake(session, str(tmp_path))
    read_feature_rows(session, f"{tiny_tables}/processed_orders.parquet")
    assert session.conf.getAll == original_conf


def test_stale_key_index_is_refreshed_after_rebuild(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace_initial(create_orders_df(spark, "a"))
    dataset.batches.write(create_orders_df(spark, "a", "b"), "initial")
    assert dataset.append_new_orders(create_orders_df(spark, "b")) == 0


def test_key_index_deduplicates_keys_and_raises_when_corrupt(
    spark, tmp_path, either_plan
):
    index = KeyIndex(spark, str(tmp_path))
    assert index.read().count() == 0
    for _ in range(2):
        index.merge(create_orders_df(spark, "a", "A", "a ", "a"))
    assert sorted(row.order_id for row in index.read().collect()) == ["A", "a", "a "]
    # Simulate index corruption with an invalid Parquet file.
    (tmp_path / "batch_id=merge-000000001" / "part-9.parquet").write_text(
        "no longer Parquet"
    )
    with pytest.raises(Py4JJavaError):
        index.merge(create_orders_df(spark, "b"))


def test_inbox_lists_only_pending_data_files(spark, tmp_path):
    names = [
        "a.csv",
        "b.parquet/part-0.parquet",
        "b.parquet/_SUCCESS",
        "notes.txt",
        ".c.csv",
        "done/d.csv",
    ]
    for name in [*names, "e.csv/part-0.csv", "e.csv/_temporary/part-1.csv"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x")
    inbox = Inbox(spark, str(tmp_path))
    assert [(delivery.name, len(delivery.files)) for delivery in inbox.pending()] == [
        ("a.csv", 1),
        ("b.parquet", 1),
    ]
    inbox.mark_done(inbox.pending())
    assert inbox.pending() == []
    (tmp_path / "a.csv").write_text("sent again")
    assert [delivery.name for delivery in inbox.pending()] == ["a.csv"]


def test_inbox_prunes_processed_entries_for_deleted_files(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path))
    for name in ("d.csv", "don.csv", "done.csv"):
        (tmp_path / name).write_text("x")
        assert [delivery.name for delivery in inbox.pending()] == [name]
        inbox.mark_done(inbox.pending())
        assert [file.name for file in inbox._done()] == [name]
        (tmp_path / name).unlink()


def test_kafka_records_are_converted_to_messages(spark):
    record = (b'{"id": "a"}', 2, 9, datetime(2025, 3, 9, 2, 30, 0, 5, tzinfo=UTC))
    kafka_df = create_local_frame(
        spark, [record], "value binary, partition int, offset long, timestamp timestamp"
    )
    assert kafka.records_to_messages(kafka_df).collect() == [
        (9, 2, datetime(2025, 3, 9, 2, 30, 0, 5), '{"id": "a"}')
    ]


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert scratch.create_scratch_dir(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(yarn_session)
