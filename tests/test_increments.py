from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelmood.operators.frames import create_local_frame
from parcelmood.plans import increments
from parcelmood.plans.increments import load_inbox
from parcelmood.plans.transactions import TransactionState
from parcelmood.sources.dataset import KeyIndex, read_processed_orders
from parcelmood.sources.inbox import Inbox
from parcelmood.sources.lake import Lake
from tests import made_up
from tests.comparison import assert_same_rows

RAW_HEADER = "order_id,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date"


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    schema = "order_id string, delivery_days int, price_bin_low boolean"
    lake.dataset.replace_initial(create_local_frame(spark, [("a", 3, True)], schema))
    made_up.write_rows(
        tmp_path / "inbox/rows.parquet",
        "processed_orders",
        [(1, 1, "a"), (2, 1, "b"), (3, 1, "b")],
    )
    return lake


def read_stored_ids(lake):
    return sorted(row.order_id for row in lake.dataset.read().collect())


def test_load_appends_only_new_orders_and_is_idempotent(lake, tmp_path, either_plan):
    assert load_inbox(lake) == 2
    assert load_inbox(lake) == 0
    made_up.write_rows(
        tmp_path / "inbox/again.parquet", "processed_orders", [(4, 2, "b")]
    )
    assert load_inbox(lake) == 0
    assert read_stored_ids(lake) == ["a", "b", "b"]
    assert len(lake.dataset.batches.batch_ids()) == 2
    assert lake.inbox.pending() == []


@pytest.mark.parametrize(
    "step", [(KeyIndex, "write"), (Inbox, "mark_done")], ids=["index", "receipt"]
)
def test_interrupted_load_recovers_on_next_run(lake, tmp_path, monkeypatch, step):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, raise_interrupted)
        load_inbox(lake)
    made_up.write_rows(
        tmp_path / "inbox/later.parquet", "processed_orders", [(4, 2, "c")]
    )
    assert load_inbox(lake) == 1
    assert read_stored_ids(lake) == ["a", "b", "b", "c"]
    assert sorted(row.order_id for row in lake.dataset.index().read().collect()) == [
        "a",
        "b",
        "c",
    ]


def test_many_small_files_use_one_scan_per_schema(spark, lake, tmp_path, capsys):
    for i in range(1000):
        made_up.write_rows(
            tmp_path / f"inbox/{i}.parquet", "processed_orders", [(i, 1, f"o{i}")]
        )
    for i in range(20):
        (tmp_path / f"inbox/{i}.csv").write_text(f"order_id,delivery_days\nc{i},2\n")
    pq.write_table(
        pa.table({"order_id": ["other"], "delivery_days": [4.0]}),
        tmp_path / "inbox/doubles.parquet",
    )
    df = increments.read_deliveries(
        spark, lake.inbox.pending(), lake.dataset.batches.schema()
    )
    df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan parquet"), plan.count("FileScan csv")) == (2, 1)
    assert dict(df.groupBy("delivery_days").count().collect()) == {
        None: 1003,
        2: 20,
        4: 1,
    }


def test_files_are_routed_by_format_and_header(lake, tmp_path):
    (tmp_path / "inbox/ready.csv").write_text(
        "price_bin_low,order_id,delivery_days,novelty\nTrue,007,4.0,1.5\n"
    )
    (tmp_path / "inbox/lines.csv").write_text(
        f"{RAW_HEADER},price,freight_value\n"
        "a,2024-01-01 00:00:00,,,100,1\n"
        "c,2024-01-01 00:00:00,2024-01-03 12:00:00,,20,1\n"
        "d,soon,,,,\n"
    )
    assert load_inbox(lake) == 5
    df = lake.dataset.read().select(
        "order_id", "route", "delivery_days", "price_bin_low", "price", "novelty"
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "string",
        "int",
        "boolean",
        "double",
        "double",
    ]
    assert_same_rows(
        df.collect(),
        [
            ("a", None, 3, True, None, None),
            *[("b", "parquet", None, None, None, None)] * 2,
            ("007", "processed_csv", 4, True, None, 1.5),
            ("c", "raw_csv", 2, True, 20.0, None),
            ("d", "raw_csv", None, False, 60.0, None),
        ],
    )


@pytest.mark.parametrize(
    ("header", "absent"),
    [(RAW_HEADER, "price, freight_value"), ("total_price", "order_id")],
)
def test_file_missing_required_columns_stays_pending(lake, tmp_path, header, absent):
    (tmp_path / "inbox/poor.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match=absent):
        load_inbox(lake)
    assert len(lake.inbox.pending()) == 2


def test_new_orders_get_features_from_the_saved_state(spark, tmp_path):
    schema = "order_id string, order_item_id int, price double, freight_value double, customer_state string"
    history_rows = [
        ("h", 1, 10.0, None, "va"),
        ("h", 2, 30.0, None, "va"),
        ("i", 1, None, None, "ko"),
    ]
    history_df = create_local_frame(spark, history_rows, schema)
    lake = Lake(spark, str(tmp_path))
    state = TransactionState.fit(history_df, top_states=1, default=0.0)
    state.save(lake)
    new_lines_df = create_local_frame(
        spark, [("n", 4, 900.0, 2.0, "ko"), ("n", 3, None, None, "ko")], schema
    )
    row = state.encoding.decode(
        increments.build_order_features_from_state(lake, new_lines_df)
    ).first()
    assert (row.items_count, row.total_price, row.total_freight) == (2, 920, 2)
    assert (row.customer_state, row.price_bin) == ("other", "low")


def test_sample_gets_new_ids_and_can_be_loaded(spark, small_tables, tmp_path):
    sample = increments.increment_sample(
        spark, small_tables, str(tmp_path), date(2025, 2, 1)
    ).collect()
    assert sorted(row.order_id for row in sample) == [
        f"inc-20250201-{n:06d}" for n in range(400)
    ]
    source = read_processed_orders(spark, small_tables).select(
        "row_id", "is_satisfied", "delivery_days", "total_price"
    )
    assert len({row[1:] for row in sample} & set(source.collect())) == 400
    assert load_inbox(Lake(spark, str(tmp_path))) == 400


def test_sampling_empty_dataset_raises(spark, empty_tables):
    with pytest.raises(ValueError, match="no rows"):
        increments.increment_sample(spark, empty_tables)
