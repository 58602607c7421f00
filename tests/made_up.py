"""A tiny marketplace full of oddities. All orders, review texts and broken payloads are made up for the tests."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from parcelmood.sources.schemas import SCHEMAS

NAN = float("nan")
# 30 seconds before the spring-forward DST gap in America/New_York.
START = datetime(2025, 3, 9, 1, 59, 30)

FEATURE_ROW_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "batch_no": pa.int32(),
        "order_id": pa.string(),
        "review_score": pa.int32(),
        "is_satisfied": pa.int32(),
        "delivery_days": pa.int32(),
        "total_price": pa.float64(),
        "tfidf_norm": pa.float64(),
        "response_hours": pa.float64(),
        "payment_type_card": pa.bool_(),
    }
)


def order(
    order_id, customer_id, status, purchased_at, delivered_at, estimated_delivery
) -> tuple:
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_request_payload(features: object, **fields: object) -> str:
    return json.dumps({**fields, "features": features})


FEATURE_VECTOR = [1.5] * 62
_TEXTS = [
    ("Ótimo", "NÃO chegou, ótimo produto produto"),
    (None, "ótimo produto de de, bom x"),
    ("\t", 'ótimo "m²" ﬁm\r\nΚΑΛΆ 布洛 👍👍 a_b\\'),
    ("", "  "),
    ("the ÓTIMO", "produto"),
    ("ótimo produto", None),
    (None, "produto"),
    (None, None),
]

EDGE_CASE_ROWS: dict[str, list[tuple]] = {
    "shop_orders": [
        order(
            "plain",
            "c1",
            "delivered",
            "2024-03-09 02:30:00",
            "2024-03-10 02:30:00",
            "2024-03-20 00:00:00",
        ),
        order(
            "late",
            "c2",
            "Delivered",
            "2024-01-01 12:00:00",
            "2024-01-30 06:00:00",
            "2024-01-05 00:00:00",
        ),
        order(
            "crowded",
            "c1",
            "it's a.b`c",
            "2024-01-01 23:00:00",
            "2024-01-02 01:00:00",
            "2023-12-01 00:00:00",
        ),
        order("itemless", None, None, "2024-02-30 10:00:00", "pending", "2024-03-01"),
        order(
            "stranger", "nobody", "", "2024-06-01 00:00:00", None, "2024-06-09 00:00:00"
        ),
        order(
            "unreviewed",
            "c3",
            "canceled",
            "2023-01-01 08:00:00",
            "2023-12-01 08:00:00",
            None,
        ),
    ],
    "order_items": [
        ("plain", 2, "p1", "s1", 50.0, 10.0),
        ("plain", 2, "p1", "s1", 50.0, 10.0),
        ("plain", 5, "p2", "s2", 900.0, NAN),
        ("late", 1, "p3", "s3", 0.0, 7.5),
        ("late", 2, None, None, 150.0, None),
        ("stranger", 1, "gone", "gone", None, 3.0),
        ("unreviewed", 1, "p2", "s2", NAN, 0.0),
        ("unknown order", 1, "p1", "s1", 500.01, 1.0),
        *(
            ("crowded", item_id, "p1", "s2", item_id + 0.25, 2.0)
            for item_id in range(1, 61)
        ),
    ],
    "order_payments": [
        ("plain", "voucher", 1, 30.0),
        ("plain", "voucher", 1, 30.0),
        ("plain", "card", 3, 40.0),
        ("late", None, None, 20.0),
        ("late", "slip", None, 20.0),
        ("late", "Card", None, 20.0),
        ("crowded", "wallet", 2, NAN),
        ("crowded", None, 0, 0.0),
        ("itemless", "debit", 1, None),
        ("unknown order", "card", 1, 5.0),
    ],
    "order_reviews": [
        ("r1", "plain", 5, *_TEXTS[0], "2024-03-10 00:00:00", "2024-03-10 02:30:00"),
        ("r1", "plain", 5, *_TEXTS[0], "2024-03-10 00:00:00", "2024-03-10 02:30:00"),
        ("r1", "late", 1, *_TEXTS[1], "2024-02-01 00:00:00", "2024-01-31 23:45:00"),
        ("r2", "itemless", 4, *_TEXTS[2], "01/02/2024 10:00", "2024-02-02 25:00:00"),
        ("r3", "stranger", None, *_TEXTS[4], None, None),
        (
            "r4",
            "unknown order",
            3,
            *_TEXTS[3],
            "2024-01-01 00:00:00",
            "2024-05-01 00:00:01",
        ),
        *(
            (f"c{n}", "crowded", 1 + n % 5, *_TEXTS[n % 8], "2024-01-03 00:00:00", None)
            for n in range(24)
        ),
    ],
    "shop_customers": [
        ("c1", 10, "va"),
        ("c2", 20, None),
        ("c3", None, "VA"),
        ("c4", 99, "ko"),
    ],
    "shop_sellers": [("s1", 10), ("s2", 20), ("s3", 30)],
    "shop_products": [
        ("p1", "toys", 100.0, 0.1, 5.0, 7.0, 1.0, 20.0, None),
        ("p2", "untranslated", NAN, 0.1, 6.0, 9.0, None, 30.0, None),
        ("p3", None, 0.0, None, 2.0, None, 3.0, None, None),
    ],
    "category_translation": [("toys", "toys_en"), ("unused", None)],
    "geolocation": [
        (10, -23.0, -46.0, "va"),
        (10, -23.0, -46.0, "va"),
        (10, NAN, -47.5, "ko"),
        (20, -3.0, -60.0, None),
        (30, None, -50.0, "ko"),
        (None, 1.0, 1.0, "mu"),
    ],
    "inference_requests": [
        (
            0,
            0,
            timestamp_at(0),
            make_request_payload([FEATURE_VECTOR, FEATURE_VECTOR], id="a"),
        ),
        (1, 0, timestamp_at(4.999999), make_request_payload(FEATURE_VECTOR, id="a")),
        (0, 1, timestamp_at(5), make_request_payload([FEATURE_VECTOR], id=7)),
        (
            1,
            1,
            timestamp_at(31),
            make_request_payload([FEATURE_VECTOR, FEATURE_VECTOR[1:]]),
        ),
        (2, 1, timestamp_at(-3600), None),
        (3, 1, timestamp_at(32), '{"id": "cut off", "features": [[1,'),
    ],
    "request_log": [
        (1, timestamp_at(0), "/predict", 200, "ok", 0.005, 10),
        (1, timestamp_at(0), "/predict", 200, "ok", 0.005, 10),
        (2, timestamp_at(20.5), "/predict", 500, "error", 0.3, None),
        (3, timestamp_at(21.999999), "/Predict", None, "error", 12.0, 0),
        (4, timestamp_at(30), None, 200, None, NAN, 5),
        (5, timestamp_at(31), "unknown", 0, "ok", 0.0, 7),
        (6, timestamp_at(-7200), "Aggregated", 200, "ok", None, None),
    ],
    "processed_orders": [
        (1, 0, "a", 5, 1, 3, 10.0, 0.1, None, True),
        (2, 0, "a", 1, 0, 20, NAN, 0.1, None, False),
        (3, 0, "b", 4, 1, None, 35.5, 0.1, NAN, None),
        (4, 0, "c", None, None, -1, -2.0, 0.1, None, True),
        (5, 1, "b", 2, 0, 15, 99.0, 0.1, None, None),
        (6, 2, "d", 5, 1, 4, None, None, None, False),
        (7, 2, "e", 5, 2, 4, 1.0, 7.0, None, False),
    ],
}


def generate_training_rows(num_rows: int = 600) -> list[tuple]:
    """Generate feature rows where slow delivery lowers satisfaction, with nulls, NaNs, missing labels and many duplicates."""
    rng = Random(9)
    rows = []
    for row_id in range(num_rows):
        delivery_days = rng.randrange(30)
        label = int(delivery_days + rng.gauss(0, 5) < 22)
        features = [
            delivery_days,
            rng.lognormvariate(4, 1),
            1.0,
            rng.expovariate(0.02),
            rng.random() < 0.7,
        ]
        if row_id % 10 == 0:
            label, features = 0, [29, 50.0, 1.0, 12.0, True]
        elif row_id % 7 == 0:
            features[row_id % 5] = NAN if row_id % 5 in (1, 3) else None
        rows.append(
            (
                row_id,
                row_id % 3,
                f"order {row_id // 2}",
                None,
                None if row_id % 41 == 1 else label,
                *features,
            )
        )
    return rows


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the given table's schema."""
    schema = (
        to_arrow_schema(SCHEMAS[table_name])
        if table_name in SCHEMAS
        else FEATURE_ROW_SCHEMA
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    # Parquet statistics exclude NaN, so DuckDB would infer from them that a column has no NaNs.
    pq.write_table(table, path, write_statistics=False)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for table_name, rows in tables.items():
        write_rows(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)
