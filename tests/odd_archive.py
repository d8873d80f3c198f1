"""Generate a small edge-case archive with many ties, nulls, duplicates and boundary values.

All data, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
WHOLE = pa.int64()
REAL = pa.float64()
ID_NAME_FIELDS = {"id": WHOLE, "name": TEXT}
FILE_SCHEMA = {"file_name": TEXT, "content": TEXT, "received_at": TIME}
TEXT_ATTRIBUTES = dict.fromkeys(
    ["grape_variety", "grain_variety", "blend", "barrel_type"], TEXT
)
SCHEMAS = {
    "log_files": FILE_SCHEMA,
    "catalog_files": FILE_SCHEMA,
    "log_messages": {
        "trace_id": TEXT,
        "ts": TIME,
        "message_type": TEXT,
        "details": TEXT,
        "received_at": TIME,
    },
    "market_prices": {
        "quote_id": TEXT,
        "ts": TIME,
        "price_usd": REAL,
        "file_name": TEXT,
        "received_at": TIME,
    },
    "late_prices": {
        "quote_id": TEXT,
        "ts": TEXT,
        "price_usd": REAL,
        "venue": TEXT,
        "file_name": TEXT,
        "received_at": TIME,
    },
    "products": {
        "id": WHOLE,
        "code": TEXT,
        "product_category": pa.struct(ID_NAME_FIELDS),
        "region": pa.struct({**ID_NAME_FIELDS, "country": pa.struct(ID_NAME_FIELDS)}),
        "sub_varietal": pa.struct(ID_NAME_FIELDS),
        "brand": pa.struct(ID_NAME_FIELDS),
        "attribute_json": pa.struct(
            {
                "abv": REAL,
                "bottle_ml": REAL,
                "year": WHOLE,
                "age": WHOLE,
                **TEXT_ATTRIBUTES,
            }
        ),
    },
    "watch_list": {"sku": TEXT, "list_position": WHOLE},
}

SKUS = ["HOT-1"] * 5 + ["RED-2", "RED-3", "red-3", "RÉD-4", "R🍷D-2", "RED-22", "DRY-5"]
# Week, month, quarter and reporting period boundaries, plus a time in New York's DST gap.
BASE_TIMESTAMPS = [datetime(2024, month, 1) for month in range(1, 13)] + [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 27),
    datetime(2024, 12, 30),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (
        0,
        0,
        0,
        1,
        900,
        901,
        1799,
        1800,
        1801,
        86_400,
        86_401,
        604_800,
        604_801,
    )
]
NAMES = [
    "Alder",
    "alder",
    " Birch ",
    'Cedar, "Old"',
    "Back\\slash\\",
    "Two\nLines",
    "Río",
    "",
    None,
]


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return _write(
        output_dir,
        log_files=_generate_log_files(rng),
        log_messages=_generate_messages(rng),
        market_prices=[_generate_quote(rng) for _ in range(500)],
        late_prices=[_generate_late_quote(rng) for _ in range(60)],
        products=[_generate_product(rng, product_id) for product_id in range(14)]
        + _generate_single_brand_products(rng),
        catalog_files=[
            _generate_catalog_file(rng, file_index) for file_index in range(25)
        ],
        watch_list=[
            {"sku": sku, "list_position": position}
            for position, sku in enumerate(["RED-3", "NONE-0", "HOT-1"], 1)
        ],
    )


def write_empty_archive(output_dir: Path) -> str:
    return _write(output_dir, **{name: [] for name in SCHEMAS})


def _write(output_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + rng.choice([1, -1]) * rng.choice(TIME_OFFSETS)


def _maybe_null(rng: random.Random, value: object) -> object:
    return value if rng.random() < 0.92 else None


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(260):
        trace_id = rng.choice([f"t{index}"] * 12 + ["t1", "T1", "t1 ", "", None])
        start_ts = _random_timestamp(rng)
        sku = rng.choice(SKUS)
        quantity = rng.choice([0, 1, 2, 2, 3, 3, 5, 5])
        order_details = [f"buy {sku} {quantity}", f"sell {sku} {quantity}"] * 8 + [
            f"rebuy\u2003{sku}\xa0\t00{quantity}.5",
            f"SELL {sku} 1",
            f"sell {sku} -3",
            f"sell {sku} {2**63} or buy {sku} 1",
            f"buy later, sell {sku} {quantity} | desk",
        ]
        amounts = ["20", "$21.00", "USD 1,0.5", "10.", "pending", "20\n", "40.0"]
        for message_type, detail_options in [
            ("ORDER", order_details),
            ("TRANSACTION", amounts),
            ("RESULT", ["ok", "no"]),
            ("RESPONSE", ["200"]),
        ]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                ts = start_ts + rng.choice([1, 1, 1, -1]) * rng.choice(TIME_OFFSETS) * (
                    message_type != "ORDER"
                )
                row = {
                    "trace_id": trace_id,
                    "ts": _maybe_null(rng, ts),
                    "message_type": message_type,
                }
                row["details"] = _maybe_null(rng, rng.choice(detail_options))
                for _ in range(rng.choice([1] * 9 + [2])):
                    rows.append(
                        {
                            **row,
                            "received_at": ts
                            + rng.choice([1] * 9 + [-1]) * rng.choice(TIME_OFFSETS),
                        }
                    )
    return rows


def _generate_log_files(rng: random.Random) -> list[dict]:
    text = "boot noise\n"
    for row in _generate_messages(rng):
        fields = [
            str(row["ts"] or "2024-02-30 24:00:00"),
            row["message_type"],
            row["trace_id"],
            row["details"],
        ]
        line = " | ".join(field for field in fields if field is not None)
        text += (
            rng.choice([""] * 20 + [" ", "\ufeff", f"{fields[0]} | WARN | x | y\n"])
            + line
        )
        text += rng.choice(
            ["\n"] * 12
            + ["\r\n", "\r", "\n\n", "\u3000\n", "\u2028", "\n  at line 3\n"]
        )
    split_offsets = sorted(rng.choices(range(len(text)), k=40))
    split_offsets = sorted(
        [
            0,
            *split_offsets,
            *split_offsets[:5],
            *(offset + 3 for offset in split_offsets[5:15]),
            *(text.find("\n", offset) + 1 for offset in split_offsets[15:30]),
            len(text),
        ]
    )
    contents = {
        f"log_{'0' * (1 - index % 2)}{index // 2 * 3}.txt": text[start:end]
        for index, (start, end) in enumerate(pairwise(split_offsets))
    }
    contents |= {
        "log_999.txt": max(contents.values(), key=len),
        "log_3.txt.bak": text,
        "old/log_4.txt": text,
        "_log": "",
    }
    return [
        {"file_name": name, "content": content, "received_at": _random_timestamp(rng)}
        for name, content in contents.items()
    ]


def _generate_quote(rng: random.Random) -> dict:
    sku = rng.choice(SKUS[:-1])
    ts = _random_timestamp(rng) + rng.choice([0, 0, 0, 1, -1]) * timedelta(
        microseconds=1
    )
    return {
        "quote_id": rng.choice(
            [f"{sku}-{rng.randrange(40)}"] * 20
            + [sku, f"{sku}-", f"{sku}-1\n", "-7", "7", None]
        ),
        "ts": _maybe_null(rng, ts),
        "price_usd": rng.choice(
            [10.0, 10.0, 10.25, 8.0, 20.0, 100.0] * 3 + [0.0, -1.0, math.nan, None]
        ),
        "file_name": f"market_prices_{rng.randrange(5)}.parquet",
        "received_at": ts + rng.choice([1, 1, 1, -1]) * rng.choice(TIME_OFFSETS),
    }


def _generate_late_quote(rng: random.Random) -> dict:
    ts = _random_timestamp(rng)
    ts_strings = [str(ts), ts.isoformat(), f"{ts}.5"] * 3 + [
        None,
        "n/a",
        "2024-02-30 00:00:00",
        f"{ts}Z",
        f" {ts}",
    ]
    return {
        **_generate_quote(rng),
        "ts": rng.choice(ts_strings),
        "venue": rng.choice(NAMES),
    }


def _generate_product(rng: random.Random, product_id: int) -> dict:
    def generate_id_name_struct(**extra_fields: object) -> dict | None:
        return _maybe_null(
            rng,
            {
                "id": _maybe_null(rng, rng.randrange(2)),
                "name": rng.choice(NAMES),
                **extra_fields,
            },
        )

    return {
        "id": product_id,
        "code": rng.choice(
            ["HOT-1", "RED-2", "RED-3", "RÉD-4", "DRY-5", "DRY-5 ", "Red-2", "", None]
        ),
        "product_category": generate_id_name_struct(),
        "region": generate_id_name_struct(country=generate_id_name_struct()),
        "sub_varietal": generate_id_name_struct(),
        "brand": generate_id_name_struct(),
        "attribute_json": _maybe_null(
            rng,
            {"abv": 11.4, "bottle_ml": 750.0, "year": 2001, "blend": rng.choice(NAMES)},
        ),
    }


def _generate_single_brand_products(rng: random.Random) -> list[dict]:
    shared_fields = {
        "brand": {"id": 7, "name": "Elm"},
        "product_category": {"id": 1, "name": "Wine"},
    }
    return [
        {**_generate_product(rng, 100 + index), "code": sku, **shared_fields}
        for index, sku in enumerate(["HOT-1", "RED-2", "RED-3"])
    ]


def _generate_catalog_file(rng: random.Random, file_index: int) -> dict:
    products = [
        _generate_product(rng, rng.randrange(10, 60)) for _ in range(rng.randrange(4))
    ]
    for product in products:
        overrides = [
            {"id": None},
            {"attribute_json": {"year": "NV"}},
            {"étiquettes": [{"a": 1}]},
            {"x": {"y": {"z": {"on": True}}, "e": {}}},
        ]
        product.update(
            rng.choice([{}, {"code": f"NEW-{rng.randrange(9)}"}, *overrides])
        )
    text = json.dumps(
        products, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    content = rng.choice(
        [text] * 15 + [text[:-1], "", '{"error": 1}', f"{text} x", "[1]"]
    )
    return {
        "file_name": f"skus_{file_index}.json",
        "content": content,
        "received_at": rng.choice(BASE_TIMESTAMPS),
    }
