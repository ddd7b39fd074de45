"""Synthetic shop data made up mostly of edge cases, including deliberately malformed rows.

Values are sampled from very small pools, so ties, duplicates, nulls and boundary values are common.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from tests.builders import at, make_event, item, make_product, text_row, write_inputs

# Load timestamps at and around the cutoffs of the default runs and the logged runs below.
LOAD_TIMESTAMPS = [
    "2024-11-03 01:30",
    "2024-12-30 02:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 12:00",
    "2025-03-09 02:30",
    "2025-04-01 11:59:59.5",
    "2025-04-01 12:00",
    "2025-06-10 00:00",
    "2025-06-30 18:00",
]

RUNS = [
    ("r1", at("2024-12-30 02:00"), "prod"),
    ("r2", at("2025-01-02 00:00"), "prod"),
    ("r3", at("2025-01-02 00:00"), "prod"),
    ("r4", at("2025-01-02 12:00"), "prod"),
    ("r5", at("2025-03-09 03:00"), "prod"),
    ("r6", at("2025-06-10 02:00"), "prod"),
    ("r7", at("2024-01-01 00:00"), "dev"),
    ("r8", at("2025-04-01 12:00"), "Prod"),
]

PRODUCT_IDS = [*(f"p{i}" for i in range(14)), " p1 ", "P1", "", None, 7]

EVENT_FIELD_VALUES = {
    "event_type": [
        *["order_placed"] * 7,
        *[" Order_Placed ", "page_view", "add_to_cart", "checkout"] * 2,
        *["order_cancelled", "order placed", None],
    ],
    "id": [*(f"c{i}" for i in range(12)), " c1", "c1", "c1", "", None],
    "name": ["mary-jane o'NEIL", " ÅSA öberg ", "", None],
    "email": [
        *[None] * 20,
        *["", "no-at.example"] * 10,
        " A@Mail.example ",
        "b@mail.example",
    ],
    "phone": [*[None, "n/a", "12345"] * 20, "+9 (012) 345-6789", 5550001111],
    "tier": ["gold", "GOLD", " gold ", "inner circle", "", None],
    "city": ["tacor", "nevda-on-sea ", None],
    "country": ["xa", " XB ", "zz", None],
    "order_id": [*(f"o{i}" for i in range(40)), " o1 ", "", None, None],
    "channel": ["web", " Web ", "shop", "pop up", "", None],
    "currency": ["eur", " USD ", "xgd", None],
    "total_amount": ["10.00", "$1,299.50", 20, "20.01", "EUR 5", None],
    "method": ["card", "Pay Later", " card", None],
    "status": [
        *["success"] * 6,
        "SUCCESS",
        "failed",
        "failed",
        "pending",
        " success",
        None,
    ],
    "is_test_event": [*[False] * 12, "no", "yes", 1, True, " True ", None],
}

ITEM_FIELD_VALUES = {
    "qty": [1, 1, 1, "2", " 3 ", 2.5, -1, 0, "two", "1e1", None],
    "unit_price": [
        "10.00",
        10,
        "$10",
        "1.005",
        "$1,000,000.01",
        "-14",
        "98765432109",
        "€3",
        None,
    ],
    "discount_pct": [None, None, 0, 10, "30", 33.3, 60, 61, -10, "15%", ""],
}

PRODUCT_FIELD_VALUES = {
    "name": ["Lamp", " Shirt ", None],
    "category": [
        *["electronics", " APPAREL ", "home goods"],
        *["baker's pantry", "toys/games", "", None],
    ],
    "brand": ["lumo & kin", None],
    "is_available": [True, "Yes", "y", 1, "0", None],
    "tags": [["a", None, 3], [], "a, b", None],
    "weight_kg": [1.5, "1.2 kg", None],
    "warranty_yr": [2, "1.5", "lifetime"],
    "cost_price": [6, "175.31", "-3.5", "1,020", None],
    "list_price": [10, "10.0", "200", 0, "-8", "$49", None],
    "qty_on_hand": [0, 5, "6", 400, -4, "n/a"],
    "reorder_lvl": [5, 5, "50", None],
}

DAYS = ["30/12/2024", "2/1/2025", "09/03/2025", "10/03/2025", "10/06/2025"]
TIMES = [
    "00:00:00",
    "1:30:0",
    "02:00:00",
    "02:30:00",
    "02:30:00",
    "03:00:00",
    "03:30:01",
]
INVALID_TIMESTAMPS = ["31/02/2025 10:00:00", "2025-03-09T02:30:00Z", None]

# Order dates from oldest to newest. Later loads sample from a longer prefix of this list.
ORDER_DATES = [
    *[
        None,
        "5/1/2024",
        " 2024-12-01",
        "2024-11-2",
        "2024-12-16",
        "30/12/2024",
        "2024-12-17",
    ],
    *[
        "2025-03-01",
        "2025-03-08",
        "2025-04-30",
        "2025-06-03",
        "2025-06-10",
        "2025-07-02",
    ],
]

WRONG_TYPE_VALUES = [
    "text",
    5,
    [],
    {},
    None,
    '{"id": "c1", "city": "x", "status": "success"}',
    "[{}]",
]
INVALID_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "7",
    "[{}]",
    '{"event_id": "e1"',
    "{'a': 1}",
    "{} x",
    "x",
]


def write_edge_case_shop(folder: Path, seed: int, events: int = 900) -> str:
    rng = random.Random(seed)

    def sample_fields(pools: dict[str, list]) -> dict:
        return {name: rng.choice(pool) for name, pool in pools.items()}

    def maybe_corrupt_payload(row: tuple, json_keys: list[str]) -> tuple:
        """Occasionally prepend or append a duplicate JSON key with a value of the wrong type."""
        payload, *metadata = row
        if rng.random() < 0.08:
            invalid_field = f'"{rng.choice(json_keys)}": {json.dumps(rng.choice(WRONG_TYPE_VALUES))}'
            payload = rng.choice(
                [
                    f"{{{invalid_field}, {payload[1:]}",
                    f"{payload[:-1]}, {invalid_field}}}",
                ]
            )
        return payload, *metadata

    def generate_event() -> tuple:
        load_index = rng.randrange(len(LOAD_TIMESTAMPS))
        items = [
            (
                item(rng.choice(PRODUCT_IDS), **sample_fields(ITEM_FIELD_VALUES))
                if rng.random() < 0.97
                else rng.choice(WRONG_TYPE_VALUES)
            )
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))
        ]
        occurred_at = f"{rng.choice(DAYS)} {rng.choice(TIMES)}"
        row = make_event(
            rng.choice([f"e{rng.randrange(events)}"] * 30 + [None, " e1 "]),
            LOAD_TIMESTAMPS[load_index],
            rng.choice(
                ["feed", "till", None]
                if load_index < len(LOAD_TIMESTAMPS) - 1
                else ["feed", "new"]
            ),
            occurred_at=(
                occurred_at if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
            ),
            placed_at=rng.choice(ORDER_DATES[: load_index + 5]),
            items=items if rng.random() < 0.97 else rng.choice(WRONG_TYPE_VALUES),
            **sample_fields(EVENT_FIELD_VALUES),
        )
        return maybe_corrupt_payload(row, ["customer", "order", "metadata", "coupon"])

    def generate_product() -> tuple:
        row = make_product(
            rng.choice(PRODUCT_IDS[2:]),
            rng.choice(LOAD_TIMESTAMPS),
            **sample_fields(PRODUCT_FIELD_VALUES),
        )
        return maybe_corrupt_payload(row, ["pricing", "stock", "specs"])

    def add_invalid_and_duplicate_rows(rows: list[tuple]) -> list[tuple]:
        invalid_rows = [
            text_row(payload, rng.choice(LOAD_TIMESTAMPS))
            for payload in INVALID_PAYLOADS
        ]
        return rows + invalid_rows + rng.sample(rows, len(rows) // 10)

    orders = add_invalid_and_duplicate_rows([generate_event() for _ in range(events)])
    products = add_invalid_and_duplicate_rows(
        [generate_product() for _ in range(events // 6)]
    )
    exchange_rates = [
        (
            at(rng.choice(LOAD_TIMESTAMPS)).date(),
            rng.choice(["EUR", "INR", "USD"]),
            rng.choice([0.012, 1.1, 1.25, 0.0, -1.0, None, math.inf, math.nan]),
            at(rng.choice(LOAD_TIMESTAMPS)),
        )
        for _ in range(60)
    ]
    return write_inputs(folder, orders, products, RUNS, exchange_rates)
