"""Synthetic retail test data with frequent ties, nulls, duplicates and boundary values.

All names, email addresses and malformed CSV records are fictitious.
"""

from __future__ import annotations

import csv
import io
import random
import uuid
from datetime import date, datetime, time, timedelta
from decimal import Decimal

SAMPLE_DATES = [
    date.fromisoformat(day)
    for day in (
        *(
            "2025-07-20",
            "2025-07-21",
            "2025-07-22",
            "2025-07-23",
            "2025-07-27",
            "2025-07-28",
        ),
        *(
            "2025-07-31",
            "2025-08-01",
            "2025-08-04",
            "2025-08-07",
            "2025-10-05",
            "2025-10-27",
        ),
    )
]
# Covers both sides of midnight, gaps of exactly 1 and 30 minutes, and a time in some zones' DST gap.
SAMPLE_TIMES = [
    time.fromisoformat(time_str)
    for time_str in (
        *("00:00:00", "00:00:30", "00:29:59.999999", "02:15:00", "12:00:00"),
        *("12:01:00", "12:31:00", "13:01:00.000001", "23:59:30", "23:59:59.999999"),
    )
]
ARRIVAL_DELAYS = [
    timedelta(hours=hours) for hours in (-1, 1, 1, 1, 24, 30, 48, 200)
] + [timedelta(hours=24, microseconds=1)]
TEXTS = [
    *(
        None,
        "",
        " ",
        "Ana",
        "ana",
        " Ana ",
        "NULL",
        "\\N",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "#1",
        "back\\",
        "tab\there",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "\r",
        "é",
        "é",
        "～",
        "\U0001f600" * 100,
        "x" * 101,
    ),
]
PRICES = [
    None,
    *map(
        Decimal, ("0.00", "0.10", "2.50", "2.50", "7.35", "19.99", "-1.00", "99999.99")
    ),
]
QUANTITIES = [None, -3, -1, 0, 1, 1, 1, 1, 2, 2, 5, 2**31]
STOCKS = [None, -1, 0, 3, 3, 10, 40, 2**31 - 1, 2**40]
CATEGORIES = [None, "", "toys", " Toys", "TOYS", "garden", "Épicerie"]
PAYMENT_METHODS = [
    None,
    "",
    "  ",
    "card",
    " CARD ",
    "card\t",
    "notes",
    "unknown",
    "É",
    "m" * 51,
]
MALFORMED_FIELDS = [
    *(
        "3.0",
        "n/a",
        " 3",
        "+7",
        "-0",
        "007",
        "1e3",
        "٣",
        "9223372036854775808",
        "1.234",
        ".5",
        "5.",
        '""',
        '"4"',
    ),
    *(
        "2025-02-29 00:00:00",
        "2025-07-22 24:00:00",
        "2025-07-22 10:00:60",
        "2025-07-22T10:00:00",
        "2025-07-22",
    ),
    *(
        "2025-07-22 10:00:00.1",
        "2025-07-22 10:00:00.1234567",
        "2025-07-22 10:00:00Z",
        '"2025-07-22 10:00:00\n"',
    ),
    *('"open', 'in"side', '"closed"late', "a,b", "bare\nbreak", '"3\n"'),
]


def generate_edge_case_tables(
    seed: int, transaction_count: int = 900
) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, sampling from small value pools to force frequent collisions."""
    rng = random.Random(seed)
    choice = rng.choice

    def new_id() -> str:
        return str(uuid.UUID(int=rng.getrandbits(128)))

    def sample_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.05
            else datetime.combine(
                choice(SAMPLE_DATES[: choice([2, 4, 12, 12])]), choice(SAMPLE_TIMES)
            )
        )

    def sample_foreign_key(ids: list[str]) -> str | None:
        """Sample a skewed key: the first ID gets over a third of the samples, and a few are null or orphaned."""
        return rng.choices(
            [ids[0], choice(ids), None, ids[0].swapcase(), f"{ids[0]} ", ""],
            [40, 52, 4, 2, 1, 1],
        )[0]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    store_ids = ["S-1", "S-2", "～", "\U0001f3ea"]
    product_ids = [f"P-{i}" for i in range(14)]
    employee_ids = [new_id() for _ in range(8)]
    customer_ids = [new_id() for _ in range(24)]
    emails = [None, "", "no-at-sign", *(f"user{i}@mail.test" for i in range(30))]

    def make_customer(customer_id: str) -> tuple:
        email = choice(emails)
        return (
            customer_id,
            choice(TEXTS),
            choice([email, email and f" {email.upper()}", "none@mail.test"]),
            sample_timestamp(),
        )

    def make_product(product_id: str) -> tuple:
        return (
            product_id,
            choice(TEXTS[:6]),
            choice(CATEGORIES),
            choice(PRICES),
            choice(STOCKS),
            sample_timestamp(),
        )

    def make_transaction() -> tuple:
        created_at = sample_timestamp()
        foreign_keys = [
            sample_foreign_key(ids)
            for ids in (
                customer_ids[:-2],
                product_ids[:-1],
                employee_ids[:-1],
                store_ids[:-1],
            )
        ]
        arrived_at = (created_at or datetime(2025, 7, 25)) + choice(ARRIVAL_DELAYS)
        return (
            new_id(),
            *foreign_keys,
            choice(QUANTITIES),
            choice(PAYMENT_METHODS),
            created_at,
            arrived_at,
        )

    def repeat_ids(ids: list[str]) -> list[str]:
        return [key for key in ids for _ in range(choice([1, 2, 5]))]

    tables = {
        "raw_stores": with_duplicates(
            [(key, choice(TEXTS), sample_timestamp()) for key in repeat_ids(store_ids)]
        ),
        "raw_employees": with_duplicates(
            [
                (key, choice(TEXTS), sample_foreign_key(store_ids), sample_timestamp())
                for key in repeat_ids(employee_ids)
            ]
        ),
        "raw_customers": with_duplicates(
            [make_customer(key) for key in repeat_ids(customer_ids)]
        ),
        "raw_products": with_duplicates(
            [make_product(key) for key in repeat_ids(product_ids)]
        ),
        "raw_transactions": with_duplicates(
            [make_transaction() for _ in range(transaction_count)]
        ),
    }
    incoming_products = [
        make_product(choice([*product_ids, "p-1", "N-1", "N-2"])) for _ in range(25)
    ] + tables["raw_products"][:25]
    tables["incoming_products"] = [
        (i, *row) for i, row in enumerate(with_duplicates(incoming_products))
    ]

    redelivered_rows = [
        row[:-1]
        for row in tables["raw_transactions"][:200]
        if row[-2] and row[-2].day < 23
    ]
    landing_tables = {
        "transactions": with_duplicates(
            redelivered_rows + [make_transaction()[:-1] for _ in range(200)]
        ),
        "customers": [make_customer(new_id()) for _ in range(150)],
        "products": [make_product(f"L-{i}") for i in range(150)],
    }
    tables["landing_records"] = [
        (i, *record)
        for i, record in enumerate(_generate_landing_records(rng, landing_tables))
    ]

    tables["daily_runs"] = []
    for run_id in range(70):
        day = choice(SAMPLE_DATES + [date(2025, 9, 5)])
        started_at = choice(
            [
                None,
                *[datetime.combine(day + timedelta(days=2), choice(SAMPLE_TIMES))] * 6,
            ]
        )
        state = choice(["success", "success", "failed", "SUCCESS"])
        job = choice(["ingest", "transform"])
        tables["daily_runs"].append(
            (run_id, job, day + timedelta(days=1), 1, state, started_at)
        )
    return tables


def _format_csv_field(value: object) -> str:
    if value is None:
        return ""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([value])
    return buffer.getvalue().removesuffix("\r\n")


def _generate_landing_records(
    rng: random.Random, landing_tables: dict[str, list[tuple]]
) -> list[tuple[str, int, str]]:
    """Generate records for six CSV files per table: one header-only, two well-formed and three with malformed rows."""
    records = []
    for table, rows in landing_tables.items():
        for file_index in range(6):
            path = f"staging/{table}/created_date={SAMPLE_DATES[file_index // 2]}/{table}-{file_index}.csv"
            lines = ["header"]
            for row in rows[file_index - 1 :: 5] if file_index else []:
                fields = [_format_csv_field(value) for value in row]
                if file_index > 2 and rng.random() < 0.7:
                    fields[rng.choice([0, -3, -3, -2, -1, -1])] = rng.choice(
                        MALFORMED_FIELDS
                    )
                lines.append(",".join(fields))
            records += [
                (path, position, line)
                for position, line in enumerate(
                    lines + [""] * (file_index == 5), start=1
                )
            ]
    return records
