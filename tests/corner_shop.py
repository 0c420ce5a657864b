"""One day of synthetic retail data, small enough to calculate expected results by hand."""

from __future__ import annotations

from datetime import date

DAY = date(2025, 7, 21)
NEXT_DAY = date(2025, 7, 22)

_OPENING_TIMESTAMP = "2025-07-21 00:00:00"


def make_transaction(
    number: int,
    customer_id: str,
    product_id: str,
    store_id: str,
    quantity: int,
    created_at: str,
) -> tuple:
    return (
        f"T{number}",
        customer_id,
        product_id,
        "E1",
        store_id,
        quantity,
        "card",
        created_at,
        created_at,
    )


TABLES = {
    "raw_stores": [
        ("S1", "Store One", _OPENING_TIMESTAMP),
        ("S2", "Store Two", _OPENING_TIMESTAMP),
    ],
    "raw_employees": [("E1", "Citra", "S1", _OPENING_TIMESTAMP)],
    "raw_customers": [
        ("C1", "Ani", "ani@mail.test", _OPENING_TIMESTAMP),
        ("C2", "Budi", "budi@mail.test", _OPENING_TIMESTAMP),
    ],
    "raw_products": [
        ("P1", "Coffee", "drinks", "10.00", 50, _OPENING_TIMESTAMP),
        ("P2", "Tea", "drinks", "2.50", 50, _OPENING_TIMESTAMP),
    ],
    "raw_transactions": [
        make_transaction(1, "C1", "P1", "S1", 2, "2025-07-21 00:00:00"),
        make_transaction(2, "C1", "P2", "S1", 4, "2025-07-21 23:59:59.999999"),
        make_transaction(3, "C2", "P1", "S2", 1, "2025-07-21 12:00:00"),
        make_transaction(4, "C2", "unknown", "S2", 3, "2025-07-21 12:00:00"),
        make_transaction(5, "C1", "P2", "unknown", 2, "2025-07-21 13:00:00"),
        make_transaction(6, "C1", "P1", "S1", 5, "2025-07-22 00:00:00"),
        make_transaction(7, "C2", "P2", "S2", 1, "2025-07-21 14:00:00"),
    ],
}
