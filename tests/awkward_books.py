"""Generate random synthetic accounting data covering the edge cases the declared schema allows.

Values are drawn from small pools so that ties, duplicates, zero sums and boundary dates are common. Nullable
columns are often null, foreign keys are often orphaned, and some rows fall before or after the history range.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from closeline.periods import add_months
from closeline.sources import schema
from closeline.sources.schema import Table
from tests.sample_books import ACCOUNTS, DEPARTMENTS, REGIONS, TABLES

ROWS = {
    "customers": 24,
    "projects": 30,
    "ledger": 4000,
    "plan": 500,
    "subscriptions": 600,
    "headcount": 700,
    "utilization": 150,
    "project_financials": 400,
    "invoices": 400,
    "payments": 600,
    "budget_drivers": 150,
}

# Rows that share these key columns must be exact duplicates.
UNIQUE_KEYS = {
    schema.LEDGER: ("entry_id",),
    schema.SUBSCRIPTIONS: ("customer_id", "month_start", "loaded_at"),
    schema.INVOICES: ("invoice_id", "as_of_date"),
    schema.PAYMENTS: ("payment_id",),
    schema.BUDGET_DRIVERS: ("driver_id",),
}

CLOSE_DATE = date(2026, 6, 30)
CUSTOMER_IDS = [f"C{n}" for n in range(ROWS["customers"] + 2)]
MONTHS = [
    add_months(CLOSE_DATE, -offset)
    for offset in (
        44,
        42,
        41,
        40,
        30,
        29,
        24,
        *range(19, -3, -1),
        *range(6),
        -6,
        -7,
        -9,
    )
]
DAYS = [
    CLOSE_DATE - timedelta(offset)
    for offset in (-40, -1, 0, 1, 30, 31, 60, 61, 90, 91, 180, 181, 400, 1246, 1400)
]
AMOUNTS = [
    "0",
    "0",
    "0.01",
    "0.05",
    "0.06",
    "1",
    "-1",
    "2.50",
    "33.33",
    "100",
    "100",
    "-100",
    "60000",
    "99999.99",
]

VALUE_POOLS = {
    "account_id": [*ACCOUNTS, *["A4000"] * 12, "a4000", "A9999", ""],
    "department_id": [*DEPARTMENTS, *DEPARTMENTS, *["D03"] * 6, "D03 ", "D00"],
    "region_id": [*list(REGIONS) * 5, "r10", ""],
    "customer_id": [*CUSTOMER_IDS, *["C1"] * 12, "c1", ""],
    "parent_customer_id": CUSTOMER_IDS,
    "project_id": [*(f"P{n}" for n in range(ROWS["projects"] + 2)), "", "Unknown"],
    "employee_id": [f"E{n}" for n in range(20)],
    "invoice_id": [f"INV{n}" for n in range(300)],
    "customer_name": [
        "Twin",
        "Twin",
        ' Smith, "Jones" \\ Co ',
        "Café 確認",
        "two\nlines",
    ],
    "industry": ["Freight", ""],
    "segment": ["Enterprise", "SMB", "smb", "Unknown"],
    "billing_cadence": ["Annual", "Quarterly"],
    "credit_risk_tier": ["A", "B", "C", " c", "Z"],
    "renewal_month": [0, 1, 4, 5, 6, 13],
    "payment_terms_days": [0, 30, 60],
    "days_to_pay": [-3, 0, 10, 30, 400],
    "project_type": ["Training", "Implementation"],
    "contract_type": [
        "Time and Materials",
        "Fixed Price",
        "Fixed Price",
        "fixed price",
    ],
    "status": ["Completed", "Completed", "Completed", "In Progress"],
    "business_line": ["Subscription", "Services", "Unknown"],
    "entry_type": [
        "Vendor",
        "Vendor",
        "Vendor",
        "Payroll",
        "Project",
        "Correction",
        "Subscription",
    ],
    "memo": [
        "Bill 7",
        " BILL   7 ",
        "bill\t7",
        "bill 7\n",
        "Écrou 7",
        "écrou 7",
        "",
        "   ",
    ],
    "plan_version": ["V1", "V2"],
    "scenario": ["Budget", "Q2 Forecast"],
    "invoice_type": ["Subscription", "Professional Services", "Other"],
    "invoice_status": ["Paid", "Past Due", "Partially Paid", "Open"],
    "as_of_date": [CLOSE_DATE, CLOSE_DATE, date(2026, 5, 31), date(2026, 7, 31)],
    "fte": ["1", "1", "0.25", "0.05", "0", "-1", "1.01"],
    "utilization_rate": ["0", "0.5", "1", "1.0001", "-0.0001"],
    "entry_id": [n * 37 - 5000 for n in range(6000)],
    "payment_id": range(2000),
    "driver_id": range(500),
    "posted_at": [
        "2026-04-30 23:59:59.999999",
        "2026-05-01",
        "2026-06-05 23:59:59",
        "2026-06-06",
        "2026-07-06",
    ],
    "loaded_at": [
        "2026-04-30 23:59:59.999999",
        "2026-05-01",
        "2026-05-01 00:00:00.000001",
        "2026-07-02",
    ],
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table except the lookup tables, in the format `write_books` expects."""
    rng = random.Random(seed)
    return {
        name: _generate_table_rows(rng, TABLES[name], row_count)
        for name, row_count in ROWS.items()
    }


def _generate_table_rows(
    rng: random.Random, table: Table, row_count: int
) -> list[dict]:
    rows = [
        {column: _generate_value(rng, table, column) for column in table.columns}
        for _ in range(row_count)
    ]
    if table in schema.DIMENSIONS:
        (key,) = table.key
        return [{**row, key: f"{key[0].upper()}{n}"} for n, row in enumerate(rows)]
    if table is schema.LEDGER:
        linked_rows = rows[:150]
        for row in linked_rows[:140]:
            row["corrects_entry_id"] = rng.choice(
                [other["entry_id"] for other in linked_rows] + [row["entry_id"], 1] * 3
            )
    if table is schema.PAYMENTS:
        for row in rows[::2]:
            row["invoice_id"] = rng.choice([None, "", "unknown"])
    rows += rng.choices(rows, k=row_count // 10)
    if table in UNIQUE_KEYS:
        first_by_key = {}
        rows = [
            first_by_key.setdefault(
                tuple(row[column] for column in UNIQUE_KEYS[table]), row
            )
            for row in rows
        ]
    return rng.sample(rows, len(rows))


def _generate_value(
    rng: random.Random, table: Table, column: str
) -> str | int | date | datetime | Decimal | None:
    if column == "corrects_entry_id" or (
        not table.is_required(column) and rng.random() < 0.08
    ):
        return None
    if column in VALUE_POOLS:
        return rng.choice(VALUE_POOLS[column])
    if table.columns[column] == schema.DATE:
        return rng.choice(MONTHS if "month" in column else DAYS)
    return (
        rng.choice(AMOUNTS)
        if rng.random() < 0.7
        else Decimal(rng.randint(-2_000, 90_000)).scaleb(-2)
    )
