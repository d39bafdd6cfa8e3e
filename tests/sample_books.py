"""Small books for tests. Every name and figure here is made up.

A test gives only the values that matter to it, with dates and amounts as text or plain numbers.
The other columns get a harmless default, and the code tables a small standard chart.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from closeline import chart
from closeline.sources import schema
from closeline.sources.schema import Table

TABLES = {
    "accounts": schema.ACCOUNTS,
    "departments": schema.DEPARTMENTS,
    "regions": schema.REGIONS,
    "customers": schema.CUSTOMERS,
    "projects": schema.PROJECTS,
    "ledger": schema.LEDGER,
    "plan": schema.PLAN,
    "subscriptions": schema.SUBSCRIPTIONS,
    "headcount": schema.HEADCOUNT,
    "utilization": schema.UTILIZATION,
    "project_financials": schema.PROJECT_FINANCIALS,
    "invoices": schema.INVOICES,
    "payments": schema.PAYMENTS,
    "budget_drivers": schema.BUDGET_DRIVERS,
}

ACCOUNTS = {
    "A4000": (chart.REVENUE, chart.SUBSCRIPTION_REVENUE),
    "A4010": (chart.REVENUE, chart.SERVICES_REVENUE),
    "A4020": (chart.REVENUE, chart.SERVICES_REVENUE),
    "A5020": (chart.COST_OF_REVENUE, chart.COST_OF_SERVICES),
    "A5110": (chart.COST_OF_REVENUE, chart.COST_OF_SUBSCRIPTION),
    "A7010": (chart.OPERATING_EXPENSE, chart.SALES_MARKETING),
    "A7210": (chart.OPERATING_EXPENSE, chart.RESEARCH_DEVELOPMENT),
    "A7410": (chart.OPERATING_EXPENSE, chart.GENERAL_ADMINISTRATIVE),
    "A8010": (chart.NON_CASH_EXPENSE, chart.DEPRECIATION),
}
DEPARTMENTS = {
    "D03": ("Professional Services", "Cost of Revenue"),
    "D31": ("Sales", "Sales & Marketing"),
    "D51": ("Finance", "General & Administrative"),
    "D52": ("People", "General & Administrative"),
}
REGIONS = {"R10": ("North", "0.6"), "R20": ("South", "0.4")}

STANDARD_ROWS = {
    "accounts": [
        {
            "account_id": key,
            "account_code": int(key[1:]),
            "statement_section": section,
            "pnl_line": line,
        }
        for key, (section, line) in ACCOUNTS.items()
    ],
    "departments": [
        {
            "department_id": key,
            "department_name": name,
            "function_group": group,
            "budget_owner": f"Head of {name}",
        }
        for key, (name, group) in DEPARTMENTS.items()
    ],
    "regions": [
        {"region_id": key, "region_name": name, "revenue_weight": w}
        for key, (name, w) in REGIONS.items()
    ],
    "customers": [{"customer_id": "C1"}],
    "projects": [{"project_id": "P1"}],
}

# By column name; `{n}` is the row's number in its table. Other amounts are 0 and anything else is null.
DEFAULTS = {
    "account_id": "A4000",
    "department_id": "D03",
    "region_id": "R10",
    "customer_id": "C1",
    "project_id": "P1",
    "entry_id": "{n}",
    "payment_id": "{n}",
    "driver_id": "{n}",
    "employee_id": "E{n}",
    "invoice_id": "INV{n}",
    "account_name": "Account {n}",
    "customer_name": "Customer {n}",
    "business_line": "Corporate",
    "natural_balance": "Debit",
    "favorable_direction": "Lower",
    "sort_order": "{n}",
    "cost_center": "K{n}",
    "primary_hub": "Hub {n}",
    "country": "Nowhere",
    "currency": "USD",
    "segment": "SMB",
    "plan_version": "V1",
    "scenario": "Budget",
    "invoice_type": "Subscription",
    "fte": "1",
    "month_start": "2026-06-01",
    "as_of_date": "2026-06-30",
    "posted_at": "2026-06-30 12:00",
    "loaded_at": "2026-07-01 06:00",
}


def write_books(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all tables. Facts that are not given are empty; dimensions have the standard rows."""
    assert rows_by_table.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_table(
            folder / f"{table.name}.parquet",
            table,
            rows_by_table.get(name, STANDARD_ROWS.get(name, [])),
        )
    return str(folder)


def write_table(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    rows = list(rows)
    columns = {}
    for column, kind in table.columns.items():
        arrow_type, parse = _resolve_column_type(kind)
        default = DEFAULTS.get(column, "0" if kind.startswith("decimal") else None)
        values = [
            row.get(column, default and default.format(n=n))
            for n, row in enumerate(rows, start=1)
        ]
        columns[column] = pa.array(
            [None if value is None else parse(str(value)) for value in values],
            arrow_type,
        )
    assert all(
        row.keys() <= columns.keys() for row in rows
    ), f"unknown column for {table.name}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def _resolve_column_type(kind: str):
    if kind.startswith("decimal"):
        return (
            pa.decimal128(
                *map(int, kind.removeprefix("decimal(").removesuffix(")").split(","))
            ),
            Decimal,
        )
    return {
        "string": (pa.string(), str),
        "int": (pa.int32(), int),
        "bigint": (pa.int64(), int),
        "date": (pa.date32(), date.fromisoformat),
        "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    }[kind]
