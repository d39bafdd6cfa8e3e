"""Schemas, primary keys and foreign keys of the twelve source tables and the two auxiliary tables.

Parquet enforces none of these. Readers apply the types, and the audit checks the remaining constraints.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

STRING = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(18,2)"
RATE = "decimal(18,4)"

# ISO 8601 with microseconds, which Spark's default for text formats would drop.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True, eq=False)
class Table:
    """A source table definition. `key` is unique in dimension tables, but fact tables may contain duplicates.

    A code table is a small lookup table that requires every column and does not grow with business volume.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    is_code_table: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def links(self) -> dict[str, Table]:
        """Map each foreign key column to its dimension. A foreign key has the same name as the key it references."""
        return {
            key: parent
            for key, parent in DIMENSION_BY_KEY.items()
            if key in self.columns and parent is not self
        }

    def is_required(self, column: str) -> bool:
        return self.is_code_table or column in self.required


ACCOUNTS = Table(
    "dim_account",
    key=("account_id",),
    is_code_table=True,
    columns={
        "account_id": STRING,
        "account_code": "int",
        "account_name": STRING,
        "statement_section": STRING,
        "pnl_line": STRING,
        "business_line": STRING,
        "natural_balance": STRING,
        "favorable_direction": STRING,
        "sort_order": "int",
    },
)

DEPARTMENTS = Table(
    "dim_department",
    key=("department_id",),
    is_code_table=True,
    columns={
        "department_id": STRING,
        "department_name": STRING,
        "function_group": STRING,
        "cost_center": STRING,
        "budget_owner": STRING,
    },
)

REGIONS = Table(
    "dim_region",
    key=("region_id",),
    is_code_table=True,
    columns={
        "region_id": STRING,
        "region_name": STRING,
        "primary_hub": STRING,
        "country": STRING,
        "currency": STRING,
        "salary_index": RATE,
        "revenue_weight": RATE,
    },
)

CUSTOMERS = Table(
    "dim_customer",
    key=("customer_id",),
    required=("customer_id", "customer_name"),
    columns={
        "customer_id": STRING,
        "customer_name": STRING,
        "industry": STRING,
        "segment": STRING,
        "region_id": STRING,
        "contract_start_month": DATE,
        "renewal_month": "int",
        "billing_cadence": STRING,
        "payment_terms_days": "int",
        "credit_risk_tier": STRING,
        "initial_acv_usd": AMOUNT,
        "churn_month": DATE,
        "parent_customer_id": STRING,
    },
)

PROJECTS = Table(
    "dim_project",
    key=("project_id",),
    required=("project_id",),
    columns={
        "project_id": STRING,
        "customer_id": STRING,
        "region_id": STRING,
        "project_type": STRING,
        "contract_type": STRING,
        "start_month": DATE,
        "planned_end_month": DATE,
        "status": STRING,
        "contract_value_usd": AMOUNT,
        "blended_bill_rate_usd": AMOUNT,
        "planned_hours": AMOUNT,
    },
)

LEDGER = Table(
    "fact_gl_actuals",
    key=("entry_id",),
    required=("entry_id", "month_start", "posted_at"),
    columns={
        "entry_id": "bigint",
        "month_start": DATE,
        "account_id": STRING,
        "department_id": STRING,
        "region_id": STRING,
        "business_line": STRING,
        "customer_id": STRING,
        "project_id": STRING,
        "amount_usd": AMOUNT,
        "entry_type": STRING,
        "corrects_entry_id": "bigint",
        "posted_at": TIMESTAMP,
        "memo": STRING,
    },
)

PLAN = Table(
    "fact_plan",
    key=(
        "plan_version",
        "scenario",
        "month_start",
        "account_id",
        "department_id",
        "region_id",
        "business_line",
    ),
    required=("plan_version", "scenario", "month_start"),
    columns={
        "plan_version": STRING,
        "scenario": STRING,
        "month_start": DATE,
        "account_id": STRING,
        "department_id": STRING,
        "region_id": STRING,
        "business_line": STRING,
        "amount_usd": AMOUNT,
    },
)

SUBSCRIPTIONS = Table(
    "fact_subscription_mrr",
    key=("customer_id", "month_start"),
    required=("month_start", "loaded_at"),
    columns={
        "month_start": DATE,
        "customer_id": STRING,
        "region_id": STRING,
        "opening_mrr_usd": AMOUNT,
        "new_mrr_usd": AMOUNT,
        "expansion_mrr_usd": AMOUNT,
        "contraction_mrr_usd": AMOUNT,
        "churn_mrr_usd": AMOUNT,
        "ending_mrr_usd": AMOUNT,
        "recognized_revenue_usd": AMOUNT,
        "loaded_at": TIMESTAMP,
    },
)

HEADCOUNT = Table(
    "fact_headcount_monthly",
    key=("employee_id", "month_start"),
    required=("month_start", "employee_id"),
    columns={
        "month_start": DATE,
        "employee_id": STRING,
        "department_id": STRING,
        "region_id": STRING,
        "fte": "decimal(9,2)",
        "monthly_base_salary_usd": AMOUNT,
        "bonus_accrual_usd": AMOUNT,
        "benefits_usd": AMOUNT,
        "payroll_taxes_usd": AMOUNT,
        "total_personnel_cost_usd": AMOUNT,
    },
)

UTILIZATION = Table(
    "fact_utilization_monthly",
    key=("employee_id", "month_start"),
    required=("month_start", "employee_id"),
    columns={
        "month_start": DATE,
        "employee_id": STRING,
        "region_id": STRING,
        "available_hours": AMOUNT,
        "billable_hours": AMOUNT,
        "internal_hours": AMOUNT,
        "bench_hours": AMOUNT,
        "utilization_rate": RATE,
    },
)

PROJECT_FINANCIALS = Table(
    "fact_project_financials",
    key=("project_id", "month_start"),
    required=("month_start", "project_id"),
    columns={
        "month_start": DATE,
        "project_id": STRING,
        "customer_id": STRING,
        "region_id": STRING,
        "billable_hours": AMOUNT,
        "revenue_usd": AMOUNT,
        "direct_labor_cost_usd": AMOUNT,
        "subcontractor_cost_usd": AMOUNT,
        "travel_cost_usd": AMOUNT,
        "gross_profit_usd": AMOUNT,
    },
)

INVOICES = Table(
    "fact_invoice",
    key=("invoice_id",),
    required=("invoice_id", "as_of_date"),
    columns={
        "invoice_id": STRING,
        "customer_id": STRING,
        "project_id": STRING,
        "invoice_type": STRING,
        "issue_date": DATE,
        "due_date": DATE,
        "paid_date": DATE,
        "days_to_pay": "int",
        "invoice_amount_usd": AMOUNT,
        "amount_paid_usd": AMOUNT,
        "outstanding_usd": AMOUNT,
        "invoice_status": STRING,
        "as_of_date": DATE,
    },
)

PAYMENTS = Table(
    "fact_payment",
    key=("payment_id",),
    required=("payment_id",),
    columns={
        "payment_id": "bigint",
        "invoice_id": STRING,
        "customer_id": STRING,
        "paid_date": DATE,
        "amount_usd": AMOUNT,
    },
)

BUDGET_DRIVERS = Table(
    "fact_budget_driver",
    key=("driver_id",),
    required=("driver_id", "plan_version", "month_start"),
    columns={
        "driver_id": "bigint",
        "plan_version": STRING,
        "month_start": DATE,
        "region_id": STRING,
        "opening_mrr_usd": AMOUNT,
        "new_mrr_usd": AMOUNT,
        "expansion_mrr_usd": AMOUNT,
        "contraction_mrr_usd": AMOUNT,
        "churn_mrr_usd": AMOUNT,
        "new_project_revenue_usd": AMOUNT,
    },
)

# Required only by the reports that read them. Excluded from the audit, the controls and deliveries.
AUXILIARY_TABLES = (PAYMENTS, BUDGET_DRIVERS)

# In dependency order: parent tables come before the tables that reference them.
DIMENSIONS = (ACCOUNTS, DEPARTMENTS, REGIONS, CUSTOMERS, PROJECTS)
FACTS = (
    LEDGER,
    PLAN,
    SUBSCRIPTIONS,
    HEADCOUNT,
    UTILIZATION,
    PROJECT_FINANCIALS,
    INVOICES,
)
TABLES = DIMENSIONS + FACTS
DIMENSION_BY_KEY = {dimension.key[0]: dimension for dimension in DIMENSIONS}
