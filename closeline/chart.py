"""Chart of accounts constants and the account, department and scenario mappings used in reports."""

from dataclasses import dataclass

# Values of dim_account.statement_section.
REVENUE = "Revenue"
COST_OF_REVENUE = "Cost of Revenue"
OPERATING_EXPENSE = "Operating Expense"
NON_CASH_EXPENSE = "D&A"

# Income statement lines: values of dim_account.pnl_line.
SUBSCRIPTION_REVENUE = "Subscription Revenue"
SERVICES_REVENUE = "Professional Services Revenue"
COST_OF_SUBSCRIPTION = "Cost of Subscription"
COST_OF_SERVICES = "Cost of Services"
SALES_MARKETING = "Sales & Marketing"
RESEARCH_DEVELOPMENT = "Research & Development"
GENERAL_ADMINISTRATIVE = "General & Administrative"
DEPRECIATION = "Depreciation & Amortization"

# Invoice types, which also name the two revenue streams.
SUBSCRIPTION_STREAM = "Subscription"
SERVICES_STREAM = "Professional Services"

# Report labels for ledger rows, missing attributes and rolled-up attributes.
ACTUAL = "Actual"
UNKNOWN = "Unknown"
ALL = "ALL"


@dataclass(frozen=True)
class Chart:
    """Company-specific mapping of reporting roles to accounts, departments and plan scenarios."""

    subscription_accounts: tuple[str, ...] = ("A4000",)
    services_accounts: tuple[str, ...] = ("A4010", "A4020")
    services_payroll_accounts: tuple[str, ...] = ("A5020",)
    hosting_accounts: tuple[str, ...] = ("A5110",)
    services_department: str = "D03"
    services_department_name: str = "Professional Services"
    shared_function: str = "General & Administrative"
    budget_scenario: str = "Budget"
    forecast_scenario: str = "Q2 Forecast"

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name.endswith("_accounts") and (isinstance(value, str) or not value):
                raise ValueError(f"{name} must list at least one account id")


DEFAULT_CHART = Chart()
