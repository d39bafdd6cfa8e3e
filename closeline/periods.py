"""Reporting periods. All are derived from the close date, so no report depends on the current date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole months, defined by the start dates of its first and last months."""

    first: date
    last: date

    @property
    def months(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    @property
    def days(self) -> int:
        return (add_months(self.last, 1) - self.first).days

    @property
    def year_before(self) -> Period:
        return Period(add_months(self.first, -12), add_months(self.last, -12))

    def covers(self, column: str = "month_start") -> str:
        """Return a SQL predicate for the period. A plain range allows partition and row group pruning."""
        return f"({column} >= DATE'{self.first}' AND {column} <= DATE'{self.last}')"


@dataclass(frozen=True)
class FiscalCalendar:
    """Twelve-month fiscal years starting in `first_month`, each labeled by the calendar year in which it ends."""

    first_month: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.first_month <= 12:
            raise ValueError(
                f"a fiscal year starts in month 1 to 12, not in {self.first_month}"
            )

    def year(self, fiscal_year: int) -> Period:
        last_month = date(fiscal_year, self.first_month - 1 or 12, 1)
        return Period(add_months(last_month, -11), last_month)

    def year_of(self, day: date) -> int:
        return add_months(day, 11 - self._months_into_year(day)).year

    def quarter_of(self, day: date) -> int:
        return self._months_into_year(day) // 3 + 1

    def start_of(self, months: int, column: str = "month_start") -> str:
        """Return SQL that truncates a date to its fiscal year (12), half (6), quarter (3) or month (1)."""
        return f"add_months(trunc({column}, 'month'), -pmod(month({column}) - {self.first_month}, {months}))"

    def _months_into_year(self, day: date) -> int:
        return (day.month - self.first_month) % 12


CALENDAR_YEARS = FiscalCalendar()


@dataclass(frozen=True)
class Close:
    """Close settings: the last day of the latest closed month, the first month of history, and the fiscal calendar."""

    day: date
    history_start: date = date(2023, 1, 1)
    calendar: FiscalCalendar = CALENDAR_YEARS

    def __post_init__(self) -> None:
        if (add_months(self.day, 1) - self.day).days != 1:
            raise ValueError(
                f"books close on the last day of a month, not on {self.day}"
            )
        if self.history_start.day != 1 or self.history_start > self.day:
            raise ValueError(
                f"history must start on the first of a month up to {self.day}"
            )

    @property
    def month(self) -> date:
        return self.day.replace(day=1)

    @property
    def fiscal_year(self) -> int:
        return self.calendar.year_of(self.day)

    @property
    def plan_year(self) -> Period:
        return self.calendar.year(self.fiscal_year)

    @property
    def year_to_date(self) -> Period:
        return Period(self.plan_year.first, self.month)

    @property
    def rest_of_year(self) -> Period:
        """The remaining open months of the plan year; empty after a year-end close."""
        return Period(add_months(self.month, 1), self.plan_year.last)

    def trailing(self, months: int = 12) -> Period:
        return Period(add_months(self.month, 1 - months), self.month)

    def history(self, skip: int = 0) -> Period:
        """Return all closed months except the first `skip`, which have no prior period to compare against."""
        return Period(add_months(self.history_start, skip), self.month)


DEFAULT_CLOSE = Close(date(2026, 6, 30))
