"""Builders for parameterized Spark SQL expressions and predicates."""

from datetime import date
from decimal import Decimal

from closeline.chart import UNKNOWN

Value = str | bool | int | float | Decimal | date | None


def literal(value: Value) -> str:
    """Format `value` as a SQL literal of the matching type, quoting and escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE'{value}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return str(value)


def in_list(column: str, *values: Value) -> str:
    return f"{column} IN ({', '.join(map(literal, values))})"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def or_unknown(column: str) -> str:
    """Replace nulls in `column` with the `UNKNOWN` label, keeping the column name."""
    return f"coalesce({column}, {literal(UNKNOWN)}) AS {column}"


def month_index(date_expr: str) -> str:
    """Return the number of months since year 0. Consecutive months differ by 1, as range frames require."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def month_diff(start: str, end: str) -> str:
    return f"({month_index(end)} - {month_index(start)})"


def offset_sequence(max_offset: str) -> str:
    """Return the array 0, 1, ... `max_offset`, or null (which explodes to no rows) if `max_offset` is negative."""
    return f"CASE WHEN {max_offset} >= 0 THEN sequence(0, {max_offset}) END"
