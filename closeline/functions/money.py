"""Exact arithmetic on amounts with two decimal places: money, hours and FTE.

Arguments are SQL expressions, usually column names. No floating-point arithmetic is used,
so results do not depend on partitioning, and halves always round away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONTHS_PER_YEAR = 12


def _sum_in_cents(amount: str, where: str | None) -> str:
    # A decimal sum widens beyond 64 bits and is much slower per row than summing integer cents.
    # A bigint still holds nine times the maximum value of MONEY_TYPE.
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"CAST(sum(CAST(({amount}) * 100 AS bigint)){filter_clause} * 0.01 AS {MONEY_TYPE})"


def total_or_null(amount: str, where: str | None = None) -> Column:
    """Sum a two-decimal amount over rows matching `where`, returning null if there are no non-null values."""
    return F.expr(_sum_in_cents(amount, where))


def total(amount: str, where: str | None = None) -> Column:
    """Sum a two-decimal amount over rows matching `where`, returning 0 if there are no non-null values."""
    return F.expr(f"coalesce({_sum_in_cents(amount, where)}, 0)")


def round_to_cents(amount: str) -> Column:
    return F.expr(f"CAST(round({amount}, 2) AS {MONEY_TYPE})")


def safe_divide(numerator: str, denominator: str, scale: int) -> Column:
    """Divide and round once to `scale` decimal places, returning null if the denominator is zero or null.

    Dividing high-precision decimals would round to six places first, so 0.1234496 would become 0.1235.
    Integer division instead truncates one digit beyond `scale`, which cannot change the rounding direction.
    """
    unit = Decimal(1).scaleb(-scale - 1)
    scaled_quotient = (
        f"(({numerator}) * {10 ** (scale + 1)}) div nullif({denominator}, 0)"
    )
    return F.expr(
        f"CAST(round(({scaled_quotient}) * {unit:f}, {scale}) AS decimal(18,{scale}))"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide to four decimal places, the reporting precision for margins, shares and rates."""
    return safe_divide(numerator, denominator, 4)


def share_of_total(amount: str) -> Column:
    """Return each row's share of the column total, for summaries with one row per category.

    The window moves all rows to a single partition. For large results, see `ordering.with_rank`.
    """
    return ratio(amount, f"sum({amount}) OVER ()")
