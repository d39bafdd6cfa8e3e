import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from closeline.functions.frames import create_literal_df
from closeline.functions.money import (
    safe_divide,
    ratio,
    round_to_cents,
    total,
    total_or_null,
)
from tests.comparing import collect_values

cents = st.integers(-(10**13), 10**13).map(lambda amount: Decimal(amount).scaleb(-2))


def rounded_exactly(
    numerator: Decimal, denominator: Decimal, places: int
) -> Decimal | None:
    if denominator == 0:
        return None
    quotient = Fraction(numerator) / Fraction(denominator)
    unscaled = math.floor(abs(quotient) * 10**places + Fraction(1, 2))
    return Decimal(-unscaled if quotient < 0 else unscaled).scaleb(-places)


@settings(max_examples=8, deadline=None, database=None)
@given(
    pairs=st.lists(st.tuples(cents, cents), min_size=30, max_size=60),
    places=st.sampled_from([1, 2, 4]),
)
@example(
    pairs=[
        (Decimal(n), Decimal(d))
        for n, d in [(1234496, 10**7), (1, 20000), (-1, 20000), (5, 0)]
    ],
    places=4,
)
def test_safe_divide_rounds_half_away_from_zero_without_double_rounding(
    spark, pairs, places
):
    df = create_literal_df(spark, pairs, "n decimal(38,2), d decimal(38,2)")
    actual = [value for (value,) in df.select(safe_divide("n", "d", places)).collect()]
    assert actual == [rounded_exactly(*pair, places) for pair in pairs]


def test_ratio_handles_integers_and_nulls(spark):
    df = create_literal_df(spark, [(2, 3), (None, 3), (2, None)], "n bigint, d bigint")
    assert collect_values(df.select(ratio("n", "d"))) == [0.6667, None, None]


def test_half_cents_round_away_from_zero(spark):
    df = create_literal_df(
        spark, [(Decimal("2.01"),), (Decimal("-2.01"),)], "amount decimal(18,2)"
    )
    assert collect_values(df.select(round_to_cents("amount * 0.5"))) == [1.01, -1.01]


def test_total_and_total_or_null_differ_only_on_empty_input(spark):
    df = create_literal_df(
        spark, [(Decimal("0.10"),), (Decimal("0.20"),), (None,)], "amount decimal(18,2)"
    )
    totals_df = df.agg(
        *[
            agg_func("amount", condition)
            for condition in (None, "false")
            for agg_func in (total, total_or_null)
        ]
    )
    assert collect_values(totals_df) == [(0.3, 0.3, 0, None)]


def test_total_is_exact_at_max_amount(spark):
    half = Decimal("4999999999999999.99")
    df = create_literal_df(
        spark, [(half,), (half,), (Decimal("0.01"),)], "amount decimal(18,2)"
    )
    assert df.agg(total("amount")).first()[0] == Decimal("9999999999999999.99")


def test_create_literal_df_round_trips_values(spark):
    row = (
        "it's \\' a ${spark.app.name} {x} :y ? --\n確",
        date(2026, 6, 1),
        Decimal("-0.045"),
        -1e-30,
        True,
        None,
    )
    schema = "text string, day date, rate decimal(9,3), tiny double, flag boolean, nothing int"
    assert tuple(create_literal_df(spark, [row], schema).first()) == row
