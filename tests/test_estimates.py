"""Compare sketch-based estimates with exact results."""

import pytest

from closeline import crosscheck, reports
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import connect_duckdb


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data_dir, source):
    return (
        f"{data_dir}/sf0.1"
        if request.param == "realistic"
        else source(**{**generate_edge_case_rows(seed=6), "plan": []})
    )


def test_column_cardinality(spark, folder):
    connection = connect_duckdb(folder)
    rows = reports.approx_column_cardinality(spark, folder).collect()
    assert len(rows) == 73
    for table, column, non_null_count, estimate in rows:
        exact_count, exact_distinct = connection.execute(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchone()
        assert non_null_count == exact_count >= estimate
        assert estimate == pytest.approx(exact_distinct, rel=0.03)


def test_trailing_customers(spark, folder):
    exact_result = connect_duckdb(folder).sql(
        """SELECT day::DATE, ifnull(region_id, 'ALL'), count(*), count(DISTINCT customer_id)
           FROM fact_gl_actuals JOIN dim_account USING (account_id) JOIN dim_region USING (region_id)
           JOIN generate_series(DATE '2023-12-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(day)
               ON datediff('month', month_start, day) BETWEEN 0 AND 11
           WHERE customer_id IS NOT NULL AND amount_usd > 0 AND statement_section = 'Revenue'
           GROUP BY day, ROLLUP (region_id)"""
    )
    estimates = sorted(reports.approx_trailing_customers(spark, folder).collect())
    for actual, expected in zip(
        estimates, sorted(exact_result.fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.03)


def test_days_to_pay(spark, folder):
    exact_result = connect_duckdb(folder).sql(
        f"""SELECT ifnull(invoice_type, 'Unknown'), ifnull(segment, 'Unknown'), ifnull(credit_risk_tier, 'Unknown'),
                   list(days_to_pay)
            FROM ({crosscheck.load_query("current_invoices")}) LEFT JOIN dim_customer USING (customer_id)
            WHERE days_to_pay IS NOT NULL GROUP BY ALL"""
    )
    estimates = sorted(reports.approx_days_to_pay(spark, folder).collect())
    for actual, (*group_key, days) in zip(
        estimates, sorted(exact_result.fetchall()), strict=True
    ):
        assert actual[:4] == (*group_key, len(days))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[4:]):
            assert estimate in days
            assert sum(day <= estimate for day in days) / len(days) >= quantile - 0.005
            assert sum(day < estimate for day in days) / len(days) <= quantile + 0.005
