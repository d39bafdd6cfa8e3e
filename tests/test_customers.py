import pytest

from closeline.operators import customers, retention, subscriptions
from closeline.periods import DEFAULT_CLOSE
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import collect_values, collect_sorted

TRAILING_YEAR = DEFAULT_CLOSE.trailing()


def make_subscription_rows(customer_id: str, **mrr_by_month) -> list[dict]:
    """Build subscription rows from keyword arguments giving each month's ending MRR, e.g. `m2026_01=100`."""
    return [
        {
            "customer_id": customer_id,
            "month_start": f"{month[1:5]}-{month[6:]}-01",
            "ending_mrr_usd": balance,
        }
        for month, balance in mrr_by_month.items()
    ]


def make_books_with_revenue(books, **revenue_by_customer):
    return books(
        customers=[{"customer_id": key} for key in revenue_by_customer],
        subscriptions=[
            {"customer_id": key, "recognized_revenue_usd": amount}
            for key, amount in revenue_by_customer.items()
        ],
    )


def test_multi_region_customer_revenue_fans_out_unless_match_region_is_set(books):
    dataset = books(
        subscriptions=[{"recognized_revenue_usd": 100}],
        project_financials=[{"region_id": "R20", "revenue_usd": 40}],
    )
    columns = ("region_name", "total_revenue_usd")
    assert collect_sorted(customers.compute_monthly_revenue(dataset), *columns) == [
        ("North", 140),
        ("South", 140),
    ]
    assert collect_sorted(
        customers.compute_monthly_revenue(dataset, match_region=True), *columns
    ) == [("North", 100), ("South", 40)]


@pytest.mark.parametrize("match_region", [False, True])
def test_period_revenue_matches_summed_monthly_revenue(books, match_region):
    dataset = books(**generate_edge_case_rows(seed=4))
    expected_df = customers.sum_monthly_revenue(
        customers.compute_monthly_revenue(dataset, match_region), TRAILING_YEAR
    )
    assert collect_sorted(
        customers.compute_period_revenue(dataset, TRAILING_YEAR, match_region),
        *expected_df.columns,
    ) == collect_sorted(expected_df)


def test_rank_ties_break_by_lowest_id_and_shares_use_total_revenue(books):
    revenue_df = customers.compute_period_revenue(
        make_books_with_revenue(books, C3=25, C1=50, C2=25), TRAILING_YEAR
    )
    top_customers_df = customers.compute_concentration(revenue_df, top=2)
    assert collect_values(
        top_customers_df, "revenue_rank", "customer_id", "revenue_share"
    ) == [(1, "C1", 0.5), (2, "C2", 0.25)]


def test_shares_are_null_when_total_is_zero(books):
    dataset = make_books_with_revenue(books, C1=10, C2=-10)
    ranked_df = customers.rank_customers(
        dataset, customers.compute_period_revenue(dataset, TRAILING_YEAR)
    )
    assert collect_sorted(ranked_df, "revenue_rank", "revenue_share") == [
        (1, None),
        (2, None),
    ]


def test_group_root_is_customer_with_missing_parent_or_lowest_id_in_cycle(books):
    parent_ids = {
        "C1": "C3",
        "C2": "C3",
        "C3": "C2",
        "C4": "gone",
        "C5": "C4",
        "C6": "C6",
    }
    dataset = books(
        customers=[
            {"customer_id": key, "parent_customer_id": parent_id}
            for key, parent_id in parent_ids.items()
        ]
    )
    groups_df = customers.compute_group_concentration(dataset, TRAILING_YEAR)
    assert collect_sorted(groups_df, "group_id", "members") == [
        ("C2", 3),
        ("C4", 2),
        ("C6", 1),
    ]


def test_derives_mrr_movements_from_balances_across_churn_and_reactivation(books):
    rows = make_subscription_rows(
        "C1", m2025_12=100, m2026_01=130, m2026_02=120, m2026_05=50, m2026_06=-1
    )
    movements_df = subscriptions.derive_movements(
        books(subscriptions=rows), DEFAULT_CLOSE
    )
    assert collect_sorted(
        movements_df, "month_start", *subscriptions.MRR_COLUMNS, "was_booked"
    ) == [
        ("2025-12-01", 0, 100, 0, 0, 0, 100, True),
        ("2026-01-01", 100, 0, 30, 0, 0, 130, True),
        ("2026-02-01", 130, 0, 0, 10, 0, 120, True),
        ("2026-03-01", 120, 0, 0, 0, 120, 0, False),
        ("2026-04-01", 0, 0, 0, 0, 0, 0, False),
        ("2026-05-01", 0, 50, 0, 0, 0, 50, True),
        ("2026-06-01", 50, 0, 0, 0, 50, 0, True),
    ]


def test_expansion_counts_in_net_but_not_in_gross_retention(books):
    rows = (
        make_subscription_rows("C1", m2025_06=100, m2026_06=150)
        + make_subscription_rows("C2", m2025_06=100)
        + make_subscription_rows("C3", m2026_06=900)
    )
    retention_df = retention.compute_twelve_month_retention(
        books(subscriptions=rows, customers=[]), DEFAULT_CLOSE.trailing(1)
    )
    assert collect_values(retention_df) == [
        ("2026-06-01", "Unknown", 2, 1, 2400, 1800, 0.75, 0.5, 0.5)
    ]


def test_cohort_retention_includes_months_without_active_customers(books):
    cohorts_df = retention.compute_cohort_retention(
        books(subscriptions=make_subscription_rows("C1", m2026_03=10, m2026_05=5)),
        DEFAULT_CLOSE,
    )
    assert collect_sorted(cohorts_df, "months_since", "arr_retention_pct") == [
        (0, 1),
        (1, 0),
        (2, 0.5),
        (3, 0),
    ]


def test_arr_bridge_counts_all_versions_but_ratable_revenue_uses_latest(books):
    versions = [
        {"ending_mrr_usd": "10.01", "loaded_at": "2026-07-09"},
        {"ending_mrr_usd": 50},
        {"ending_mrr_usd": 50},
    ]
    dataset = books(subscriptions=versions)
    assert collect_values(
        subscriptions.arr_bridge(dataset), "ending_arr_usd", "active_customers"
    ) == [(1320.12, 3)]
    assert collect_values(
        subscriptions.derive_ratable_revenue(dataset), "ratable_revenue_usd"
    ) == [5.01]
