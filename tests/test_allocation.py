from collections import defaultdict

import numpy as np
import pytest

from closeline import chart
from closeline.operators import allocation
from closeline.periods import DEFAULT_CLOSE
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import assert_same_rows, collect_sorted
from tests.sample_books import ACCOUNTS, DEPARTMENTS, REGIONS


def test_shared_services_allocation_matches_linear_system_solution(books):
    tables = generate_edge_case_rows(seed=5)
    tables["headcount"] = tables["headcount"][:350]
    departments = list(DEPARTMENTS)
    is_shared_service = np.array(
        [group == "General & Administrative" for _, group in DEPARTMENTS.values()]
    )

    def sum_by_pool_and_department(rows, column):
        sums = defaultdict(lambda: np.zeros(len(departments)))
        for row in rows:
            if row["department_id"] in DEPARTMENTS and row["region_id"] in REGIONS:
                pool_key = row["month_start"], row["region_id"]
                sums[pool_key][departments.index(row["department_id"])] += float(
                    row[column] or 0
                )
        return sums

    cost_accounts = {
        account
        for account, (section, _) in ACCOUNTS.items()
        if section != chart.REVENUE
    }
    costs_by_pool = sum_by_pool_and_department(
        [row for row in tables["ledger"] if row["account_id"] in cost_accounts],
        "amount_usd",
    )
    fte_by_pool = sum_by_pool_and_department(
        [row for row in tables["headcount"] if float(row["fte"] or 0) > 0], "fte"
    )
    expected = []
    for pool_key, direct_costs in costs_by_pool.items():
        weights, received_costs, loaded_costs = (
            fte_by_pool[pool_key],
            np.zeros(len(direct_costs)),
            direct_costs,
        )
        if weights[~is_shared_service].any():
            allocation_matrix = np.zeros((len(direct_costs), len(direct_costs)))
            for source_index in np.flatnonzero(is_shared_service):
                recipient_weights = np.where(
                    np.arange(len(direct_costs)) == source_index, 0, weights
                )
                allocation_matrix[:, source_index] = (
                    recipient_weights / recipient_weights.sum()
                )
            received_costs = np.linalg.solve(
                np.eye(len(direct_costs)) - allocation_matrix,
                allocation_matrix @ direct_costs,
            )
            loaded_costs = np.where(is_shared_service, 0, direct_costs + received_costs)
        expected += [
            (*pool_key, *row)
            for row in zip(departments, direct_costs, received_costs, loaded_costs)
        ]

    assert any(row[4] and row[2] == "D51" for row in expected) and any(
        row[5] and row[2] == "D51" for row in expected
    )
    assert_same_rows(
        allocation.allocate_shared_services(books(**tables)).collect(), expected
    )


@pytest.mark.parametrize(
    ("pool", "shares"),
    [("1.00", [0.34, 0.33, 0.33, 0]), ("-1.00", [-0.33, -0.33, -0.34, 0])],
)
def test_cost_pool_is_allocated_without_rounding_loss(books, pool, shares):
    revenue = [
        {"customer_id": f"C{n}", "amount_usd": amount}
        for n, amount in enumerate([5, 5, 5, -5])
    ]
    ledger = [
        *revenue,
        {"customer_id": None, "account_id": "A5110", "amount_usd": pool},
    ]
    profitability_df = allocation.compute_customer_profitability(
        books(ledger=ledger), DEFAULT_CLOSE.trailing()
    )
    assert [
        share
        for _, share in collect_sorted(
            profitability_df, "customer_id", "shared_cost_usd"
        )
    ] == shares


def test_idle_time_stays_unallocated(books):
    dataset = books(
        headcount=[{"total_personnel_cost_usd": 1000}],
        utilization=[{"available_hours": 300}],
        project_financials=[
            {"project_id": key, "billable_hours": 100} for key in ("P1", "P2")
        ],
    )
    assert collect_sorted(
        allocation.allocate_services_labor(dataset), "project_id", "labor_cost_usd"
    ) == [
        ("P1", 333.33),
        ("P2", 333.33),
        ("UNALLOCATED", 333.34),
    ]
