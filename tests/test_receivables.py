from datetime import timedelta

from closeline.operators import receivables, reconciliation
from closeline.periods import DEFAULT_CLOSE
from tests.comparing import collect_values, collect_sorted


def make_overdue_invoices(*days_past_due: int | None) -> list[dict]:
    due_dates = [
        None if days is None else DEFAULT_CLOSE.day - timedelta(days)
        for days in days_past_due
    ]
    return [{"due_date": due_date, "outstanding_usd": 1} for due_date in due_dates]


def test_aging_buckets_include_upper_bound_and_null_ages_fall_in_oldest(books):
    aging_df = receivables.compute_aging(
        books(invoices=make_overdue_invoices(None, 91, 90, 61, 60, 31, 30, 1, 0, -1))
    )
    assert collect_values(receivables.summarize_aging(aging_df)) == [
        (bucket, 2, 2, 0.2)
        for bucket in ("Current", "1-30 days", "31-60 days", "61-90 days", "90+ days")
    ]


def test_aging_bucket_edges_are_configurable(books):
    aging_df = receivables.compute_aging(
        books(invoices=make_overdue_invoices(15, 14)), edges=(0, 14)
    )
    assert collect_values(
        receivables.summarize_aging(aging_df, edges=(0, 14)), "aging_bucket"
    ) == ["1-14 days", "14+ days"]


def test_aging_includes_only_positive_balances_of_known_customers(books):
    invoices = [{"outstanding_usd": balance} for balance in (0, -10, None)]
    invoices.append({"outstanding_usd": 5, "customer_id": "C9"})
    assert receivables.compute_aging(books(invoices=invoices)).isEmpty()


def test_aging_history_includes_invoice_until_payment_month(books):
    paid_invoice = {
        "issue_date": "2026-01-31",
        "due_date": "2026-02-27",
        "paid_date": "2026-04-30",
        "invoice_amount_usd": 9,
    }
    assert collect_sorted(
        receivables.build_aging_history(
            books(invoices=[paid_invoice]), DEFAULT_CLOSE.history()
        )
    ) == [
        ("2026-01-31", "Current", 1, 9),
        ("2026-02-28", "1-30 days", 1, 9),
        ("2026-03-31", "31-60 days", 1, 9),
    ]


def test_status_precedence_is_paid_past_due_partially_paid_open(books):
    cases = [("2026-01-01", 10), ("2026-05-30", 4), ("2026-05-31", 4), (None, None)]
    invoices = [
        {
            "issue_date": issue_date,
            "invoice_amount_usd": 10,
            "amount_paid_usd": amount_paid,
        }
        for issue_date, amount_paid in cases
    ]
    status_df = receivables.derive_status(
        books(invoices=invoices, customers=[{"payment_terms_days": 30}]), DEFAULT_CLOSE
    )
    assert collect_values(status_df.orderBy("invoice_id"), "invoice_status") == [
        "Paid",
        "Past Due",
        "Partially Paid",
        "Open",
    ]


def test_advance_billing_is_deferred_and_uninvoiced_revenue_is_unbilled(books):
    dataset = books(
        invoices=[{"issue_date": "2026-05-20", "invoice_amount_usd": 120}],
        subscriptions=[{"recognized_revenue_usd": 10}],
        project_financials=[{"revenue_usd": 30}],
    )
    assert collect_sorted(
        reconciliation.compare_billed_to_recognized(dataset),
        "stream",
        "deferred_usd",
        "unbilled_usd",
    ) == [
        ("Professional Services", 0, 30),
        ("Subscription", 110, 0),
        ("Subscription", 120, 0),
    ]
