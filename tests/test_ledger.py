from datetime import date

from closeline.operators import ledger
from closeline.periods import DEFAULT_CLOSE
from tests.comparing import collect_values, collect_sorted


def test_posting_is_late_from_start_of_sixth_day_after_month_end(books):
    amounts_by_timestamp = {"2026-07-05 23:59:59.999999": 1, "2026-07-06": 2}
    postings = [
        {"posted_at": timestamp, "amount_usd": amount}
        for timestamp, amount in amounts_by_timestamp.items()
    ]
    adjustments_df = ledger.compute_post_close_adjustments(books(ledger=postings))
    assert collect_values(
        adjustments_df, "first_close_usd", "late_usd", "max_days_late"
    ) == [(1, 2, 0)]


def test_flags_reentered_bills_as_duplicates_but_ignores_redelivered_rows(books):
    bills = [(9, "Acme 17", 1), (8, "Bolt", 1)] * 2 + [
        (5, " ACME   17", 4),
        (7, "Acme\t17", 5),
    ]
    rows = [
        {
            "entry_id": entry_id,
            "entry_type": "Vendor",
            "memo": memo,
            "posted_at": f"2026-06-0{day}",
        }
        for entry_id, memo, day in bills
    ]
    duplicates_df = ledger.find_duplicate_bills(books(ledger=rows))
    assert collect_values(
        duplicates_df, "entry_id", "original_entry_id", "days_after"
    ) == [(5, 9, 3)]


def test_handles_branching_broken_and_circular_correction_chains(books):
    correction_targets = {1: None, 2: 1, 3: 2, 4: 2, 5: 99, 6: 5, 7: 7, 8: 7}
    rows = [
        {"entry_id": entry_id, "corrects_entry_id": target_id, "amount_usd": entry_id}
        for entry_id, target_id in correction_targets.items()
    ]
    assert collect_sorted(
        ledger.resolve_correction_chains(books(ledger=rows + rows))
    ) == [
        (2, 1, 1, "resolved", 4, 10),
        (3, 1, 2, "resolved", 4, 10),
        (4, 1, 2, "resolved", 4, 10),
        (5, 5, 0, "broken", 2, 11),
        (6, 5, 1, "broken", 2, 11),
        (7, None, None, "circular", None, None),
        (8, None, None, "circular", None, None),
    ]


def test_sampling_point_on_boundary_selects_entry_ending_there(books):
    amounts = {-(2**63): 10, -1: -10, 0: 1, 2**63 - 1: 59}
    dataset = books(
        ledger=[
            {"entry_id": entry_id, "amount_usd": amount}
            for entry_id, amount in amounts.items()
        ]
    )
    sample_df = ledger.draw_monetary_unit_sample(
        dataset, DEFAULT_CLOSE.year_to_date, points=4
    )
    assert collect_sorted(sample_df, "entry_id", "running_total_usd", "hits") == [
        (-(2**63), 10, 1),
        (2**63 - 1, 80, 3),
    ]


def test_outlier_detection_requires_minimum_peer_count_and_nonzero_spread(books):
    def make_entries(entry_type, amounts):
        baseline_rows = [
            {
                "entry_type": entry_type,
                "month_start": "2025-01-01",
                "amount_usd": amount,
            }
            for amount in amounts
        ]
        return baseline_rows + [
            {"entry_type": entry_type, "amount_usd": amount}
            for amount in (-105, 10_000)
        ]

    rows = (
        make_entries("Varied", range(90, 120))
        + make_entries("Few", range(90, 119))
        + make_entries("Flat", [100, -100] * 20)
    )
    outliers_df = ledger.find_amount_outliers(books(ledger=rows), date(2026, 1, 1))
    assert collect_values(outliers_df, "entry_type", "amount_usd", "peer_entries") == [
        ("Varied", 10_000, 30)
    ]
