from closeline.operators import cash_application
from closeline.plans.cash_receipts import apply_cash_receipts
from closeline.sources.stored import StoredTable
from tests.comparing import collect_sorted


def make_invoice(
    invoice_id: str, amount, due: str | None = "2026-01-01", **overrides
) -> dict:
    return {
        "invoice_id": invoice_id,
        "invoice_amount_usd": amount,
        "due_date": due,
        **overrides,
    }


def make_payment(
    payment_id: int,
    amount,
    invoice_ref: str | None = None,
    day: str | None = "2026-02-01",
    **overrides,
) -> dict:
    return {
        "payment_id": payment_id,
        "amount_usd": amount,
        "invoice_id": invoice_ref,
        "paid_date": day,
        **overrides,
    }


def collect_applied_payments(books, invoices, payments) -> list[tuple]:
    allocations_df = cash_application.apply_payments(
        books(invoices=invoices, payments=payments)
    )
    return collect_sorted(
        allocations_df, "payment_id", "method", "invoice_id", "applied_usd"
    )


def test_reference_match_takes_priority_regardless_of_sign_or_payer_and_updates_balance(
    books,
):
    invoices = [
        make_invoice("A", 100),
        make_invoice("A", 999, as_of_date="2026-05-31"),
        make_invoice("B", 10),
    ]
    duplicated_payment = make_payment(1, 70, "A", customer_id="C2")
    payments = [
        duplicated_payment,
        duplicated_payment,
        make_payment(2, -10, "A"),
        make_payment(3, 25, "B"),
        make_payment(4, 40, "a"),
    ]
    assert collect_applied_payments(books, invoices, payments) == [
        (1, "reference", "A", 70),
        (2, "reference", "A", -10),
        (3, "reference", "B", 25),
        (4, "amount", "A", 40),
    ]


def test_equal_amounts_match_in_date_order_with_nulls_last(books):
    invoices = [
        make_invoice("A", 50, due=None),
        make_invoice("B", 50, due="2026-03-01"),
        make_invoice("C", 50),
        make_invoice("D", 5),
    ]
    payments = [make_payment(1, 50, day=None), make_payment(2, 50)]
    assert collect_applied_payments(books, invoices, payments) == [
        (1, "amount", "B", 50),
        (2, "amount", "C", 50),
    ]


def test_unmatched_payments_apply_fifo_and_excess_stays_unapplied(books):
    invoices = [
        make_invoice("A", 30),
        make_invoice("B", 20),
        make_invoice("C", 15, due="2026-02-01"),
    ]
    invoices += [make_invoice("X", 9, customer_id="C2")]
    payments = [
        make_payment(1, 10),
        make_payment(2, 40),
        make_payment(3, 18),
        make_payment(4, 9),
    ]
    payments += [
        make_payment(5, -3),
        make_payment(6, 30, customer_id=None),
        make_payment(7, None),
    ]
    assert collect_applied_payments(books, invoices, payments) == [
        (1, "oldest", "A", 10),
        (2, "oldest", "A", 20),
        (2, "oldest", "B", 20),
        (3, "oldest", "C", 15),
        (3, "unapplied", "", 3),
        (4, "unapplied", "", 9),
        (5, "unapplied", "", -3),
        (6, "unapplied", "", 30),
    ]


def test_rerun_overwrites_output_and_reports_invoice_differences(
    spark, source, tmp_path
):
    apply_cash_receipts(spark, source(payments=[make_payment(9, 1)]), str(tmp_path))
    invoices = [
        make_invoice(key, 20, amount_paid_usd=paid)
        for key, paid in (("A", 10), ("B", None), ("C", 5))
    ]
    source_dir = source(
        invoices=invoices, payments=[make_payment(1, 10, "A"), make_payment(2, 8, "B")]
    )
    assert collect_sorted(
        apply_cash_receipts(spark, source_dir, str(tmp_path)), "payment_id"
    ) == [1, 2]
    differences_df = StoredTable(spark, f"{tmp_path}/cash_differences").read()
    assert collect_sorted(differences_df, "invoice_id", "difference_usd") == [
        ("B", 8),
        ("C", -5),
    ]
