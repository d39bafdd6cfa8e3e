WITH derived AS (
    SELECT *, ifnull(issue_date + payment_terms_days, due_date) AS due,
           ifnull(invoice_amount_usd, 0) - ifnull(amount_paid_usd, 0) AS balance,
           coalesce(if(balance <= 0, 'Paid', NULL), if(due < '2026-06-30', 'Past Due', NULL),
                    if(amount_paid_usd > 0, 'Partially Paid', 'Open')) AS status
    FROM $current_invoices LEFT JOIN dim_customer USING (customer_id)
)
SELECT invoice_id, customer_id, due AS due_date, balance AS outstanding_usd, status AS invoice_status,
       derived.due_date AS stored_due_date, derived.outstanding_usd AS stored_outstanding_usd,
       derived.invoice_status AS stored_invoice_status
FROM derived
WHERE due IS DISTINCT FROM derived.due_date OR balance IS DISTINCT FROM derived.outstanding_usd
   OR status IS DISTINCT FROM derived.invoice_status
