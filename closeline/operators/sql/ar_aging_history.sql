WITH balances AS (
    SELECT last_day(day) AS month_end, month_end - due_date AS days_past_due,
           CASE WHEN paid_date <= month_end THEN 0 WHEN paid_date > month_end THEN invoice_amount_usd
                ELSE outstanding_usd END AS balance
    FROM $current_invoices, generate_series(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(day)
    WHERE issue_date <= month_end
)
SELECT month_end, $aging_bucket AS aging_bucket, count(*) AS invoice_count, sum(balance) AS open_ar_usd
FROM balances
WHERE balance > 0
GROUP BY ALL
