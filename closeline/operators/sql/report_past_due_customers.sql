SELECT rank() OVER (ORDER BY -past_due_usd, customer_id) AS past_due_rank, *
FROM (
    SELECT customer_id, customer_name, segment, credit_risk_tier, region_name, count(*) AS invoice_count,
           sum(outstanding_usd) AS past_due_usd, max(days_past_due) AS oldest_days_past_due
    FROM $open_invoice_rows WHERE as_of_date > due_date OR due_date IS NULL GROUP BY ALL
)
