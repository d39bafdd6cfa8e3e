WITH lines(customer_id, stream, month_start, billed, recognized) AS (
    SELECT customer_id, invoice_type, date_trunc('month', issue_date)::DATE, invoice_amount_usd, 0
    FROM $current_invoices WHERE invoice_type IN ('Subscription', 'Professional Services') AND issue_date IS NOT NULL
    UNION ALL SELECT customer_id, 'Subscription', month_start, 0, recognized_revenue_usd FROM $current_subscriptions
    UNION ALL SELECT customer_id, 'Professional Services', month_start, 0, revenue_usd FROM fact_project_financials
),
months AS (
    SELECT customer_id, stream, month_start, sum(ifnull(billed, 0)) AS billed_usd,
           sum(ifnull(recognized, 0)) AS recognized_usd
    FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, greatest(sum(billed_usd - recognized_usd) OVER so_far, 0) AS deferred_usd,
       greatest(sum(recognized_usd - billed_usd) OVER so_far, 0) AS unbilled_usd
FROM months
WINDOW so_far AS (PARTITION BY customer_id, stream ORDER BY month_start)
