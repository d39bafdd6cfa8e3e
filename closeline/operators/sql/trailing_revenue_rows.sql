-- The rows of both revenue sub-ledgers in the trailing twelve months.
FROM (
    SELECT customer_id, month_start, ifnull(recognized_revenue_usd, 0) AS revenue,
           if(month_start = '2026-06-01', 12 * ifnull(ending_mrr_usd, 0), 0) AS closing_arr
    FROM fact_subscription_mrr
    UNION ALL SELECT customer_id, month_start, ifnull(revenue_usd, 0), 0 FROM fact_project_financials
)
WHERE datediff('month', month_start, DATE '2026-06-01') BETWEEN 0 AND 11
