WITH overdue AS (
    SELECT customer_id, sum(outstanding_usd) AS balance
    FROM $current_invoices WHERE outstanding_usd > 0 AND due_date < '2026-06-30' GROUP BY ALL
),
weak AS (
    SELECT customer_id, count(*) AS projects, sum(revenue_usd) AS revenue
    FROM $project_totals JOIN dim_project USING (project_id)
    WHERE revenue_usd >= 100_000 AND 4 * ifnull(gross_profit_usd, 0) < revenue_usd
    GROUP BY ALL
)
SELECT region_id, ifnull(segment, 'Unknown') AS segment, count(*) AS customers, count(balance) AS overdue_customers,
       ifnull(sum(balance), 0) AS overdue_usd, ifnull(sum(projects), 0)::BIGINT AS weak_projects,
       ifnull(sum(revenue), 0) AS weak_revenue_usd, count(balance + revenue) AS customers_with_both
FROM dim_customer
JOIN dim_region USING (region_id)
LEFT JOIN overdue USING (customer_id)
LEFT JOIN weak USING (customer_id)
GROUP BY 1, 2
