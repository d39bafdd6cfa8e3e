WITH sums AS (
    SELECT customer_id, sum(COLUMNS('.*_revenue_usd'))
    FROM $customer_revenue_monthly
    WHERE datediff('month', month_start, DATE '2026-06-01') BETWEEN 0 AND 11
    GROUP BY 1
)
SELECT rank() OVER (ORDER BY -total_revenue_usd, customer_id) AS revenue_rank,
       customer_id, customer_name, segment, industry, region_name, COLUMNS('.*_revenue_usd'),
       round((total_revenue_usd / nullif(sum(total_revenue_usd) OVER (), 0))::DECIMAL(28, 12), 4) AS revenue_share
FROM sums JOIN dim_customer USING (customer_id) LEFT JOIN dim_region USING (region_id)
