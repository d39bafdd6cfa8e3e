SELECT revenue_rank, customer_id, customer_name, segment, total_revenue_usd AS revenue_ttm_usd, revenue_share
FROM $customer_ttm_ranking
ORDER BY 1 LIMIT 15
