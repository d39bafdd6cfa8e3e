SELECT customer_id, month_start, loaded_at, (count(*) OVER versions)::INT AS version_no,
       lead(loaded_at) OVER versions AS superseded_at, ending_mrr_usd, recognized_revenue_usd,
       recognized_revenue_usd - lag(recognized_revenue_usd) OVER versions AS revenue_change_usd
FROM (SELECT DISTINCT * FROM fact_subscription_mrr WHERE customer_id IS NOT NULL)
WINDOW versions AS (PARTITION BY customer_id, month_start ORDER BY loaded_at)
