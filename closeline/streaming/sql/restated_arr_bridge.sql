WITH loads AS (
    SELECT customer_id, month_start, count(DISTINCT loaded_at) AS versions FROM fact_subscription_mrr GROUP BY ALL
)
SELECT month_start, sum(12 * coalesce(COLUMNS('(.*)_mrr_usd'), 0)) AS '\1_arr_usd',
       count(*) FILTER (balance > 0) AS active_customers, count(*) FILTER (versions > 1) AS restated_customers
FROM $current_subscriptions JOIN loads USING (customer_id, month_start)
GROUP BY 1
