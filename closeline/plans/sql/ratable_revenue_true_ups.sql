SELECT customer_id, month_start,
       round((opening_mrr_usd + ending_mrr_usd)::DECIMAL(28, 2) * 0.5, 2) AS ratable_revenue_usd,
       ifnull(recognized_revenue_usd, 0) AS booked_revenue_usd, ratable_revenue_usd - booked_revenue_usd AS true_up_usd
FROM $current_subscriptions
WHERE true_up_usd IS DISTINCT FROM 0
