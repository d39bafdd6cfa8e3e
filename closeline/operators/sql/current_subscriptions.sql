-- Each customer month once, as last loaded, with its balance floored at zero.
SELECT *, if(ending_mrr_usd > 0, ending_mrr_usd, 0) AS balance
FROM fact_subscription_mrr
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY loaded_at DESC) = 1
