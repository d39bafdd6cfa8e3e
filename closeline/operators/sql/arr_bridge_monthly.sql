SELECT month_start,
       12 * sum(opening_mrr_usd) AS opening_arr_usd,
       12 * sum(new_mrr_usd) AS new_arr_usd,
       12 * sum(expansion_mrr_usd) AS expansion_arr_usd,
       12 * sum(contraction_mrr_usd) AS contraction_arr_usd,
       12 * sum(churn_mrr_usd) AS churn_arr_usd,
       12 * sum(ending_mrr_usd) AS ending_arr_usd,
       count(*) FILTER (ending_mrr_usd > 0) AS active_customers
FROM fact_subscription_mrr
GROUP BY month_start
