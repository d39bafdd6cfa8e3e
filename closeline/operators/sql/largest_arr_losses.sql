SELECT customer_id, customer_name, segment,
       max(if(greatest(churn_mrr_usd, contraction_mrr_usd) > 0, month_start, NULL)) AS last_loss_month,
       12 * ifnull(sum(churn_mrr_usd), 0) AS churn_arr_usd,
       12 * ifnull(sum(contraction_mrr_usd), 0) AS contraction_arr_usd,
       12 * (ifnull(sum(new_mrr_usd), 0) + ifnull(sum(expansion_mrr_usd), 0)) AS gained_arr_usd,
       churn_arr_usd + contraction_arr_usd - gained_arr_usd AS net_lost_arr_usd
FROM $current_subscriptions LEFT JOIN dim_customer USING (customer_id)
WHERE year(month_start) = 2026 AND month(month_start) <= 6
GROUP BY 1, 2, 3
HAVING net_lost_arr_usd > 0
ORDER BY net_lost_arr_usd DESC, customer_id
LIMIT 20
